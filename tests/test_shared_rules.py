"""Rules shared by several jobs, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from cardlake.functions.text import fold
from cardlake.operators.cards import activity_cards, period_cards, single_login_card
from cardlake.operators.graph import component_labels
from cardlake.operators.responses_reports import rate_limit_waits

LOG = "contribution_id long, user_id long, repo_id long, kind string, occurred_at timestamp, ingested_at timestamp, is_private boolean"
START, END = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


@pytest.fixture
def tables(spark):
    accounts = spark.createDataFrame([(1, "ann"), (2, "ben")], "account_id long, login string")
    repositories = spark.createDataFrame([], "repo_id long, owner_id long, stargazer_count long")
    day = dt.datetime(2025, 3, 1)
    log = spark.createDataFrame([
        (10, 1, 5, "ISSUE", day, day + dt.timedelta(hours=1), False),
        (10, 2, 5, "COMMIT", day, day + dt.timedelta(hours=2), False),  # redelivered with another user
        (11, 2, 5, "COMMIT", day, day + dt.timedelta(hours=1), False),
    ], LOG)
    return accounts, repositories, log


def test_one_login_has_its_row_of_all_cards(tables):
    every = {r.login: r for r in activity_cards(*tables, START, END).collect()}
    for login in ("ann", "ben"):
        assert single_login_card(*tables, login, START, END).collect() == [every[login]]
    assert every["ben"].total_commits == 1 and every["ann"].total_issues == 1


def test_more_than_ten_thousand_periods(spark, tables):
    first = F.lit(dt.datetime(2025, 2, 28, 12)).cast("timestamp")
    periods = spark.range(10_500).select(F.col("id").alias("period_id"), F.lit("p").alias("label"), first.alias("start_at"), F.timestamp_micros(F.unix_micros(first) + (F.col("id") + 1) * 60_000_000).alias("end_at"))
    accounts, repositories, log = tables
    cards = period_cards(periods, accounts, repositories, log)
    assert cards.count() == 2 * 10_500
    # The event at noon less half a day lies in the periods that end after it.
    assert cards.where("login = 'ann' and total_issues = 1").count() == 10_500 - 720


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 700).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(2000, 1999), (5000, 5000)], "a long, b long")
    found = {r.node: r.component for r in component_labels(chain.union(apart)).collect()}
    assert found == {**{i: 1 for i in range(1, 701)}, 1999: 1999, 2000: 1999}


def test_rate_limit_waits_of_any_size(spark):
    at = dt.datetime(2025, 3, 1, 0, 0, 0, 500_000)
    texts = ["1740787205", "9999999999999", "9" * 25, "soon", None]
    rows = spark.createDataFrame([(i, "u", at.date(), at, "rate_limited", t) for i, t in enumerate(texts)], "attempt_id long, login string, run_date date, fetched_at timestamp, outcome string, rate_limit_reset string")
    found = rate_limit_waits(rows).select("attempt_id", F.col("reset_at").isNull().alias("unknown"), "wait_seconds").orderBy("attempt_id").collect()
    assert [tuple(r)[1:] for r in found] == [(False, 4), (True, None), (True, None), (True, None), (True, None)]


def test_case_folding(spark):
    rows = spark.createDataFrame([("\u017fam ", "SAM"), ("\u03a3\u03c2", "\u03c3\u03a3"), ("STRASSE", "stra\u00dfe")], "a string, b string")
    assert [r[0] for r in rows.select(fold(F.col("a")) == fold(F.col("b"))).collect()] == [True, True, False]


class FailingStore(fs.FileSystemHandler):
    """A store whose connection breaks in the middle of every file."""

    def __init__(self):
        self.files = fs._MockFileSystem()

    def open_output_stream(self, path, metadata):
        half = self.files.open_output_stream(path)
        half.write(b"<sv")
        half.close()
        raise OSError("connection lost")

    def get_type_name(self):
        return "failing"

    def create_dir(self, path, recursive):
        self.files.create_dir(path, recursive=recursive)

    def move(self, src, dest):
        self.files.move(src, dest)

    def _unused(self, *args):
        raise NotImplementedError

    copy_file = delete_dir = delete_dir_contents = delete_file = delete_root_dir_contents = _unused
    get_file_info = get_file_info_selector = normalize_path = open_append_stream = open_input_file = open_input_stream = _unused
