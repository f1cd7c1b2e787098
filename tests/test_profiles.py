"""Milestones, percentiles, calendars, landed deliveries and purges on small rows made up for
the tests, and the laws that they keep on the dirty tables."""

import datetime as dt
from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from cardlake.operators.cards import METRICS, activity_cards
from cardlake.operators.contributions import dealt_by_id
from cardlake.operators.profiles import card_percentiles, contribution_calendars, contribution_milestones, shares_below
from cardlake.sources.tables import CONTRIBUTION_LOG

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def deliveries(spark, rows):
    """Rows of (id, user, seconds after T0), each delivered an hour later."""
    full = [(i, user, None, "COMMIT", None if s is None else T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=(s or 0) + 3600), False) for i, user, s in rows]
    return spark.createDataFrame(full, CONTRIBUTION_LOG)


def test_milestones_of_crowded_minutes_and_long_histories(spark):
    # User 1: 1000 within one minute, many at the same time; user 2: one a day; user 3: none counted.
    rows = [(5000 - i, 1, i // 30) for i in range(1000)] + [(10_000 + i, 2, 86_400 * i) for i in range(120)] + [(1, 3, None)]
    found = contribution_milestones(deliveries(spark, rows)).collect()
    expected = set()
    for user in (1, 2):
        own = sorted((s, i) for i, u, s in rows if u == user)
        expected |= {(user, m, own[m - 1][1]) for m in (1, 10, 100, 1000) if m <= len(own)}
    assert {(r.user_id, r.milestone, r.contribution_id) for r in found} == expected and len(found) == 7


@pytest.mark.parametrize("values", [[0] * 5, [0, 1, 1, 1023, 1024, 1025, 2047, 2048, 2**40, 2**40 + 1, 2**62, 2**63 - 1, 0, 1024]])
def test_shares_below(spark, values):
    found = {r.v: r.share for r in shares_below(spark.createDataFrame([(v,) for v in values], "v bigint"), "v", len(values)).collect()}
    ordered = sorted(values)
    assert found == {v: bisect_left(ordered, v) / len(values) for v in values}


def test_percentiles_without_accounts(spark):
    cards = spark.createDataFrame([], "account_id bigint, login string, " + ", ".join(f"{m} bigint" for m in METRICS))
    assert card_percentiles(cards).collect() == []


@pytest.mark.parametrize("start, end", [("2025-03-01", "2025-03-02"), ("2025-03-02", "2025-03-09"), ("2024-12-31", "2026-01-02"), ("2025-03-05", "2025-03-05")])
def test_calendar_days(spark, start, end):
    seconds = [0, 5, 86_399, 86_400, 6 * 86_400, 40 * 86_400, -61 * 86_400]
    log = deliveries(spark, [(i, 1, s) for i, s in enumerate(seconds)])
    accounts = spark.createDataFrame([(1, "busy"), (2, "idle")], "account_id bigint, login string")
    found = {r.login: r for r in contribution_calendars(accounts, log, start, end).collect()}
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [(T0 + dt.timedelta(seconds=s)).date() for s in seconds]
    sunday = first - dt.timedelta(days=(first.weekday() + 1) % 7)
    grids = {"busy": [], "idle": []}
    while first < last and sunday < last:
        week = [sunday + dt.timedelta(days=i) for i in range(7)]
        grids["busy"].append([days.count(d) if first <= d < last else None for d in week])
        grids["idle"].append([0 if first <= d < last else None for d in week])
        sunday += dt.timedelta(days=7)
    for login, grid in grids.items():
        cells = [n for week in grid for n in week if n]
        assert (found[login].weeks, found[login].total_contributions, found[login].active_days) == (grid, sum(cells), len(cells))


def test_a_long_log_is_dealt_to_more_tasks(spark):
    log = spark.range(2000).select((F.col("id") % 1000).alias("contribution_id"))
    dealt = dealt_by_id(log, task_rows=100).select("contribution_id", F.spark_partition_id().alias("task"))
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.distinct().count() == 1000
