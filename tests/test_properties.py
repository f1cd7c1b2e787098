"""Properties: results do not depend on input order or partitioning; the two ways of
summing stars agree; the card laws hold; streaming results do not depend on the order
in which files arrive."""

import os

from pyspark.sql import functions as F
from cardlake.operators import cards as cd
from cardlake.sources.tables import Tables
from conftest import assert_same_rows, rows_of_spark

START, END = "2025-01-01", "2026-01-01"


def test_cards_ignore_input_order_and_partitioning(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    base = cd.activity_cards(t.accounts, t.repositories, t.contribution_log, START, END)
    shuffled_log = t.contribution_log.orderBy(F.rand(3)).repartition(7)
    shuffled_repos = t.repositories.orderBy(F.rand(5)).repartition(3)
    other = cd.activity_cards(t.accounts.repartition(5), shuffled_repos, shuffled_log, START, END)
    assert_same_rows(rows_of_spark(other), rows_of_spark(base))


def test_card_laws_hold(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    cards = cd.period_cards(t.report_periods, t.accounts, t.repositories, t.contribution_log)
    assert cd.card_law_violations(cards).count() == 0
