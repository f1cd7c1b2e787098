"""Counting rules for the raw contribution log.

The log is delivered at-least-once: exact copies and later redeliveries of one
``contribution_id`` occur.  A contribution counts once, through its earliest delivery by
``ingested_at``; only that delivery's ``occurred_at``, kind and repository matter.

``first_deliveries`` is the single place this rule lives.  It reduces the log with one hash
aggregate keyed by ``contribution_id`` (uniformly distributed, so a hot user or
repository cannot skew it).  Values ride along with ``min_by`` on fixed-width columns, and
the kind travels as a small integer code, so the reduction keeps map-side combining.

Jobs needn't repeat that reduction: ``deliveries_by_month`` gives the table of first
deliveries, to be landed once.  Every function here that takes a log also takes that table;
it then reads only the months of the period and removes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlake.functions.kinds import (
    CANONICAL_KINDS,
    canonical_kind,
    kind_code,
    kind_name,
)
from cardlake.functions.time import instant, months_between, utc_day, utc_month
from cardlake.sources.tables import CONTRIBUTION_LOG, FIRST_DELIVERIES_MARK


# Deliveries that one task sorts or groups; so many fit into its memory.
TASK_ROWS = 500_000


def dealt_by_id(log: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The log with all deliveries of a contribution in one partition, in as many partitions
    as its length asks for."""
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, -(-log.count() // task_rows))
    return log.repartition(tasks, "contribution_id")


def deliveries_by_month(log: DataFrame) -> DataFrame:
    """Every contribution's first delivery, all columns as delivered, and ``month``, the first
    day of the UTC month of occurred_at (null if that is null).

    Nothing is set aside.  Since nearly all ids are unique, rows are shuffled once and sorted,
    without combining before.
    """
    by_arrival = Window.partitionBy("contribution_id").orderBy("ingested_at")
    deliveries = log.select(*CONTRIBUTION_LOG.names, F.lag("ingested_at").over(by_arrival).alias("_earlier"))
    return deliveries.where("_earlier IS NULL").drop("_earlier").withColumn("month", utc_month(F.col("occurred_at")))


def is_by_month(log: DataFrame) -> bool:
    """Whether a log is the landed table of first deliveries."""
    return any(f.metadata.get(FIRST_DELIVERIES_MARK) for f in log.schema.fields)


def first_deliveries(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per contribution_id from its delivery with the earliest ingested_at.

    Columns: contribution_id, user_id, repo_id, kind_code, occurred_at, ingested_at,
    is_private, plus any ``extra`` columns of the log.  Rows that tie on ingested_at are
    identical copies, so the choice among them does not matter.
    """
    staged = log.select(
        "contribution_id", "user_id", "repo_id", kind_code(F.col("kind")).alias("kind_code"),
        "occurred_at", "ingested_at", "is_private", *extra,
    )
    if is_by_month(log):
        return staged
    carried = ["user_id", "repo_id", "kind_code", "occurred_at", "is_private", *extra]
    return staged.groupBy("contribution_id").agg(
        *[F.min_by(c, "ingested_at").alias(c) for c in carried],
        F.min("ingested_at").alias("ingested_at"),
    )


def in_period(occurred: Column, start, end) -> Column:
    """Half-open period test ``start <= occurred < end``; null never matches."""
    return (occurred >= instant(start)) & (occurred < instant(end))


def counted_contributions(log: DataFrame, start=None, end=None) -> DataFrame:
    """Counted contributions: first deliveries with a non-null occurred_at, optionally
    restricted to ``[start, end)``."""
    if start is not None and is_by_month(log):
        log = log.filter(F.col("month").between(*months_between(start, end)))
    counted = first_deliveries(log).filter(F.col("occurred_at").isNotNull())
    if start is not None:
        counted = counted.filter(in_period(F.col("occurred_at"), start, end))
    return counted


def contributions_in_period(log: DataFrame, start, end) -> DataFrame:
    """Deliveries with ``start <= occurred_at < end``, unchanged and not de-duplicated.

    The filter is a plain comparison on the scanned column, so it reaches the Parquet
    reader as a pushed filter.
    """
    return log.filter(in_period(F.col("occurred_at"), start, end))


def daily_activity(log: DataFrame) -> DataFrame:
    """Contribution calendar: per user, UTC day and canonical kind (OTHER for the rest),
    the number of contributions and distinct repositories."""
    counted = counted_contributions(log)
    return (
        counted.select("user_id", utc_day(F.col("occurred_at")).alias("day"),
                       kind_name(F.col("kind_code")).alias("kind"), "repo_id")
        .groupBy("user_id", "day", "kind")
        .agg(F.count(F.lit(1)).alias("contributions"),
             F.count_distinct("repo_id").alias("repositories"))
    )


def invalid_reason(kind: Column, occurred_at: Column) -> Column:
    """Why a delivery cannot land, or null when it can."""
    return (
        F.when(occurred_at.isNull(), F.lit("null_occurred_at"))
        .when(kind.isNull(), F.lit("null_kind"))
        .when(canonical_kind(kind).isNull(), F.lit("unknown_kind"))
    )


def ingest_contributions(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the log: returns (clean, quarantine).

    clean has one row per contribution_id with at least one valid delivery, from its
    earliest valid delivery, with the canonical kind; ``deliveries`` counts every row of
    the id, valid or not.  quarantine holds each invalid delivery with its reason.
    """
    staged = log.select(
        "contribution_id", "user_id", "repo_id", "occurred_at", "ingested_at", "is_private",
        kind_code(F.col("kind")).alias("kind_code"),
        invalid_reason(F.col("kind"), F.col("occurred_at")).alias("reason"),
    )
    valid = F.col("reason").isNull()
    # Invalid rows get a null ordering value so min_by never picks them.
    order = F.when(valid, F.col("ingested_at"))
    clean = (
        staged.groupBy("contribution_id")
        .agg(
            *[F.min_by(c, order).alias(c) for c in ("user_id", "repo_id", "kind_code", "occurred_at", "is_private")],
            F.min(order).alias("first_ingested_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .filter(F.col("first_ingested_at").isNotNull())
        .select("contribution_id", "user_id", "repo_id", kind_name(F.col("kind_code")).alias("kind"),
                "occurred_at", "first_ingested_at", "is_private", "deliveries")
    )
    quarantine = log.withColumn("reason", invalid_reason(F.col("kind"), F.col("occurred_at"))).filter(
        F.col("reason").isNotNull()
    )
    return clean, quarantine


__all__ = [
    "dealt_by_id",
    "deliveries_by_month",
    "is_by_month",
    "CANONICAL_KINDS",
    "first_deliveries",
    "in_period",
    "counted_contributions",
    "contributions_in_period",
    "daily_activity",
    "invalid_reason",
    "ingest_contributions",
]
