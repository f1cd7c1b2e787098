"""Explicit schemas and readers for the raw activity tables.

Schemas are declared, never inferred, so a drifting file fails loudly instead of silently
changing types.  Each table is one Parquet dataset named ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


ACCOUNTS = _schema(
    ("account_id", LongType(), False),
    ("login", StringType(), False),
    ("account_type", StringType(), False),
    ("display_name", StringType(), True),
    ("created_at", TimestampType(), False),
    ("updated_at", TimestampType(), True),
)

REPOSITORIES = _schema(
    ("repo_id", LongType(), False),
    ("owner_id", LongType(), True),
    ("name", StringType(), False),
    ("is_fork", BooleanType(), False),
    ("is_archived", BooleanType(), False),
    ("stargazer_count", LongType(), True),
    ("created_at", TimestampType(), False),
    ("pushed_at", TimestampType(), True),
)

CONTRIBUTION_LOG = _schema(
    ("contribution_id", LongType(), False),
    ("user_id", LongType(), False),
    ("repo_id", LongType(), True),
    ("kind", StringType(), True),
    ("occurred_at", TimestampType(), True),
    ("ingested_at", TimestampType(), False),
    ("is_private", BooleanType(), False),
)

# The landed table of first deliveries (``operators/contributions``), by UTC month of occurred_at.
FIRST_DELIVERIES = StructType([*CONTRIBUTION_LOG.fields, StructField("month", DateType(), True)])
# Metadata of its month column, which tells that the table holds each contribution once.
FIRST_DELIVERIES_MARK = "first_deliveries"

API_RESPONSES = _schema(
    ("attempt_id", LongType(), False),
    ("login", StringType(), False),
    ("run_date", DateType(), False),
    ("fetched_at", TimestampType(), False),
    ("status_code", IntegerType(), True),
    ("rate_limit_remaining", StringType(), True),
    ("rate_limit_reset", StringType(), True),
    ("body", StringType(), True),
)

COHORT_MEMBERS = _schema(
    ("cohort", StringType(), False),
    ("login", StringType(), True),
    ("added_at", TimestampType(), False),
)

REPORT_PERIODS = _schema(
    ("period_id", LongType(), False),
    ("label", StringType(), False),
    ("start_at", TimestampType(), False),
    ("end_at", TimestampType(), False),
)

COMMENTS = _schema(
    ("comment_id", LongType(), False),
    ("user_id", LongType(), False),
    ("repo_id", LongType(), False),
    ("posted_at", TimestampType(), False),
    ("text", StringType(), True),
)

ACCOUNT_REVIEWS = _schema(
    ("account_id", LongType(), False),
    ("is_automated", BooleanType(), True),
    ("reviewed_at", TimestampType(), False),
)

SCHEMAS: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "repositories": REPOSITORIES,
    "contribution_log": CONTRIBUTION_LOG,
    "api_responses": API_RESPONSES,
    "cohort_members": COHORT_MEMBERS,
    "report_periods": REPORT_PERIODS,
    "comments": COMMENTS,
    "account_reviews": ACCOUNT_REVIEWS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_first_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Read a landed table of first deliveries, which jobs take instead of the log."""
    return spark.read.schema(FIRST_DELIVERIES).parquet(table).withMetadata("month", {FIRST_DELIVERIES_MARK: True})


class Tables:
    """Lazy accessors for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
