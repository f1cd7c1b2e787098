"""Readers and small helpers the training-text jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that the table doesn't have yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"{name}_"
    return name


def where_in(df: DataFrame, keys: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``key`` is (or, without ``keep``, isn't) in ``keys``.  Spark
    broadcasts a stored list that is short enough, so that the rows stay where they are."""
    return df.join(keys, key, "left_semi" if keep else "left_anti")
