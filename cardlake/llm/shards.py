"""Shuffled shards: a table in random order, written as shards of equal row counts.

A table that fits no machine's memory is shuffled in two passes.  The first scatters the
rows over buckets by a seeded hash of their id; there are as many buckets as it takes for
each to fit in a task's memory.  The second brings each bucket's rows into one task, which
puts them in random order (Fisher-Yates) and writes them.  The buckets, one after the other,
are the new order of the whole table, and each shard is an equal stretch of it.  So shards
differ by at most one row, and a row's shard and slot follow from its bucket's position.

The order depends only on the seed, the rows' ids and the number of buckets: a task that
runs again, on whatever machine, writes the same rows to the same slots.

Defined results: every row is written once, those with equal or null ids too, which share a
bucket; null and empty texts are rows like others; an empty table gives an empty one; other
columns pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cardlake.llm.tables import fresh_name

BUCKET_BYTES = 32 << 20


@dataclass(frozen=True)
class Shards:
    """A table written in shards, and the names of the columns with each row's shard and slot."""

    table: DataFrame
    shard: str
    slot: str


def stored_bytes(text: Column) -> Column:
    """What a row counts for in a shard: its text's bytes and its id's eight."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> Shards:
    """Shuffle ``docs`` and write it to ``path``, a folder for each shard.

    Within a shard's files rows stand in the order of their slots, which run from 0 without
    gaps.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(stored_bytes(F.col(text))).alias("bytes")).first().bytes or 0
    buckets = total // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(buckets))

    # Where each bucket begins in the new order: one number for each bucket.
    sizes = np.zeros(buckets, dtype=np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().collect():
        sizes[row[0]] = row[1]
    shared = spark.sparkContext.broadcast(np.cumsum(sizes) - sizes)
    rows = int(sizes.sum())
    # Shard s holds the places from ceil(s * rows / n_shards) on.
    begins = -(-np.arange(n_shards + 1, dtype=object) * rows // n_shards)

    key, shard, slot = fresh_name(docs, "bucket"), fresh_name(docs, "shard"), fresh_name(docs, "slot")
    at = docs.columns.index(doc_id)

    def shuffle(table: pa.Table) -> pa.Table:
        own = table.column(key)[0].as_py()
        table = table.drop_columns([key])
        # Rows arrive in any order; ordered by id first, their places don't depend on it.
        table = table.take(pa.compute.sort_indices(table.column(at)))
        table = table.take(pa.array(np.random.default_rng([seed, own]).permutation(len(table))))
        place = np.arange(len(table)) + shared.value[own]
        number = np.searchsorted(begins[1:].astype(np.int64), place, side="right")
        table = table.append_column(slot, pa.array(place - begins[number].astype(np.int64)))
        return table.append_column(shard, pa.array(number.astype(np.int32)))

    schema = StructType([*docs.schema.fields]).add(slot, LongType()).add(shard, IntegerType())
    shuffled = docs.withColumn(key, bucket).groupBy(key).applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path)
    return Shards(spark.read.schema(schema).parquet(path), shard, slot)
