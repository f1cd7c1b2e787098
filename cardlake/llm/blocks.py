"""Joins of large groups in bounded blocks, and components inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a-b, the smallest node of each node's component."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while True:
        up = label[label]
        if np.array_equal(up, label):
            return label
        label = up


def block_pairs(rows: DataFrame, keys: list[str], is_query: Column, row_id: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the queries and members of each group to pairs of blocks.

    Every query of a group meets every member exactly once, in the pair of their blocks
    (columns ``_q`` and ``_m``).  A group has as many blocks as its size asks for, so that no
    task holds more than about two blocks, however large the group is.
    """
    sizes = rows.groupBy(*keys).agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("_queries"), F.ceil(F.count_if(~is_query) / block_rows).alias("_members")
    )
    sized = rows.join(sizes.where("_queries > 0 and _members > 0"), keys)
    own = F.when(is_query, F.pmod(F.xxhash64(row_id), "_queries")).otherwise(F.pmod(F.xxhash64(row_id), "_members")).cast("int")
    others = F.when(is_query, F.col("_members")).otherwise(F.col("_queries")).cast("int")
    dealt = sized.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), others - 1)))
    return dealt.withColumn("_q", F.when(is_query, F.col("_own")).otherwise(F.col("_other"))).withColumn(
        "_m", F.when(is_query, F.col("_other")).otherwise(F.col("_own"))
    ).drop("_own", "_other", "_queries", "_members")
