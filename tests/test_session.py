"""Intermediate tables."""

import time

from pyspark.sql import functions as F

from cardlake.session import landed


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
    return {f for f in files.split() if "/shuffle_" in f}


def test_landing_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = landed(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert table.count() == 7
