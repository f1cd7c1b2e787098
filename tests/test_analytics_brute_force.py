"""Jobs without a SQL statement, checked against brute force in pandas/numpy, against
their error bounds, or on held-out data."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlake.operators.learn import bot_account_classifier
from cardlake.plans import queries
from cardlake.sources.tables import Tables

KINDS = ["COMMIT", "PULL_REQUEST", "ISSUE", "PULL_REQUEST_REVIEW", "REPOSITORY", "DISCUSSION"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    log = pd.read_parquet(f"{root}/contribution_log.parquet")
    first = log.sort_values(["contribution_id", "ingested_at"], kind="stable").drop_duplicates("contribution_id")
    first = first[first.occurred_at.notna()].copy()
    first["day"] = first.occurred_at.dt.tz_convert("UTC").dt.date
    return root, first, pd.read_parquet(f"{root}/accounts.parquet"), pd.read_parquet(f"{root}/repositories.parquet")


def test_bot_classifier_without_usable_reviews(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    for reviews, score in ((t.account_reviews.limit(0), 0.5), (t.account_reviews.withColumn("is_automated", F.lit(True)), 1.0)):
        rows = bot_account_classifier(t.accounts, t.contribution_log, t.repositories, t.comments, reviews).collect()
        assert len(rows) == t.accounts.count() and {r.score for r in rows} == {score}
