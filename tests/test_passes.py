"""How often jobs go through the contribution log."""

import datetime as dt
import re

import pytest

from cardlake.operators import activity_reports as ar
from cardlake.operators import learn
from cardlake.sources.tables import CONTRIBUTION_LOG

START = dt.datetime(2025, 1, 1)


def passes(df):
    """Places in a query's plan that read a table of contributions."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len(re.findall(r"(?:LogicalRDD|Relation|LocalRelation) \[[^\]]*\b(?:contribution_id|occurred_at)#", plan))


def shuffles(spark):
    """A number that grows by one with each shuffle, and with each call."""
    return spark.sparkContext._jsc.sc().newShuffleId()


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i, i % 5, i % 3, "COMMIT", START + dt.timedelta(days=i), START + dt.timedelta(days=i, hours=1), False) for i in range(150)]
    return spark.createDataFrame(rows, CONTRIBUTION_LOG)


def test_new_contributors_take_one_pass(log):
    assert passes(ar.repo_new_contributors(log)) == 1


def test_forecast_reads_stored_features(log):
    assert passes(learn.contribution_forecast(log)) == 0
