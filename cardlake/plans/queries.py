"""Ready-made jobs over a folder of raw tables.

Each function takes ``(spark, root)``, where ``root`` holds the raw tables as
``<root>/<name>.parquet``, and returns a DataFrame.  Parameters a job needs (period,
cohort, login, dates) take the defaults of ``cardlake.plans.defaults`` or are derived
from the tables.  Jobs whose purpose is to land a table write it under the session's
checkpoint root and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import activity_reports as ar
from cardlake.operators import cards as cd
from cardlake.operators import contributions as ct
from cardlake.operators import profiles as pf
from cardlake.operators import responses as rs
from cardlake.operators import responses_reports as rr
from cardlake.plans import defaults as D
from cardlake.session import job_folder
from cardlake.sources.tables import Tables, table_path

START, END = D.PERIOD_START, D.PERIOD_END


def largest_cohort(cohort_members: DataFrame) -> str:
    """The cohort with the most listed rows (ties by name); a small aggregate."""
    row = cohort_members.groupBy("cohort").count().orderBy(F.col("count").desc(), F.col("cohort")).first()
    return row["cohort"]


def first_login(accounts: DataFrame) -> str:
    """Login of the account with the lowest id."""
    return accounts.orderBy("account_id").select("login").first()["login"]


# ---- activity cards and their metrics -------------------------------------------------


# ---- response archive -----------------------------------------------------------------


# ---- jobs that land tables and files ----------------------------------------------------


MERGE_CUTOFF = "2025-10-01T00:00:00"


# ---- profiles ---------------------------------------------------------------------------


# ---- sessions, approximate counts, graphs and models ------------------------------------
