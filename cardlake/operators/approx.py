"""Approximate distinct counts and quantiles for very large logs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which merge
map-side and never hold a group's values.  Where a small count must be exact, the groups
whose estimate is small are counted exactly in a second pass restricted to those
groups; hot groups never enter it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.kinds import COMMIT_CODE, ISSUE_CODE, PR_CODE
from cardlake.functions.time import utc_day
from cardlake.operators.contributions import counted_contributions
from cardlake.session import checkpoint_root

# Relative standard deviation of the sketches: 1 % keeps a 95 % error under 5 % (2 %
# for daily users with 0.5 %).
SKETCH_RSD = 0.01
# Groups estimated below this are recounted exactly (exactness is owed below 100; the
# margin covers the estimate's error).
EXACT_BELOW = 150


# Rows of one group that go to a single task for its sketch.
SKETCH_ROWS = 1_000_000


def _hybrid_distinct(rows: DataFrame, group: str, value: str, out: str, extra_aggs=()) -> DataFrame:
    """Per group, the distinct values: estimated, and exact when few.

    A sketch takes kilobytes however few values it has seen, so only groups with enough rows
    get one, and their rows are first dealt to tasks by group.  A task then holds the
    sketches of its own groups, not those of all.
    """
    sizes = rows.groupBy(group).agg(F.count(value).alias("_n"), *extra_aggs)
    large = sizes.filter(F.col("_n") >= EXACT_BELOW).select(group, F.ceil(F.col("_n") / SKETCH_ROWS).alias("_parts"))
    dealt = rows.join(large, group).select(group, value, F.pmod(F.xxhash64(value), "_parts").alias("_part"))
    sketched = dealt.repartition(group, "_part").groupBy(group).agg(F.approx_count_distinct(value, SKETCH_RSD).alias("_est"))
    est = sizes.join(sketched, group, "left").withColumn("_est", F.coalesce("_est", F.lit(0))).drop("_n")
    small = est.filter(F.col("_est") < EXACT_BELOW).select(group)
    exact = (
        rows.join(small, group, "left_semi")
        .filter(F.col(value).isNotNull())
        .select(group, value)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = est.join(exact, group, "left")
    value_col = F.when(F.col("_est") < EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
    return joined.withColumn(out, value_col.cast("bigint")).drop("_est", "_exact")


def approx_repo_contributors(log: DataFrame) -> DataFrame:
    """Per repository: estimated distinct contributors (exact when small) and the exact
    contribution count, over the whole log."""
    counted = counted_contributions(log).filter(F.col("repo_id").isNotNull())
    out = _hybrid_distinct(counted, "repo_id", "user_id", "contributors",
                           extra_aggs=(F.count(F.lit(1)).alias("contributions"),))
    return out.select("repo_id", "contributors", "contributions")


def approx_contributed_to(log: DataFrame, start, end) -> DataFrame:
    """Per user active in [start, end): estimated distinct repositories of commits,
    issues and pull requests (exact when small)."""
    counted = counted_contributions(log, start, end)
    three = F.col("kind_code").isin(COMMIT_CODE, PR_CODE, ISSUE_CODE)
    rows = counted.select("user_id", F.when(three, F.col("repo_id")).alias("repo"))
    out = _hybrid_distinct(rows, "user_id", "repo", "contributed_to")
    return out.select("user_id", "contributed_to")


def approx_contribution_quantiles(accounts: DataFrame, log: DataFrame, start, end,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per account type: account count, approximate p50/p90/p99 of per-account totals
    (zero for inactive accounts) and the exact maximum."""
    totals = counted_contributions(log, start, end).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    per_account = accounts.select("account_id", "account_type").join(
        totals.withColumnRenamed("user_id", "account_id"), "account_id", "left"
    ).select("account_type", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_account.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"), q.alias("q"), F.max("n").cast("bigint").alias("max")
    ).select("account_type", "accounts", F.col("q")[0].cast("bigint").alias("p50"),
             F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"), "max")


def heavy_hitter_repositories(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Repositories with at least ``min_share`` of all counted contributions.

    Per-repository counts are one map-side-combined aggregate, whose size is the number
    of repositories, not of contributions, so they are exact at no extra cost; the
    total N is a single scalar aggregate.
    """
    checkpoint_root(log.sparkSession)
    counted = counted_contributions(log).filter(F.col("repo_id").isNotNull())
    per_repo = counted.groupBy("repo_id").agg(F.count(F.lit(1)).alias("contributions")).checkpoint(eager=True)
    n = per_repo.agg(F.sum("contributions").alias("n")).first()["n"] or 0
    return (
        per_repo.filter(F.col("contributions") >= F.lit(n * min_share))
        .select("repo_id", "contributions", (F.col("contributions") / F.lit(float(n))).cast("double").alias("share"))
    )


def approx_daily_active_users(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: estimated distinct active users and the exact contribution count."""
    counted = counted_contributions(log).select("user_id", utc_day(F.col("occurred_at")).alias("day"))
    return counted.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users"),
        F.count(F.lit(1)).alias("contributions"),
    )
