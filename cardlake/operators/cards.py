"""The six card metrics over raw activity tables.

Each metric is defined once as an aggregate ``Column`` over counted contributions, and the
per-metric jobs and the combined card job share those definitions.  All five activity
metrics are computed in one aggregate: one scan, a shuffle for the distinct repository
count keyed by (user, repository) and a final shuffle keyed by user, with map-side partial
aggregation absorbing very active users.

Stars come from repositories credited to their owner, capped at the owner's first
``repo_limit`` repositories by ``repo_id`` (the page size of the stats query); the rank
filter is planned as a window group limit that trims each owner's rows before the shuffle,
so an organisation owning a third of all repositories does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlake.functions.kinds import CONTRIBUTED_KINDS, ISSUE_CODE, PR_CODE, COMMIT_CODE, code_of
from cardlake.operators.common import in_periods, with_periods
from cardlake.operators.contributions import counted_contributions

METRICS = ("total_stars", "total_commits", "total_prs", "total_issues", "contributed_to", "total_contributions")
ACTIVITY_METRICS = METRICS[1:]
DEFAULT_REPO_LIMIT = 100


def commits_metric() -> Column:
    return F.count_if(F.col("kind_code") == COMMIT_CODE).alias("total_commits")


def prs_metric() -> Column:
    return F.count_if(F.col("kind_code") == PR_CODE).alias("total_prs")


def issues_metric() -> Column:
    return F.count_if(F.col("kind_code") == ISSUE_CODE).alias("total_issues")


def contributed_to_metric(kinds=CONTRIBUTED_KINDS) -> Column:
    codes = [code_of(k.strip().upper()) for k in kinds]
    return F.count_distinct(F.when(F.col("kind_code").isin(*codes), F.col("repo_id"))).alias("contributed_to")


def total_contributions_metric() -> Column:
    return F.count(F.lit(1)).alias("total_contributions")


def activity_metrics(counted: DataFrame) -> DataFrame:
    """user_id and the five activity metrics, for users present in ``counted``."""
    return counted.groupBy("user_id").agg(
        commits_metric(), prs_metric(), issues_metric(), contributed_to_metric(), total_contributions_metric()
    )


def owned_repositories(repositories: DataFrame, repo_limit: int | None = DEFAULT_REPO_LIMIT) -> DataFrame:
    """Repositories credited to their owner, each owner's first ``repo_limit`` by repo_id.

    Columns owner_id, repo_id, rank, stargazer_count.  ``None`` keeps all (rank is still
    given).  Null owners are dropped.
    """
    owned = repositories.filter(F.col("owner_id").isNotNull()).select("owner_id", "repo_id", "stargazer_count")
    ranked = owned.withColumn(
        "rank", F.row_number().over(Window.partitionBy("owner_id").orderBy("repo_id"))
    )
    if repo_limit is not None:
        ranked = ranked.filter(F.col("rank") <= repo_limit)
    return ranked.select("owner_id", "repo_id", "rank", "stargazer_count")


def star_sum() -> Column:
    return F.coalesce(F.sum(F.coalesce(F.col("stargazer_count"), F.lit(0))), F.lit(0)).cast("bigint")


def total_stars(repositories: DataFrame, repo_limit: int | None = DEFAULT_REPO_LIMIT) -> DataFrame:
    """owner_id and total_stars over its credited repositories (null stars count 0)."""
    return owned_repositories(repositories, repo_limit).groupBy("owner_id").agg(star_sum().alias("total_stars"))


def stars_capped_and_all(repositories: DataFrame, repo_limit: int = DEFAULT_REPO_LIMIT) -> DataFrame:
    """owner_id, total_stars (capped), total_stars_all (uncapped) and repositories owned.

    The uncapped sum and the count are a plain aggregate (combined map-side); only the
    capped sum needs the rank window, whose group limit trims each owner to
    ``repo_limit`` rows before the shuffle.  An owner of a third of all repositories
    therefore never reaches one task whole.
    """
    owned = repositories.filter(F.col("owner_id").isNotNull())
    stars = F.coalesce(F.col("stargazer_count"), F.lit(0))
    everything = owned.groupBy("owner_id").agg(
        F.sum(stars).cast("bigint").alias("total_stars_all"), F.count(F.lit(1)).alias("repositories")
    )
    capped = total_stars(repositories, repo_limit)
    return everything.join(capped, "owner_id", "left").select(
        "owner_id", F.coalesce(F.col("total_stars"), F.lit(0)).cast("bigint").alias("total_stars"),
        "total_stars_all", "repositories",
    )


def zero_filled(df: DataFrame, columns) -> DataFrame:
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def cards_for_accounts(
    accounts: DataFrame,
    repositories: DataFrame,
    log: DataFrame,
    start,
    end,
    repo_limit: int | None = DEFAULT_REPO_LIMIT,
) -> DataFrame:
    """One card per row of ``accounts`` (account_id, login): the six metrics, zero-filled.

    Fact tables are aggregated before joining, so no join multiplies a total.  Contributions
    of user_ids without an account fall away in the left joins.
    """
    activity = activity_metrics(counted_contributions(log, start, end))
    stars = total_stars(repositories, repo_limit).withColumnRenamed("owner_id", "account_id")
    cards = (
        accounts.select("account_id", "login")
        .join(stars, "account_id", "left")
        .join(activity.withColumnRenamed("user_id", "account_id"), "account_id", "left")
    )
    return zero_filled(cards.select("account_id", "login", *METRICS), METRICS)


def activity_cards(accounts, repositories, log, start, end, repo_limit: int | None = DEFAULT_REPO_LIMIT) -> DataFrame:
    """Cards of every account for ``[start, end)``."""
    return cards_for_accounts(accounts, repositories, log, start, end, repo_limit)


def select_users(accounts: DataFrame, cohort_members: DataFrame, cohort: str) -> DataFrame:
    """Accounts whose login exactly equals a non-null login listed for ``cohort``.

    A semi join: a login listed twice still yields one account row.
    """
    listed = cohort_members.filter((F.col("cohort") == F.lit(cohort)) & F.col("login").isNotNull()).select("login")
    return accounts.join(listed, "login", "left_semi").select("account_id", "login")


def cohort_cards(cohort_members, accounts, repositories, log, cohort, start, end, repo_limit=DEFAULT_REPO_LIMIT):
    """Cards for the accounts listed, exactly, in one cohort."""
    return cards_for_accounts(select_users(accounts, cohort_members, cohort), repositories, log, start, end, repo_limit)


def single_login_card(accounts, repositories, log, login: str, start, end, repo_limit=DEFAULT_REPO_LIMIT):
    """The card of one login (exact match), or no row.

    A contribution counts for the user of its first delivery, so all deliveries of the
    contributions that name this user are taken, whomever they name.
    """
    account = accounts.filter(F.col("login") == F.lit(login)).select("account_id", "login")
    ids = account.select(F.col("account_id").alias("user_id"))
    named = log.join(ids, "user_id", "left_semi").select("contribution_id").distinct()
    user_log = log.join(named, "contribution_id", "left_semi")
    owner_repos = repositories.join(ids.withColumnRenamed("user_id", "owner_id"), "owner_id", "left_semi")
    return cards_for_accounts(account, owner_repos, user_log, start, end, repo_limit)


def period_cards(report_periods, accounts, repositories, log, repo_limit=DEFAULT_REPO_LIMIT) -> DataFrame:
    """Cards of every account in every report period, in one job.

    Each counted contribution is matched to the periods containing it, then one aggregate
    keyed by (period, user) computes all activity metrics.  The result is by definition one
    row per account and period, so accounts are paired with every period.
    """
    activity = in_periods(counted_contributions(log), report_periods).groupBy("period_id", "user_id").agg(
        commits_metric(), prs_metric(), issues_metric(), contributed_to_metric(), total_contributions_metric()
    )
    stars = total_stars(repositories, repo_limit).withColumnRenamed("owner_id", "account_id")
    base = accounts.select("account_id", "login").join(stars, "account_id", "left")
    grid = with_periods(base, report_periods)
    cards = grid.join(
        activity.withColumnRenamed("user_id", "account_id"), ["period_id", "account_id"], "left"
    )
    return zero_filled(
        cards.select("period_id", "label", "account_id", "login", *METRICS), METRICS
    )


LAWS = ("non_negative", "contributed_le_sum", "sum_le_total")


def card_law_violations(cards: DataFrame) -> DataFrame:
    """One row per card and broken law (account_id, law); empty on correct cards."""
    m = {c: F.col(c) for c in METRICS}
    bad_value = F.lit(False)
    for c in METRICS:
        bad_value = bad_value | m[c].isNull() | (m[c] < 0)
    three = m["total_commits"] + m["total_prs"] + m["total_issues"]
    checks = F.array(
        F.when(bad_value, F.lit("non_negative")),
        F.when(F.coalesce(m["contributed_to"] > three, F.lit(False)), F.lit("contributed_le_sum")),
        F.when(F.coalesce(three > m["total_contributions"], F.lit(False)), F.lit("sum_le_total")),
    )
    return (
        cards.select("account_id", F.explode(checks).alias("law"))
        .filter(F.col("law").isNotNull())
    )
