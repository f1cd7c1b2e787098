"""Reports over counted contributions, accounts, repositories and cohorts.

Hot users and repositories are expected (a bot writes a tenth of the log).  The reports
therefore reduce with aggregates first (map-side combined), and any window that needs an
order runs over per-user *daily* rows, whose count per user is bounded by the calendar
rather than by how active the user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlake.functions.kinds import CANONICAL_KINDS, kind_name, normalized_kind
from cardlake.functions.text import fold, trim_ws
from cardlake.functions.time import MICROS_PER_SECOND, day_start, utc_day, utc_month
from cardlake.operators.cards import (
    DEFAULT_REPO_LIMIT,
    commits_metric,
    issues_metric,
    prs_metric,
    stars_capped_and_all,
    total_stars,
)
from cardlake.operators.contributions import counted_contributions, dealt_by_id, first_deliveries


def inactive_accounts(accounts: DataFrame, log: DataFrame, start, end) -> DataFrame:
    """Accounts with no counted contribution in [start, end), with their last activity
    before start."""
    counted = counted_contributions(log)
    from cardlake.functions.time import instant

    per_user = counted.groupBy("user_id").agg(
        F.count_if((F.col("occurred_at") >= instant(start)) & (F.col("occurred_at") < instant(end))).alias("n"),
        F.max(F.when(F.col("occurred_at") < instant(start), F.col("occurred_at"))).alias("last_active_at"),
    )
    joined = accounts.join(per_user.withColumnRenamed("user_id", "account_id"), "account_id", "left")
    return joined.filter(F.coalesce(F.col("n"), F.lit(0)) == 0).select(
        "account_id", "login", "account_type", "last_active_at"
    )


def stars_all_repositories(accounts: DataFrame, repositories: DataFrame, repo_limit=DEFAULT_REPO_LIMIT) -> DataFrame:
    """Per account: stars over all owned repositories, over the first ``repo_limit``, and
    the number owned."""
    stars = stars_capped_and_all(repositories, repo_limit).withColumnRenamed("owner_id", "account_id")
    joined = accounts.select("account_id").join(stars, "account_id", "left")
    return joined.select(
        "account_id",
        F.coalesce(F.col("total_stars_all"), F.lit(0)).cast("bigint").alias("total_stars"),
        F.coalesce(F.col("total_stars"), F.lit(0)).cast("bigint").alias("capped_stars"),
        F.coalesce(F.col("repositories"), F.lit(0)).cast("bigint").alias("repositories"),
    )


def star_distribution(accounts: DataFrame, repositories: DataFrame, repo_limit=DEFAULT_REPO_LIMIT) -> DataFrame:
    """Accounts and stars per account type and power-of-ten bucket of the star total."""
    stars = total_stars(repositories, repo_limit).withColumnRenamed("owner_id", "account_id")
    totals = accounts.select("account_id", "account_type").join(stars, "account_id", "left").select(
        "account_type", F.coalesce(F.col("total_stars"), F.lit(0)).cast("bigint").alias("t")
    )
    bucket = (
        F.when(F.col("t") == 0, F.lit(0))
        .when(F.col("t") < 0, F.lit(-1))
        .otherwise(F.length(F.col("t").cast("string")))
        .cast("int")
    )
    return totals.groupBy("account_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("t").cast("bigint").alias("stars")
    )


def cards_rollup_by_type(period_cards_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sums of the six metrics by (period, account type), by period and overall."""
    typed = period_cards_df.join(accounts.select("account_id", "account_type"), "account_id")
    sums = {"total_stars": "sum_stars", "total_commits": "sum_commits", "total_prs": "sum_prs",
            "total_issues": "sum_issues", "contributed_to": "sum_contributed",
            "total_contributions": "sum_contributions"}
    rolled = typed.rollup("period_id", "account_type").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("accounts"),
        *[F.sum(m).cast("bigint").alias(s) for m, s in sums.items()],
    )
    # grouping_id: 0 for (period, type), 1 for (period), 3 for the grand total.
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("period_id", "account_type", level.alias("level"), "accounts", *sums.values())


def top_starred_owners(accounts: DataFrame, repositories: DataFrame, k: int = 100, repo_limit=DEFAULT_REPO_LIMIT):
    """The k existing accounts with the most credited stars; ties by account_id."""
    stars = stars_capped_and_all(repositories, repo_limit).withColumnRenamed("owner_id", "account_id")
    ranked = (
        accounts.select("account_id", "login")
        .join(stars, "account_id", "left")
        .select(
            "account_id", "login",
            F.coalesce(F.col("total_stars"), F.lit(0)).cast("bigint").alias("total_stars"),
            F.coalesce(F.col("repositories"), F.lit(0)).cast("bigint").alias("repositories"),
        )
        .orderBy(F.col("total_stars").desc(), F.col("account_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total_stars").desc(), F.col("account_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "login", "total_stars",
                         "repositories")


def cohort_membership(cohort_members: DataFrame, accounts: DataFrame) -> DataFrame:
    """(cohort, account_id, login): a row's trimmed login equals an account login exactly;
    repeats count once."""
    typed = cohort_members.filter(F.col("login").isNotNull()).select("cohort", trim_ws(F.col("login")).alias("login"))
    return typed.join(accounts.select("account_id", "login"), "login").select("cohort", "account_id", "login").distinct()


def _total_contributions(log: DataFrame, start, end) -> DataFrame:
    return counted_contributions(log, start, end).groupBy("user_id").agg(F.count(F.lit(1)).alias("total_contributions"))


def cohort_leaderboard(cohort_members, accounts, log, start, end, k: int = 10) -> DataFrame:
    """Each cohort's top k members by total contributions, ties by login."""
    members = cohort_membership(cohort_members, accounts)
    totals = _total_contributions(log, start, end).withColumnRenamed("user_id", "account_id")
    scored = members.join(totals, "account_id", "left").withColumn(
        "total_contributions", F.coalesce(F.col("total_contributions"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("cohort").orderBy(F.col("total_contributions").desc(), F.col("login").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("cohort", "rank", "account_id", "login", "total_contributions")
    )


def cohort_period_totals(cohort_members, accounts, log, report_periods) -> DataFrame:
    """Per cohort and report period: members, active members and summed metrics."""
    from cardlake.operators.common import in_periods, with_periods

    members = cohort_membership(cohort_members, accounts)
    per_user = (
        in_periods(counted_contributions(log), report_periods)
        .groupBy("period_id", "user_id")
        .agg(commits_metric(), prs_metric(), issues_metric(), F.count(F.lit(1)).alias("total_contributions"))
        .withColumnRenamed("user_id", "account_id")
    )
    grid = with_periods(members, report_periods)
    joined = grid.join(per_user, ["period_id", "account_id"], "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.groupBy("cohort", "period_id", "label").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(z("total_contributions") > 0).alias("active_members"),
        *[F.sum(z(c)).cast("bigint").alias(c) for c in ("total_commits", "total_prs", "total_issues",
                                                         "total_contributions")],
    )


def kind_rollup_by_month(log: DataFrame) -> DataFrame:
    """Contributions and distinct users by month and kind, with month subtotals and a
    grand total."""
    counted = counted_contributions(log).select(
        utc_month(F.col("occurred_at")).alias("month"), kind_name(F.col("kind_code")).alias("kind"), "user_id"
    )
    rolled = counted.rollup("month", "kind").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("contributions"),
        F.count_distinct("user_id").alias("users"),
    )
    is_total = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("month", "kind", is_total.alias("is_total"), "contributions", "users")


def late_arrival_profile(log: DataFrame) -> DataFrame:
    """How late first deliveries land, by month of occurrence and lag band."""
    first = first_deliveries(log).filter(F.col("occurred_at").isNotNull())
    lag = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("occurred_at"))
    hour = 3_600 * MICROS_PER_SECOND
    band = (
        F.when(lag < hour, "under_1h").when(lag < 24 * hour, "1h_to_1d").when(lag < 7 * 24 * hour, "1d_to_7d")
        .when(lag < 30 * 24 * hour, "7d_to_30d").otherwise("over_30d")
    )
    month = utc_month(F.col("occurred_at"))
    next_month = day_start(F.add_months(month, 1))
    return (
        first.select(month.alias("month"), band.alias("band"), lag.alias("lag"),
                     (F.col("ingested_at") >= next_month).alias("after"))
        .groupBy("month", "band")
        .agg(F.count(F.lit(1)).alias("contributions"), F.count_if("after").alias("after_month"),
             F.floor(F.max("lag") / MICROS_PER_SECOND).cast("bigint").alias("max_lag_seconds"))
    )


def delivery_quality_report(log: DataFrame, accounts: DataFrame, repositories: DataFrame) -> DataFrame:
    """One row counting copies, redeliveries, bad kinds, missing times and dangling ids.

    Flags of single rows are counted while scanning, and users and repositories are looked up
    once each, with their number of rows.  Only copies and redeliveries need the rows of an
    id together; for them a row is its id, its ingested_at and a hash of the rest.
    """
    norm = normalized_kind(F.col("kind"))
    valid = F.coalesce(norm.isin(*CANONICAL_KINDS), F.lit(False))
    flags = log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("bad_kind"),
        F.count_if(valid & ~F.coalesce(F.col("kind").isin(*CANONICAL_KINDS), F.lit(False))).alias("dirty_kind"),
        F.count_if(F.col("occurred_at").isNull()).alias("null_occurred"),
        F.count_if(F.col("repo_id").isNull()).alias("null_repo"),
    )

    def unknown(key, known, name):
        per_key = log.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.join(known, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(name))

    users = unknown("user_id", accounts.select(F.col("account_id").alias("user_id")), "unknown_user")
    repos = unknown("repo_id", repositories.select("repo_id"), "repo_without_row")

    rest = F.xxhash64(*[c for c in log.columns if c not in ("contribution_id", "ingested_at")], *[F.col(c).isNull() for c in ("repo_id", "kind", "occurred_at")])
    deliveries = dealt_by_id(log.select("contribution_id", "ingested_at", rest.alias("rest")))
    distinct = deliveries.groupBy("contribution_id", "ingested_at", "rest").agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct.groupBy("contribution_id").agg(
        F.sum(F.col("copies") - 1).alias("more"), F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")
    )
    ids = per_id.agg(
        F.count(F.lit(1)).alias("ids"),
        F.coalesce(F.sum("more"), F.lit(0)).alias("exact_copies"),
        F.count_if(F.col("first") != F.col("last")).alias("redelivered_ids"),
    )
    return flags.crossJoin(ids).crossJoin(users).crossJoin(repos).select(
        "rows", "ids", "exact_copies", "redelivered_ids", "bad_kind", "dirty_kind", "null_occurred", "unknown_user",
        # Rows without a repository match none either.
        (F.col("repo_without_row") - F.col("null_repo")).alias("unknown_repo"), "null_repo",
    )


def orphan_contributions(log: DataFrame, accounts: DataFrame, repositories: DataFrame) -> DataFrame:
    """First deliveries whose user or non-null repository does not exist."""
    first = first_deliveries(log, extra=("kind",))
    flagged = (
        first.join(accounts.select(F.col("account_id").alias("user_id"), F.lit(True).alias("has_user")), "user_id",
                   "left")
        .join(repositories.select("repo_id", F.lit(True).alias("has_repo")), "repo_id", "left")
        .withColumn("missing_user", F.col("has_user").isNull())
        .withColumn("missing_repo", F.col("repo_id").isNotNull() & F.col("has_repo").isNull())
    )
    return flagged.filter(F.col("missing_user") | F.col("missing_repo")).select(
        "contribution_id", "user_id", "repo_id", "kind", "occurred_at", "missing_user", "missing_repo"
    )


def clean_cohort_members(cohort_members: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects): one row per cohort and matched account; unmatched typed rows.

    A row's trimmed login matches an account exactly, else after case folding.
    """
    rows = cohort_members.withColumn("typed", trim_ws(F.col("login"))).withColumn("row_key", F.monotonically_increasing_id())
    usable = rows.filter(F.col("typed").isNotNull() & (F.col("typed") != ""))
    exact = accounts.select(F.col("login").alias("typed"), F.col("account_id").alias("exact_id"))
    folded = accounts.select(fold(F.col("login")).alias("folded"), F.col("account_id").alias("folded_id"))
    matched = (
        usable.join(exact, "typed", "left")
        .withColumn("folded", fold(F.col("typed")))
        .join(folded, "folded", "left")
        .withColumn("account_id", F.coalesce(F.col("exact_id"), F.col("folded_id")))
    )
    good = matched.filter(F.col("account_id").isNotNull())
    clean = (
        good.groupBy("cohort", "account_id")
        .agg(F.min("added_at").alias("first_added"), F.count(F.lit(1)).alias("rows"))
        .join(accounts.select("account_id", "login"), "account_id")
        .select("cohort", "account_id", "login", "first_added", "rows")
    )
    rejects = rows.join(good.select("row_key"), "row_key", "left_anti").select("cohort", "login", "added_at")
    return clean, rejects


def repo_contributor_counts(log: DataFrame, repositories: DataFrame, start, end) -> DataFrame:
    """Per repository in [start, end): contributors, main-kind counts and ownership."""
    counted = counted_contributions(log, start, end).filter(F.col("repo_id").isNotNull())
    per_repo = counted.groupBy("repo_id").agg(
        F.count_distinct("user_id").alias("contributors"),
        commits_metric().alias("commits"), prs_metric().alias("prs"), issues_metric().alias("issues"),
        F.count(F.lit(1)).alias("contributions"),
    )
    known = repositories.select("repo_id", "owner_id", F.lit(True).alias("known"))
    return per_repo.join(known, "repo_id", "left").select(
        "repo_id", "owner_id", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "contributors", "commits", "prs", "issues", "contributions",
    )


def repo_new_contributors(log: DataFrame) -> DataFrame:
    """Per repository and month: contributions, active and first-time contributors."""
    counted = counted_contributions(log).filter(F.col("repo_id").isNotNull()).select(
        "repo_id", "user_id", utc_month(F.col("occurred_at")).alias("month")
    )
    per_user_month = counted.groupBy("repo_id", "user_id", "month").agg(F.count(F.lit(1)).alias("n"))
    # A window over the few months of a contributor, where a join would count the log twice.
    first_month = F.min("month").over(Window.partitionBy("repo_id", "user_id"))
    dated = per_user_month.withColumn("first_month", first_month)
    return dated.groupBy("repo_id", "month").agg(
        F.sum("n").cast("bigint").alias("contributions"),
        F.count(F.lit(1)).alias("active_contributors"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_contributors"),
    )


def activity_share_by_account_type(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month, each account type's count and share of counted contributions."""
    counted = counted_contributions(log).select("user_id", utc_month(F.col("occurred_at")).alias("month"))
    per_user = counted.groupBy("month", "user_id").agg(F.count(F.lit(1)).alias("n"))
    typed = per_user.join(
        accounts.select(F.col("account_id").alias("user_id"), "account_type"), "user_id", "left"
    ).withColumn("account_type", F.coalesce(F.col("account_type"), F.lit("NONE")))
    per_type = typed.groupBy("month", "account_type").agg(F.sum("n").cast("bigint").alias("contributions"))
    month_total = F.sum("contributions").over(Window.partitionBy("month"))
    return per_type.select("month", "account_type", "contributions",
                           (F.col("contributions") / month_total).cast("double").alias("share"))


def top_repositories_per_period(log, repositories, report_periods, k: int = 10) -> DataFrame:
    """The k most active repositories of every report period."""
    from cardlake.operators.common import in_periods

    per_repo = (
        in_periods(counted_contributions(log).filter(F.col("repo_id").isNotNull()), report_periods)
        .groupBy("period_id", "repo_id")
        .agg(F.count(F.lit(1)).alias("contributions"), F.count_distinct("user_id").alias("contributors"))
    )
    w = Window.partitionBy("period_id").orderBy(F.col("contributions").desc(), F.col("repo_id").asc())
    top = per_repo.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return top.join(repositories.select("repo_id", "name", "owner_id"), "repo_id", "left").select(
        "period_id", "rank", "repo_id", "name", "owner_id", "contributions", "contributors"
    )


def _user_days(log: DataFrame) -> DataFrame:
    """Counted contributions per user and UTC day."""
    return (
        counted_contributions(log)
        .select("user_id", utc_day(F.col("occurred_at")).alias("day"))
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weekly_sliding_activity(log: DataFrame) -> DataFrame:
    """Per user, contributions and active days in every 7-day window sliding by a day.

    Contributions are first reduced to per-user days; each active day then feeds the
    seven windows that contain it.
    """
    days = _user_days(log)
    starts = days.select("user_id", "n", F.explode(F.sequence(F.date_sub("day", 6), F.col("day"))).alias("ws"))
    return starts.groupBy("user_id", "ws").agg(
        F.sum("n").cast("bigint").alias("contributions"), F.count(F.lit(1)).alias("active_days")
    ).select(
        "user_id", day_start(F.col("ws")).alias("window_start"), day_start(F.date_add("ws", 7)).alias("window_end"),
        "contributions", "active_days",
    )


def contribution_streaks(log: DataFrame, start, end) -> DataFrame:
    """Per user: active days in [start, end) (dates), longest consecutive run, its first
    day, and the streak ending the day before end."""
    from cardlake.functions.time import to_date

    s, e = to_date(start), to_date(end)
    days = _user_days(log).filter((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "grp").agg(F.min("day").alias("run_start"), F.max("day").alias("run_end"),
                                                 F.count(F.lit(1)).alias("len"))
    last_day = F.date_sub(F.lit(e), 1)
    return runs.groupBy("user_id").agg(
        F.sum("len").cast("bigint").alias("active_days"),
        F.max("len").cast("bigint").alias("longest"),
        F.min_by("run_start", F.struct((-F.col("len")).alias("l"), F.col("run_start").alias("s"))).alias("longest_start"),
        F.coalesce(F.max(F.when(F.col("run_end") == last_day, F.col("len"))), F.lit(0)).cast("bigint").alias("current"),
    )


def activity_spikes(log: DataFrame, min_count: int = 10, sigmas: float = 4.0, lookback_days: int = 28,
                    min_days: int = 7) -> DataFrame:
    """User-days far above the user's trailing four-week norm.

    The baseline covers the ``lookback_days`` before the day, from the user's first
    active day on, with inactive days as zeros.  Sums come from a range window over the
    user's active days only, so no zero rows are materialised.
    """
    days = _user_days(log).withColumn("d", F.unix_date("day"))
    w_user = Window.partitionBy("user_id")
    w_back = Window.partitionBy("user_id").orderBy("d").rangeBetween(-lookback_days, -1)
    stats = days.select(
        "user_id", "day", "n", "d",
        F.min("d").over(w_user).alias("first_d"),
        F.coalesce(F.sum("n").over(w_back), F.lit(0)).alias("s1"),
        F.coalesce(F.sum(F.col("n") * F.col("n")).over(w_back), F.lit(0)).alias("s2"),
    )
    n_days = F.least(F.lit(lookback_days), F.col("d") - F.col("first_d"))
    with_n = stats.filter(F.col("n") >= min_count).withColumn("k", n_days).filter(F.col("k") >= min_days)
    mean = F.col("s1") / F.col("k")
    var_num = F.col("k") * F.col("s2") - F.col("s1") * F.col("s1")  # k^2 * variance, exact
    sd = F.sqrt(var_num.cast("double")) / F.col("k")
    return (
        with_n.select("user_id", "day", F.col("n").alias("contributions"), mean.alias("baseline_mean"),
                      sd.alias("sd"), var_num.alias("var_num"))
        .filter(F.col("contributions") > F.col("baseline_mean") + sigmas * F.col("sd"))
        .select("user_id", "day", "contributions", F.col("baseline_mean").cast("double").alias("baseline_mean"),
                F.when(F.col("var_num") > 0, (F.col("contributions") - F.col("baseline_mean")) / F.col("sd"))
                .cast("double").alias("z"))
    )


SESSION_GAP_MINUTES = 30


def activity_sessions(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per user, working sessions: runs of contributions with gaps under ``gap_minutes``.

    Ordering a hot user's whole history in one task is avoided: the previous
    contribution is found inside (user, UTC day) partitions, and only for the first
    contribution of a day does it come from the user's previous active day, through a
    window over per-day summary rows (at most one per calendar day).  Session starts are
    carried the same way, then one aggregate keyed by (user, session start) summarises
    each session.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    events = counted_contributions(log).select(
        "user_id", "repo_id", kind_name(F.col("kind_code")).alias("kind"),
        F.unix_micros("occurred_at").alias("t"), utc_day(F.col("occurred_at")).alias("day"),
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("t")
    by_day = Window.partitionBy("user_id").orderBy("day")
    day_rows = events.groupBy("user_id", "day").agg(F.max("t").alias("last_t"))
    prev_day_last = day_rows.select("user_id", "day", F.lag("last_t").over(by_day).alias("prev_last"))
    flagged = (
        events.withColumn("prev_t", F.lag("t").over(in_day))
        .join(prev_day_last, ["user_id", "day"])
        .withColumn("prev", F.coalesce(F.col("prev_t"), F.col("prev_last")))
        .withColumn("starts", F.col("prev").isNull() | (F.col("t") - F.col("prev") >= gap))
        .withColumn("start_here", F.when(F.col("starts"), F.col("t")))
        .withColumn("start_in_day", F.max("start_here").over(in_day))
    )
    day_start_max = flagged.groupBy("user_id", "day").agg(F.max("start_here").alias("day_last_start"))
    carried = day_start_max.select(
        "user_id", "day",
        F.max("day_last_start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried_start"),
    )
    sessions = (
        flagged.join(carried, ["user_id", "day"])
        .withColumn("session", F.coalesce(F.col("start_in_day"), F.col("carried_start")))
        .groupBy("user_id", "session")
        .agg(
            F.max("t").alias("last_t"),
            F.count(F.lit(1)).alias("contributions"),
            F.count_distinct("repo_id").alias("repositories"),
            F.array_sort(F.collect_set("kind")).alias("kinds"),
        )
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros(F.col("last_t") + gap).alias("session_end"),
        "contributions", "repositories", "kinds",
    )


def contributor_retention(log: DataFrame) -> DataFrame:
    """Monthly first-contribution cohorts and how many of them are active later.

    A user's cohort is the UTC month of their first counted contribution.  One row per
    cohort month and later (or same) month with activity: cohort_users, active_users,
    months_since and retention = active_users / cohort_users.  Everything is reduced
    to distinct (user, month) pairs first, so a very active user weighs one row per
    month.
    """
    user_months = (
        counted_contributions(log)
        .select("user_id", utc_month(F.col("occurred_at")).alias("month"))
        .distinct()
    )
    firsts = user_months.groupBy("user_id").agg(F.min("month").alias("first_month"))
    sizes = firsts.groupBy("first_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        user_months.join(firsts, "user_id")
        .groupBy("first_month", "month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "first_month").select(
        "first_month", "month",
        F.months_between("month", "first_month").cast("int").alias("months_since"),
        "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).cast("double").alias("retention"),
    )


def owner_inbound_activity(log: DataFrame, repositories: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    """Per account owning repositories: counted contributions received on them in
    [start, end), how many came from other users, and how many distinct other users
    contributed.  Contributions are aggregated per repository before meeting the
    ownership table, so a popular repository is one row in that join."""
    counted = counted_contributions(log, start, end).filter(F.col("repo_id").isNotNull())
    per_repo_user = counted.groupBy("repo_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    owners = repositories.filter(F.col("owner_id").isNotNull()).select("repo_id", "owner_id")
    joined = per_repo_user.join(owners, "repo_id")
    per_owner = joined.groupBy("owner_id").agg(
        F.count_distinct("repo_id").alias("active_repositories"),
        F.sum("n").cast("bigint").alias("contributions"),
        F.sum(F.when(F.col("user_id") != F.col("owner_id"), F.col("n")).otherwise(F.lit(0))).cast("bigint")
        .alias("from_others"),
        F.count_distinct(F.when(F.col("user_id") != F.col("owner_id"), F.col("user_id"))).alias("outside_contributors"),
    )
    return accounts.select(F.col("account_id").alias("owner_id"), "login").join(per_owner, "owner_id").select(
        F.col("owner_id").alias("account_id"), "login", "active_repositories", "contributions", "from_others",
        "outside_contributors",
    )


def repository_bus_factor(log: DataFrame, start, end) -> DataFrame:
    """Per repository: the fewest contributors whose counted contributions in
    [start, end) cover at least half of the repository's total (its bus factor).

    Columns: repo_id, contributions, contributors, bus_factor and top_share (the largest
    single contributor's share).  Contributions without a user or repository are left
    out.  Per (repository, user) counts are reduced to a histogram of count levels, i.e.
    how many users made exactly n contributions, before any ordering.  The ranking window
    then runs over distinct levels, whose number per repository grows with the square
    root of its contributions, so a repository with millions of contributors is still a
    small sorted partition.  Users on one level are interchangeable, so the answer is
    exact: take whole levels from the top, then as many users of the crossing level as
    the remaining half needs.
    """
    counted = counted_contributions(log, start, end).filter(
        F.col("repo_id").isNotNull() & F.col("user_id").isNotNull()
    )
    per_user = counted.groupBy("repo_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    levels = per_user.groupBy("repo_id", "n").agg(F.count(F.lit(1)).alias("users"))
    top_down = Window.partitionBy("repo_id").orderBy(F.col("n").desc())
    running = top_down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("repo_id")
    level_total = F.col("n") * F.col("users")
    ranked = levels.select(
        "repo_id", "n", "users",
        F.sum(level_total).over(running).alias("covered"),
        F.sum("users").over(running).alias("users_so_far"),
        F.sum(level_total).over(whole).alias("contributions"),
        F.sum("users").over(whole).alias("contributors"),
        F.max("n").over(whole).alias("top_n"),
    )
    before = F.col("covered") - level_total
    crossing = ranked.filter((F.col("covered") * 2 >= F.col("contributions")) & (before * 2 < F.col("contributions")))
    # Users needed from the crossing level: smallest j with 2 * (before + j * n) >= total.
    needed = F.expr("(contributions - 2 * (covered - n * users) + 2 * n - 1) div (2 * n)")
    return crossing.select(
        "repo_id",
        F.col("contributions").cast("bigint").alias("contributions"),
        F.col("contributors").cast("bigint").alias("contributors"),
        (F.col("users_so_far") - F.col("users") + needed).cast("bigint").alias("bus_factor"),
        (F.col("top_n") / F.col("contributions")).cast("double").alias("top_share"),
    )


def period_steps(report_periods: DataFrame) -> DataFrame:
    """(period_id, previous_period_id) for each report period that directly follows
    another of the same calendar length: the previous one ends exactly where it starts
    and spans the same number of months (2024 then 2025, H1 then H2, Q1 then Q2)."""
    span = F.months_between(F.col("end_at"), F.col("start_at"))
    periods = report_periods.select("period_id", "start_at", "end_at", span.alias("span"))
    cur, prev = periods.alias("cur"), periods.alias("prev")
    return cur.join(
        prev, (F.col("prev.end_at") == F.col("cur.start_at")) & (F.col("prev.span") == F.col("cur.span"))
    ).select(F.col("cur.period_id").alias("period_id"), F.col("prev.period_id").alias("previous_period_id"))


def cohort_period_ranks(cohort_members, accounts, log, report_periods) -> DataFrame:
    """Every cohort member's rank in each report period by counted contributions.

    rank follows SQL RANK(): one more than the number of members of the cohort with more
    contributions in the period, so tied members share a rank.  Members are first reduced
    to a histogram of (cohort, period, total) levels; only that histogram is ordered, and
    each member reads its rank back by a join on its level.  A large cohort, most of whose
    members tie at zero, is therefore never sorted member by member in one task.
    """
    from cardlake.operators.common import in_periods, with_periods

    members = cohort_membership(cohort_members, accounts)
    per_user = (
        in_periods(counted_contributions(log), report_periods)
        .groupBy("period_id", "user_id")
        .agg(F.count(F.lit(1)).alias("total_contributions"))
        .withColumnRenamed("user_id", "account_id")
    )
    scored = (
        with_periods(members, report_periods)
        .join(per_user, ["period_id", "account_id"], "left")
        .withColumn("total_contributions", F.coalesce(F.col("total_contributions"), F.lit(0)).cast("bigint"))
    )
    levels = scored.groupBy("cohort", "period_id", "total_contributions").agg(F.count(F.lit(1)).alias("at_level"))
    above = Window.partitionBy("cohort", "period_id").orderBy(F.col("total_contributions").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = levels.select(
        "cohort", "period_id", "total_contributions",
        (F.coalesce(F.sum("at_level").over(above), F.lit(0)) + 1).cast("bigint").alias("rank"),
    )
    return scored.join(ranks, ["cohort", "period_id", "total_contributions"]).select(
        "cohort", "period_id", "label", "account_id", "login", "total_contributions", "rank"
    )


def card_rank_movement(cohort_members, accounts, log, report_periods) -> DataFrame:
    """How each cohort member's rank moved from one report period to the next period of
    the same length (see ``period_steps`` and ``cohort_period_ranks``).

    One row per cohort, period with a predecessor, and member: both periods' totals and
    ranks, and rank_change = previous_rank - rank (positive when the member moved up).
    The ranks are computed once: each rank row is emitted in its role as the current
    period of every step ending in it and as the previous period of every step starting
    from it, and one aggregate keyed by (cohort, member, step) pairs the two roles.
    """
    steps = period_steps(report_periods)

    def role(period: str, is_current: bool) -> DataFrame:
        step = F.struct("period_id", "previous_period_id", F.lit(is_current).alias("is_current"))
        return steps.select(F.col(period).alias("period_id"), step.alias("step"))

    roles_of = role("period_id", True).union(role("previous_period_id", False))

    ranks = cohort_period_ranks(cohort_members, accounts, log, report_periods)
    roles = ranks.join(roles_of, "period_id").select(
        "cohort", "account_id", "login", "label", "total_contributions", "rank",
        "step",
    )
    is_cur = F.col("step.is_current")

    def when_current(c, current=True):
        return F.max(F.when(is_cur if current else ~is_cur, F.col(c)))

    paired = roles.groupBy("cohort", "account_id", "step.period_id", "step.previous_period_id").agg(
        F.max("login").alias("login"),
        when_current("label").alias("label"), when_current("label", False).alias("previous_label"),
        when_current("total_contributions").alias("total_contributions"),
        when_current("total_contributions", False).alias("previous_total"),
        when_current("rank").alias("rank"), when_current("rank", False).alias("previous_rank"),
    )
    return paired.filter(F.col("rank").isNotNull() & F.col("previous_rank").isNotNull()).select(
        "cohort", "period_id", "label", "previous_period_id", "previous_label", "account_id", "login",
        "total_contributions", "previous_total", "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
    )
