"""Monitoring reports over classified fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlake.functions.text import fold
from cardlake.functions.time import MICROS_PER_SECOND
from cardlake.operators.responses import latest_cards, resolve_runs, successful_run_cards, response_errors, with_card
from cardlake.operators.cards import METRICS


def outcome_daily_summary(classified_df: DataFrame) -> DataFrame:
    """Attempts, distinct logins and resolved runs per run date and outcome."""
    attempts = classified_df.groupBy("run_date", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("login").alias("logins")
    )
    runs = (
        resolve_runs(classified_df)
        .groupBy("run_date", F.col("chosen.outcome").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("runs_ending"))
    )
    return attempts.join(runs, ["run_date", "outcome"], "left").select(
        "run_date", "outcome", "attempts", "logins",
        F.coalesce(F.col("runs_ending"), F.lit(0)).cast("bigint").alias("runs_ending"),
    )


# The last whole second that a timestamp can hold.
MAX_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def api_error_types(classified_df: DataFrame) -> DataFrame:
    """Error entries of api_error attempts summarised by type."""
    entries = response_errors(classified_df).join(
        classified_df.filter(F.col("outcome") == "api_error").select("attempt_id", "fetched_at"), "attempt_id"
    )
    return entries.groupBy("type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("attempt_id").alias("attempts"),
        F.count_distinct("login").alias("logins"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def rate_limit_waits(classified_df: DataFrame) -> DataFrame:
    """Rate-limited attempts with the parsed quota reset and the wait in seconds."""
    limited = classified_df.filter(F.col("outcome") == "rate_limited")
    text = F.col("rate_limit_reset")
    digits = F.regexp_extract(text, r"(?U)^\s*([0-9]+)\s*$", 1)
    secs = F.when(text.isNotNull() & (digits != ""), F.expr("try_cast(_digits as bigint)"))
    limited = limited.withColumn("_digits", digits)
    # A reset beyond what a timestamp can hold is unknown, and so is the wait.
    reset_at = F.when(secs <= MAX_TIMESTAMP_SECONDS, F.timestamp_seconds(F.least(secs, F.lit(MAX_TIMESTAMP_SECONDS))))
    fetched = F.unix_seconds("fetched_at")
    begun = F.when(F.unix_micros("fetched_at") > fetched * MICROS_PER_SECOND, 1).otherwise(0)
    wait = secs - fetched - begun
    return limited.select(
        "attempt_id", "login", "run_date", "fetched_at", text.alias("reset_text"),
        reset_at.alias("reset_at"), F.when(secs <= MAX_TIMESTAMP_SECONDS, wait).alias("wait_seconds"),
    )


def retry_effort_by_day(classified_df: DataFrame) -> DataFrame:
    """Per run date: runs, successes, first-try successes, failures and attempt counts."""
    runs = resolve_runs(classified_df)
    return runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(F.col("first.outcome") == "ok").alias("first_try"),
        F.count_if(~F.col("succeeded")).alias("failed"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.max("attempts").cast("bigint").alias("max_attempts"),
    )


def card_history(classified_df: DataFrame) -> DataFrame:
    """Each successful run's card with the change of each metric since the login's
    previous successful run.

    The window is partitioned by login; a login has at most one run per calendar day,
    so a partition is bounded by the number of days, not by data volume.
    """
    cards = successful_run_cards(classified_df)
    w = Window.partitionBy("login").orderBy("run_date")
    names = {"total_stars": "d_stars", "total_commits": "d_commits", "total_prs": "d_prs",
             "total_issues": "d_issues", "contributed_to": "d_contributed", "total_contributions": "d_contributions"}
    return cards.select(
        "login", "run_date", F.lag("run_date").over(w).alias("previous_run_date"),
        *[(F.col(m) - F.lag(m).over(w)).alias(d) for m, d in names.items()],
    )


def card_versions(classified_df: DataFrame) -> DataFrame:
    """Each login's published cards as versions: neighbouring successful runs with equal
    metrics are one, and a return to earlier values is a new one.

    Windows are partitioned by login and hold one row per run date.
    """
    by_date = Window.partitionBy("login").orderBy("run_date")
    card = F.struct(*METRICS)
    cards = successful_run_cards(classified_df).withColumn("changed", ~F.lag(card).over(by_date).eqNullSafe(card))
    numbered = cards.withColumn("version", F.count_if("changed").over(by_date))
    versions = numbered.groupBy("login", "version", *METRICS).agg(F.min("run_date").alias("valid_from"), F.count("*").alias("runs"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("login").orderBy("version"))
    return versions.select("login", "version", "valid_from", valid_to.alias("valid_to"), "runs", *METRICS)


def blanked_cards(classified_df: DataFrame) -> DataFrame:
    """Successful runs whose answer held no user, so that zeros replaced the card, with the
    last good run before and the first good one after.

    Windows are partitioned by login and hold one row per run date.
    """
    ok = with_card(classified_df.filter(F.col("outcome") == "ok")).withColumn("is_blank", F.col("payload.data.user").isNull())
    chosen = F.struct("attempt_id", "is_blank", "total_stars", "total_contributions")
    runs = ok.groupBy("login", "run_date").agg(F.min_by(chosen, F.struct("fetched_at", "attempt_id")).alias("run")).select("login", "run_date", "run.*")
    by_date = Window.partitionBy("login").orderBy("run_date")
    good = F.when(~F.col("is_blank"), F.struct("run_date", "total_stars", "total_contributions"))
    last_good = F.last(good, ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    next_good = F.first(good, ignorenulls=True).over(by_date.rowsBetween(1, Window.unboundedFollowing))
    found = runs.withColumns({"last_good": last_good, "next_good": next_good}).filter("is_blank")
    return found.select(
        "login", "run_date", "attempt_id", F.col("last_good.run_date").alias("last_good_date"),
        F.col("last_good.total_stars").alias("lost_stars"), F.col("last_good.total_contributions").alias("lost_contributions"),
        F.col("next_good.run_date").alias("repaired_on"),
    )


def match_response_logins(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each distinct requested login text to an account: exact, folded or none."""
    texts = responses.groupBy("login").agg(F.count(F.lit(1)).alias("attempts"))
    exact = accounts.select("login", F.col("account_id").alias("exact_id"))
    folded = accounts.select(fold(F.col("login")).alias("folded"), F.col("account_id").alias("folded_id"))
    matched = (
        texts.join(exact, "login", "left")
        .withColumn("folded", fold(F.col("login")))
        .join(folded, "folded", "left")
    )
    return matched.select(
        "login",
        F.coalesce(F.col("exact_id"), F.col("folded_id")).alias("account_id"),
        F.when(F.col("exact_id").isNotNull(), F.lit("exact"))
        .when(F.col("folded_id").isNotNull(), F.lit("folded"))
        .otherwise(F.lit("none"))
        .alias("match"),
        "attempts",
    )


def archive_cards_by_account(classified_df: DataFrame, responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Latest archived card per account, resolving login texts to accounts; when several
    texts reach one account, the card with the latest run_date (then attempt_id) wins."""
    cards = latest_cards(successful_run_cards(classified_df))
    matches = match_response_logins(responses, accounts).filter(F.col("account_id").isNotNull())
    joined = cards.join(matches.select("login", "account_id"), "login")
    value_cols = ["run_date", "attempt_id", *METRICS]
    best = joined.groupBy("account_id").agg(
        F.max_by(F.struct(*value_cols), F.struct("run_date", "attempt_id")).alias("c")
    )
    return best.select("account_id", *[F.col(f"c.{c}").alias(c) for c in value_cols])


def archive_activity_reconcile(archived: DataFrame, activity: DataFrame) -> DataFrame:
    """archive minus activity per metric, for every account with an archived card."""
    names = {"total_stars": "diff_stars", "total_commits": "diff_commits", "total_prs": "diff_prs",
             "total_issues": "diff_issues", "contributed_to": "diff_contributed",
             "total_contributions": "diff_contributions"}
    a = archived.alias("a")
    b = activity.alias("b")
    joined = a.join(b, F.col("a.account_id") == F.col("b.account_id"))
    diffs = [(F.col(f"a.{m}") - F.col(f"b.{m}")).alias(d) for m, d in names.items()]
    out = joined.select(F.col("a.account_id").alias("account_id"), F.col("b.login").alias("login"),
                        F.col("a.run_date").alias("run_date"), *diffs)
    differs = F.lit(False)
    for d in names.values():
        differs = differs | (F.col(d) != 0)
    return out.withColumn("differs", differs)


def sample_attempts_for_audit(classified_df: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible sample of attempts with every outcome represented.

    Each attempt draws a uniform number from a hash of its id and the seed, so the same
    seed and input give the same rows on any partitioning.  Attempts under ``fraction``
    are chosen; each outcome's lowest draw is added so that every outcome appears.
    """
    h = F.xxhash64(F.col("attempt_id"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)) / float(1 << 53))
    drawn = classified_df.select("attempt_id", "login", "run_date", "outcome", "body", u.alias("u"))
    lowest = drawn.groupBy("outcome").agg(F.min_by("attempt_id", "u").alias("attempt_id")).select(
        "attempt_id", F.lit(True).alias("is_lowest")
    )
    picked = drawn.join(lowest, "attempt_id", "left").filter((F.col("u") < fraction) | F.col("is_lowest").isNotNull())
    return picked.select("attempt_id", "login", "run_date", "outcome", "body")
