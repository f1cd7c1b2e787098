"""Jobs over the archive of stats-API fetch attempts.

Each attempt is decoded and classified once (``classified``); every other job starts from
that DataFrame.  When several jobs read it, write it once (``ingest_responses``) or
checkpoint it, since JSON parsing is the costly step.

A *run* is all attempts sharing (login, run_date), logins compared exactly.  Per-run and
per-login reductions are aggregates (``min_by``/``max_by`` over an ordering struct), not
windows, so a login with an unusual number of attempts is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.response_body import (
    PARSED,
    SINGLE,
    body_fields,
    card_columns,
    decode_columns,
    parse_columns,
    star_total,
)
from cardlake.operators.cards import METRICS


def decoded(responses: DataFrame) -> DataFrame:
    """Responses with ``is_malformed``, ``payload`` and the decoded body fields.

    The body is parsed in its own projection, so the parse runs once per row however
    many columns read it.  The decoded row then passes through a one-element ``inline``
    generator: the optimizer cannot push a later filter on an outcome below a generator,
    so filters are evaluated on decoded columns instead of re-parsing the body.
    """
    parsed = responses.select(
        "*", *[c.alias(name) for name, c in parse_columns(F.col("body")).items()]
    )
    cols = decode_columns(F.col("body"), F.col(PARSED), F.col(SINGLE))
    staged = parsed.select(
        *responses.columns, cols["is_malformed"].alias("is_malformed"), cols["payload"].alias("payload")
    )
    fields = body_fields(F.col("payload"))
    dec = staged.select("*", *[v.alias(k) for k, v in fields.items()])
    return dec.select(F.inline(F.array(F.struct(*[F.col(c) for c in dec.columns]))))


def outcome_column() -> Column:
    """Ordered checks; the first true one names the outcome."""
    return (
        F.when(F.col("status_code").isNull() | F.col("body").isNull(), F.lit("transport_error"))
        .when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.coalesce(F.col("rate_limit_remaining") == F.lit("0"), F.lit(False)), F.lit("rate_limited"))
        .when(F.col("is_malformed"), F.lit("malformed"))
        .when(F.coalesce(F.col("error_count"), F.lit(0)) > 0, F.lit("api_error"))
        .otherwise(F.lit("ok"))
    )


def classified(responses: DataFrame) -> DataFrame:
    """Every attempt, decoded, with ``outcome`` and ``detail`` (failed ones kept)."""
    dec = decoded(responses)
    with_outcome = dec.withColumn("outcome", outcome_column())
    detail = (
        F.when(F.col("outcome") == "http_error", F.col("body"))
        .when(F.col("outcome") == "rate_limited", F.col("rate_limit_reset"))
    )
    return with_outcome.withColumn("detail", detail)


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per attempt with its strictly decoded counters and a malformed flag."""
    dec = decoded(responses)
    return dec.select(
        "attempt_id", "login", "is_malformed", "commits", "issues", "prs", "calendar_total",
        "contributed_count", "stars", F.col("error_count").cast("bigint").alias("error_count"),
    )


def classify_responses(classified_df: DataFrame) -> DataFrame:
    return classified_df.select("attempt_id", "login", "run_date", "fetched_at", "status_code", "outcome", "detail")


def with_card(classified_df: DataFrame) -> DataFrame:
    """Adds the six card metrics decoded from each attempt's body (zero-filled)."""
    return classified_df.select("*", *[v.alias(k) for k, v in card_columns(
        {k: F.col(k) for k in ("commits", "issues", "prs", "calendar_total", "contributed_count", "stars")}
    ).items()])


def attempt_cards(classified_df: DataFrame) -> DataFrame:
    """The card carried by each ok attempt, before runs are resolved."""
    return with_card(classified_df.filter(F.col("outcome") == "ok")).select(
        "attempt_id", "login", "run_date", "fetched_at", *METRICS
    )


def response_errors(classified_df: DataFrame) -> DataFrame:
    """One row per entry of the errors list of each api_error attempt, in array order."""
    entries = classified_df.filter(F.col("outcome") == "api_error").select(
        "attempt_id", "login", F.posexplode(F.col("payload")["errors"]).alias("position", "entry")
    )
    return entries.select(
        "attempt_id",
        "login",
        F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("entry")["type"], F.lit("")).alias("type"),
        F.coalesce(F.col("entry")["message"], F.lit("")).alias("message"),
    )


def response_stars(decoded_df: DataFrame) -> DataFrame:
    """Star sum and node count of each attempt whose body decodes, whatever its outcome."""
    return decoded_df.filter(F.col("is_malformed") == F.lit(False)).select(
        "attempt_id", star_total(F.col("stars")).alias("total_stars"),
        F.when(F.col("stars").isNotNull(), F.size("stars")).otherwise(0).alias("node_count"),
    )


def _attempt_struct(*extra: str) -> Column:
    return F.struct("attempt_id", "fetched_at", "outcome", *extra)


def resolve_runs(classified_df: DataFrame, with_cards: bool = False) -> DataFrame:
    """One row per run (login, run_date): the first ok attempt, else the last failure.

    Columns: login, run_date, attempts, succeeded, chosen (struct of attempt_id,
    fetched_at, outcome and, with ``with_cards``, the six metrics), first (the run's
    earliest attempt, for retry statistics).
    """
    src = with_card(classified_df) if with_cards else classified_df
    extra = METRICS if with_cards else ()
    is_ok = F.col("outcome") == "ok"
    order = F.struct("fetched_at", "attempt_id")
    runs = src.groupBy("login", "run_date").agg(
        F.min_by(_attempt_struct(*extra), F.when(is_ok, order)).alias("first_ok"),
        F.max_by(_attempt_struct(*extra), order).alias("last"),
        F.min_by(F.struct("attempt_id", "outcome"), order).alias("first"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return runs.select(
        "login",
        "run_date",
        "attempts",
        F.col("first_ok").isNotNull().alias("succeeded"),
        F.coalesce(F.col("first_ok"), F.col("last")).alias("chosen"),
        "first",
    )


def resolve_attempts(classified_df: DataFrame) -> DataFrame:
    runs = resolve_runs(classified_df)
    return runs.select(
        "login", "run_date", F.col("chosen.attempt_id").alias("attempt_id"),
        F.col("chosen.fetched_at").alias("fetched_at"), F.col("chosen.outcome").alias("outcome"),
        "attempts", "succeeded",
    )


def run_cards(classified_df: DataFrame) -> DataFrame:
    """The card of every successful run, from its first ok attempt; ``attempts`` counts
    all attempts of the run.  One aggregate pass over all attempts."""
    runs = resolve_runs(classified_df, with_cards=True).filter(F.col("succeeded"))
    return runs.select(
        "login", "run_date", F.col("chosen.attempt_id").alias("attempt_id"),
        F.col("chosen.fetched_at").alias("fetched_at"), "attempts",
        *[F.col(f"chosen.{m}").alias(m) for m in METRICS],
    )


def successful_run_cards(classified_df: DataFrame) -> DataFrame:
    """login, run_date, fetched_at, attempt_id and metrics of every successful run."""
    runs = resolve_runs(classified_df.filter(F.col("outcome") == "ok"), with_cards=True)
    return runs.select(
        "login", "run_date", F.col("chosen.fetched_at").alias("fetched_at"),
        F.col("chosen.attempt_id").alias("attempt_id"), *[F.col(f"chosen.{m}").alias(m) for m in METRICS],
    )


CARD_COLUMNS = ("login", "run_date", "fetched_at", "attempt_id", *METRICS)


def latest_cards(cards: DataFrame) -> DataFrame:
    """Each login's card from its latest successful run (a failed run leaves it).

    ``cards`` may hold several attempts of a run; its first one counts, by fetched_at and
    then attempt_id.
    """
    value_cols = [c for c in CARD_COLUMNS if c != "login"]
    order = F.struct("run_date", (-F.unix_micros("fetched_at")).alias("first"), (-F.col("attempt_id")).alias("lowest"))
    latest = cards.groupBy("login").agg(F.max_by(F.struct(*value_cols), order).alias("c"))
    return latest.select("login", *[F.col(f"c.{c}").alias(c) for c in value_cols])


def archive_cards(classified_df: DataFrame) -> DataFrame:
    """Each login's newest successful card, as the daily job would have left it."""
    return latest_cards(successful_run_cards(classified_df))


def cards_as_of(classified_df: DataFrame, as_of) -> DataFrame:
    """Each login's card as it stood on ``as_of``: runs after that date are ignored."""
    cards = latest_cards(successful_run_cards(classified_df.filter(F.col("run_date") <= F.lit(as_of))))
    return cards.select("login", "run_date", "attempt_id", "fetched_at", *METRICS)


def card_freshness(classified_df: DataFrame, as_of) -> DataFrame:
    """Per login: runs, last run, last success, days stale and failed runs since."""
    runs = resolve_runs(classified_df.filter(F.col("run_date") <= F.lit(as_of)))
    per_login = runs.groupBy("login").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("run_date").alias("last_run_date"),
        F.max(F.when(F.col("succeeded"), F.col("run_date"))).alias("last_success_date"),
        # failed runs after the last success; computed with a second pass below
    )
    failed = runs.filter(~F.col("succeeded")).select("login", F.col("run_date").alias("failed_date"))
    since = (
        failed.join(per_login.select("login", "last_success_date"), "login")
        .filter(F.col("last_success_date").isNull() | (F.col("failed_date") > F.col("last_success_date")))
        .groupBy("login")
        .agg(F.count(F.lit(1)).alias("failed_runs_since"))
    )
    return per_login.join(since, "login", "left").select(
        "login", "runs", "last_run_date", "last_success_date",
        F.datediff(F.lit(as_of), F.col("last_success_date")).cast("int").alias("days_stale"),
        F.coalesce(F.col("failed_runs_since"), F.lit(0)).cast("bigint").alias("failed_runs_since"),
    )
