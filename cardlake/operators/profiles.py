"""What an account's profile shows besides its card: milestones, standing and calendar.

A user may write a tenth of all contributions.  So contributions are first counted per day,
and only rows of single days or minutes are ever put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlake.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_micros, to_date, utc_day
from cardlake.operators.cards import METRICS
from cardlake.operators.contributions import counted_contributions

# All powers of ten that a bigint holds.
MILESTONES = [10**k for k in range(19)]


def _running_total(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds ``before``, the sum of ``n`` over the rows of ``keys`` that come before in ``order``."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def contribution_milestones(log: DataFrame) -> DataFrame:
    """When each user reached the 1st, 10th, 100th, ... contribution, by occurred_at and then id.

    Contributions are numbered without sorting a user's whole history.  Daily counts and
    their running total give the day of each milestone, counts by minute of that day the
    minute, and only that minute's contributions are ranked.
    """
    minute = floor_micros(F.col("occurred_at"), 60 * MICROS_PER_SECOND)
    day = floor_micros(F.col("occurred_at"), MICROS_PER_DAY)
    counted = counted_contributions(log).select("user_id", "contribution_id", "repo_id", "occurred_at", day.alias("day"), minute.alias("minute"))

    days = _running_total(counted.groupBy("user_id", "day").agg(F.count("*").alias("n")), ["user_id"], "day")
    reached = F.filter(F.array(*[F.lit(m).cast("bigint") for m in MILESTONES]), lambda m: (m > F.col("before")) & (m <= F.col("before") + F.col("n")))
    in_day = days.select("user_id", "day", F.col("before").alias("before_day"), F.explode(reached).alias("milestone"))

    minutes = counted.join(in_day, ["user_id", "day"]).groupBy("user_id", "milestone", "before_day", "minute").agg(F.count("*").alias("n"))
    rank = F.col("milestone") - F.col("before_day") - F.col("before")
    in_minute = _running_total(minutes, ["user_id", "milestone"], "minute").where(rank.between(1, F.col("n")))
    in_minute = in_minute.select("user_id", "milestone", "minute", rank.alias("rank"))

    order = Window.partitionBy("user_id", "milestone").orderBy("occurred_at", "contribution_id")
    ranked = counted.join(in_minute, ["user_id", "minute"]).withColumn("place", F.row_number().over(order))
    return ranked.where("place = rank").select("user_id", "milestone", F.col("occurred_at").alias("reached_at"), "contribution_id", "repo_id")


PERCENTILE_COLUMNS = dict(zip(METRICS, ("pct_stars", "pct_commits", "pct_prs", "pct_issues", "pct_contributed", "pct_contributions")))
BIN_BITS = 10


def _bin(value: Column) -> Column:
    """A number that never falls as the value rises, and that values share only if their
    ``BIN_BITS`` highest bits are equal; there are at most 2**16 of them."""
    dropped = F.greatest(F.length(F.bin(value)) - BIN_BITS, F.lit(0))
    return dropped * 2**BIN_BITS + F.call_function("shiftright", value, dropped)


def shares_below(values: DataFrame, column: str, total: int) -> DataFrame:
    """Per distinct non-negative integer in ``column``: the share, of ``total``, of rows with a smaller one.

    The values are counted first.  Running totals over bins of values, and within each bin,
    take the place of one sort of all values.
    """
    counts = values.groupBy(column).agg(F.count("*").alias("n")).withColumn("bin", _bin(F.col(column)))
    bins = _running_total(counts.groupBy("bin").agg(F.sum("n").alias("n")), [], "bin").select("bin", F.col("before").alias("before_bin"))
    within = _running_total(counts, ["bin"], column).join(bins, "bin")
    return within.select(column, ((F.col("before_bin") + F.col("before")) / F.lit(total)).alias("share"))


def card_percentiles(cards: DataFrame) -> DataFrame:
    """Each account's share of accounts with a strictly smaller value, for every card metric.

    ``cards`` is read once for each metric, so pass a stored table.
    """
    total = cards.count()
    ranked = cards
    for metric, name in PERCENTILE_COLUMNS.items():
        ranked = ranked.join(shares_below(cards.select(metric), metric, total).withColumnRenamed("share", name), metric)
    return ranked.select("account_id", "login", *PERCENTILE_COLUMNS.values())


def contribution_calendars(accounts: DataFrame, log: DataFrame, start, end) -> DataFrame:
    """Each account's contributions per UTC day of ``[start, end)`` as weeks from Sunday to
    Saturday; days outside the period are null.

    A user's active days, at most as many as the period has, are gathered in order and the
    gaps between them filled with zeros.
    """
    start, end = to_date(start), to_date(end)
    n_days = max((end - start).days, 0)
    lead = (start.weekday() + 1) % 7 if n_days else 0
    n_weeks = -(-(lead + n_days) // 7)

    day = F.datediff(utc_day(F.col("occurred_at")), F.lit(start)).alias("day")
    daily = counted_contributions(log, start, max(start, end)).groupBy("user_id", day).agg(F.count("*").alias("n"))
    active = daily.groupBy(F.col("user_id").alias("account_id")).agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("days"))
    active = accounts.select("account_id", "login").join(active, "account_id", "left")
    active = active.withColumn("days", F.coalesce("days", F.array().cast("array<struct<day:int,n:bigint>>")))

    def cells(value, n) -> Column:
        return F.array_repeat(F.lit(value).cast("bigint"), n)

    def until(entry: Column, i: Column) -> Column:
        previous = F.when(i > 0, F.get("days", i - 1).day).otherwise(-1)
        return F.concat(cells(0, entry.day - previous - 1), F.array(entry.n))

    last = F.coalesce(F.get("days", F.size("days") - 1).day, F.lit(-1))
    grid = F.concat(cells(None, lead), F.flatten(F.transform("days", until)), cells(0, n_days - 1 - last), cells(None, 7 * n_weeks - lead - n_days))
    weeks = F.transform(F.sequence(F.lit(1), F.lit(7 * n_weeks - 6), F.lit(7)), lambda at: F.slice("grid", at, 7)) if n_weeks else F.array().cast("array<array<bigint>>")
    total = F.aggregate("days", F.lit(0).cast("bigint"), lambda sum_, entry: sum_ + entry.n)
    return active.withColumn("grid", grid).select(
        "account_id", "login", weeks.alias("weeks"), total.alias("total_contributions"), F.size("days").cast("bigint").alias("active_days")
    )
