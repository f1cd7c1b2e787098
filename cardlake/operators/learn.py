"""Models over per-account activity features, with Spark ML.

Features are aggregates computed in Spark; models are Spark ML estimators trained on the
cluster (no data is collected).  Each job holds out a deterministic share of its
labelled rows (by a hash of the key) and reports the held-out score beside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.kinds import CANONICAL_KINDS
from cardlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from cardlake.operators.contributions import counted_contributions
from cardlake.session import landed

KIND_FEATURES = [f"share_{k.lower()}" for k in CANONICAL_KINDS] + ["share_other"]
NUMERIC_FEATURES = [
    "log_contributions", "log_active_days", "log_repositories", "per_active_day", "night_share",
    "weekend_share", "private_share", *KIND_FEATURES,
]


def holdout(key, percent: int = 20):
    """True for a stable ``percent`` share of keys."""
    return F.pmod(F.xxhash64(key, F.lit(17)), F.lit(100)) < percent


def account_features(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Per account: activity level, kind mix, timing and breadth features (zeros for
    inactive accounts)."""
    counted = counted_contributions(log)
    hour = F.floor(F.pmod(F.unix_micros("occurred_at"), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR)
    dow = F.dayofweek(utc_day(F.col("occurred_at")))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(utc_day(F.col("occurred_at"))).alias("active_days"),
        F.count_distinct("repo_id").alias("repositories"),
        F.count_if(hour < 6).alias("night"),
        F.count_if(dow.isin(1, 7)).alias("weekend"),
        F.count_if("is_private").alias("private"),
        *[F.count_if(F.col("kind_code") == i).alias(f"k{i}") for i in range(len(CANONICAL_KINDS) + 1)],
    ]
    per_user = counted.groupBy("user_id").agg(*aggs).withColumnRenamed("user_id", "account_id")
    joined = accounts.select("account_id", "login", "account_type").join(per_user, "account_id", "left").fillna(0)
    n = F.greatest(F.col("n"), F.lit(1))
    shares = [(F.col(f"k{i}") / n).alias(KIND_FEATURES[i - 1]) for i in range(1, len(CANONICAL_KINDS) + 1)]
    return joined.select(
        "account_id", "login", "account_type", F.col("n").alias("contributions"),
        F.log1p("n").alias("log_contributions"), F.log1p("active_days").alias("log_active_days"),
        F.log1p("repositories").alias("log_repositories"),
        (F.col("n") / F.greatest(F.col("active_days"), F.lit(1))).alias("per_active_day"),
        (F.col("night") / n).alias("night_share"), (F.col("weekend") / n).alias("weekend_share"),
        (F.col("private") / n).alias("private_share"), *shares, (F.col("k0") / n).alias("share_other"),
    )


COMMENT_FEATURES = [
    "log_comments", "new_wordings", "new_beginnings", "mean_length", "length_spread", "weekend_comments", "foreign_letters",
]
BEGINNING = 20


def comment_features(comments: DataFrame) -> DataFrame:
    """Per commenting user (``account_id``): how many comments, and how far they vary.

    A wording is a text in lower case with its numbers left out, so that a filled-in template
    counts once.
    """
    wording = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), "[0-9]+", "#")
    rows = comments.select(
        F.col("user_id").alias("account_id"), F.xxhash64(wording).alias("wording"), F.xxhash64(F.left(wording, F.lit(BEGINNING))).alias("beginning"),
        F.char_length(wording).alias("length"), F.dayofweek(utc_day(F.col("posted_at"))).isin(1, 7).alias("weekend"),
        wording.rlike("[^\\x00-\\x7f]").alias("foreign"),
    )
    n = F.count("*")
    return rows.groupBy("account_id").agg(
        F.log1p(n).alias("log_comments"), (F.count_distinct("wording") / n).alias("new_wordings"), (F.count_distinct("beginning") / n).alias("new_beginnings"),
        F.log1p(F.avg("length")).alias("mean_length"), (F.stddev_pop("length") / (F.avg("length") + 1)).alias("length_spread"),
        (F.count_if("weekend") / n).alias("weekend_comments"), (F.count_if("foreign") / n).alias("foreign_letters"),
    )


def bot_account_classifier(accounts: DataFrame, log: DataFrame, repositories: DataFrame, comments: DataFrame,
                           reviews: DataFrame) -> DataFrame:
    """Score how likely each account is automated, from what it does.

    Accounts that people reviewed are the labels; those whose id is divisible by 4 are held
    out of training (``is_held_out``).  Behaviour is how comments vary, contributions and
    owned repositories; names and account types are not used.  Without reviews of both kinds
    to learn from, every account scores the share of automated ones (0.5 without reviews).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    owned = repositories.filter(F.col("owner_id").isNotNull()).groupBy(F.col("owner_id").alias("account_id")).agg(F.log1p(F.count("*")).alias("log_owned"))
    verdicts = reviews.filter(F.col("is_automated").isNotNull()).select("account_id", F.col("is_automated").cast("double").alias("label"))
    data = account_features(accounts, log).join(owned, "account_id", "left").join(comment_features(comments), "account_id", "left")
    columns = [*NUMERIC_FEATURES, "log_owned", *COMMENT_FEATURES]
    data = data.fillna(0.0, columns).join(verdicts, "account_id", "left")
    held_out = F.col("label").isNotNull() & (F.pmod("account_id", F.lit(4)) == 0)
    data = data.withColumn("is_held_out", held_out)

    training = data.filter(F.col("label").isNotNull() & ~F.col("is_held_out"))
    share = verdicts.join(accounts, "account_id", "left_semi").filter(F.pmod("account_id", F.lit(4)) != 0).agg(F.avg("label").alias("share")).first().share
    if share in (None, 0.0, 1.0):
        return data.select("account_id", F.lit(0.5 if share is None else share).alias("score"), "is_held_out")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]).fit(training)
    scored = model.transform(data.drop("label"))
    return scored.select("account_id", vector_to_array("probability")[1].alias("score"), "is_held_out")


def weekly_counts(log: DataFrame) -> DataFrame:
    """Counted contributions per user and week (weeks start on Monday, UTC)."""
    day = utc_day(F.col("occurred_at"))
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))
    counted = counted_contributions(log).select("user_id", monday.alias("week"))
    return counted.groupBy("user_id", "week").agg(F.count(F.lit(1)).alias("n"))


def contribution_forecast(log: DataFrame, history_weeks: int = 12) -> DataFrame:
    """Forecast each active user's contributions in the week after the last week of data.

    Features are the user's counts in the previous 1, 2-4 and 5-12 weeks (zeros where
    inactive); a pooled linear regression (non-negative prediction) is fitted on every
    user-week of history and evaluated on the final four weeks, held out from training.
    Returns user_id, week_start, forecast, last_week, mean_4w, holdout_mae.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    weeks = weekly_counts(log)
    last_week = weeks.agg(F.max("week").alias("w")).first()["w"]
    # Each active week contributes to the features of the following history_weeks weeks.
    spread = weeks.select(
        "user_id", "n", F.explode(F.sequence(F.lit(1), F.lit(history_weeks))).alias("lag"), "week"
    ).select("user_id", "n", "lag", F.date_add("week", F.col("lag") * 7).alias("target_week"))
    feats = spread.groupBy("user_id", "target_week").agg(
        F.sum(F.when(F.col("lag") == 1, F.col("n")).otherwise(0)).alias("f1"),
        F.sum(F.when(F.col("lag").between(2, 4), F.col("n")).otherwise(0)).alias("f4"),
        F.sum(F.when(F.col("lag") >= 5, F.col("n")).otherwise(0)).alias("f12"),
    )
    labelled = feats.join(
        weeks.withColumnRenamed("week", "target_week"), ["user_id", "target_week"], "left"
    ).withColumn("label", F.coalesce(F.col("n"), F.lit(0)).cast("double"))
    # Training, test and forecast all read these rows.
    next_week = F.date_add(F.lit(last_week), 7)
    labelled = landed(labelled.filter(F.col("target_week") <= next_week).drop("n"), "weekly_features")
    assembler = VectorAssembler(inputCols=["f1", "f4", "f12"], outputCol="features")
    cutoff = F.date_sub(F.lit(last_week), 21)
    history = labelled.filter(F.col("target_week") <= F.lit(last_week))
    train = history.filter(F.col("target_week") < cutoff)
    test = history.filter(F.col("target_week") >= cutoff)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(assembler.transform(train))
    mae = (
        model.transform(assembler.transform(test))
        .agg(F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))).alias("m"))
        .first()["m"]
    )
    upcoming = labelled.filter(F.col("target_week") == next_week)
    predicted = model.transform(assembler.transform(upcoming))
    return predicted.select(
        "user_id", F.col("target_week").alias("week_start"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col("f1").cast("bigint").alias("last_week"), (F.col("f4") + F.col("f1")).cast("double").alias("sum_4w"),
        F.lit(mae).cast("double").alias("holdout_mae"),
    ).withColumn("mean_4w", F.col("sum_4w") / 4).drop("sum_4w")


def activity_profile_clusters(accounts: DataFrame, log: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster active accounts by kind mix and activity level with k-means.

    Returns account_id, login, account_type, cluster, contributions, the dominant kind of
    its cluster centre, and the clustering's silhouette score.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = account_features(accounts, log).filter(F.col("contributions") > 0)
    cols = ["log_contributions", "log_active_days", "log_repositories", *KIND_FEATURES]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    clustered = model.transform(feats)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(clustered)
    dominant = clustered.groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in KIND_FEATURES]
    )
    best = F.greatest(*[F.col(c) for c in KIND_FEATURES])
    label = F.coalesce(*[F.when(F.col(c) == best, F.lit(c[len("share_"):].upper())) for c in KIND_FEATURES])
    dominant = dominant.select("cluster", label.alias("dominant_kind"))
    return clustered.join(dominant, "cluster").select(
        "account_id", "login", "account_type", F.col("cluster").cast("int").alias("cluster"), "contributions",
        "dominant_kind", F.lit(silhouette).cast("double").alias("silhouette"),
    )
