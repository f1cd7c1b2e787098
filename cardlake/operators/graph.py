"""Graph jobs over the contribution network, as iterative DataFrame plans.

The graph is a table of edges, and the jobs iterate with joins and aggregates until
nothing changes; only scalars (a convergence test, a rank total) reach the driver.  The
state of every step is written to the session's checkpoint folder, so the lineage, and a
lost executor's recomputation, stay one step long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.contributions import counted_contributions
from cardlake.session import landed


def component_labels(edges: DataFrame) -> DataFrame:
    """The connected component of every linked node, named by its smallest node.

    ``edges`` has two columns of node ids; the result has ``node`` and ``component``, with a
    row for each node that is linked to another one.  Large-star and small-star steps
    alternate until the edges no longer change.  Each links nodes to the smallest node they
    know of, so a long chain halves with each step and a hub keeps one edge per neighbour.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).cast("bigint").alias("high"), F.least(a, b).cast("bigint").alias("low"))
    links = landed(links.where("high != low").distinct(), "component_links")
    before = None
    while True:
        ends = links.select(F.col("high").alias("at"), F.col("low").alias("to")).union(links.select("low", "high"))
        smallest = ends.groupBy("at").agg(F.min("to").alias("least")).select(F.col("at").alias("low"), F.least("at", "least").alias("least"))
        large = links.join(smallest, "low").select("high", F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = landed(small.union(lowest).distinct(), "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())


def collaborator_components(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Connected components of accounts linked through shared repositories.

    A repository links each of its contributors to the smallest one, so a popular
    repository adds one edge per contributor instead of one per pair of contributors.
    """
    members = landed(
        counted_contributions(log)
        .filter(F.col("repo_id").isNotNull())
        .select(F.col("user_id").alias("account_id"), "repo_id")
        .distinct()
        .join(accounts.select("account_id"), "account_id", "left_semi"),
        "repository_members",
    )
    first = members.groupBy("repo_id").agg(F.min("account_id").alias("first_id"))
    labels = component_labels(members.join(first, "repo_id").select("account_id", "first_id"))
    labels = (
        members.select("account_id").distinct()
        .join(labels, F.col("account_id") == F.col("node"), "left")
        .select("account_id", F.coalesce("component", "account_id").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("account_id", "component_id", "component_size")


def account_influence_rank(log: DataFrame, repositories: DataFrame, accounts: DataFrame, damping: float = 0.85,
                           tolerance: float = 1e-6) -> DataFrame:
    """PageRank over accounts: contributors point at the owners of the repositories they
    contribute to, weighted by contribution count; dangling rank and teleport are
    spread uniformly.  Iterates until no rank can be further than ``tolerance``, relative
    to its value, from the limit."""
    nodes = landed(accounts.select("account_id").distinct(), "rank_nodes")
    n = nodes.count()
    owners = repositories.filter(F.col("owner_id").isNotNull()).select("repo_id", F.col("owner_id").alias("dst"))
    weighted = (
        counted_contributions(log)
        .filter(F.col("repo_id").isNotNull())
        .groupBy(F.col("user_id").alias("src"), "repo_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(owners, "repo_id")
        .filter(F.col("src") != F.col("dst"))
        .join(nodes.select(F.col("account_id").alias("src")), "src", "left_semi")
        .join(nodes.select(F.col("account_id").alias("dst")), "dst", "left_semi")
        .groupBy("src", "dst")
        .agg(F.sum("n").alias("w"))
    )
    weighted = landed(weighted, "rank_weights")
    out_w = weighted.groupBy("src").agg(F.sum("w").alias("total_w"))
    edges = weighted.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p"))
    edges = landed(edges, "rank_edges")
    has_out = out_w.select(F.col("src").alias("account_id"), F.lit(True).alias("has_out"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).join(has_out, "account_id", "left")
    ranks = landed(ranks, "ranks")
    dangling = ranks.filter(F.col("has_out").isNull()).agg(F.sum("rank").alias("dm")).first()["dm"] or 0.0
    while True:
        inflow = (
            edges.join(ranks.select(F.col("account_id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        new = landed(
            ranks.join(inflow.withColumnRenamed("dst", "account_id"), "account_id", "left")
            .select(
                "account_id", "has_out", F.col("rank").alias("old"),
                ((1.0 - damping) / n + damping * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n)))
                .alias("rank"),
            ),
            "ranks",
        )
        # One pass gives both the convergence test and the next step's dangling mass.
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d"),
            F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))).alias("dm"),
        ).first()
        ranks = new.drop("old")
        dangling = stats["dm"] or 0.0
        # What is left of the way shrinks by the damping factor with each step.
        if stats["d"] is None or stats["d"] < tolerance * (1 - damping):
            break
    total = ranks.agg(F.sum("rank").alias("s")).first()["s"]
    return ranks.select("account_id", (F.col("rank") / F.lit(total)).alias("rank"))
