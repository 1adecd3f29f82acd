"""Graph algorithms on airport networks, as iterated DataFrame joins.

Vertices and edges are DataFrames; every round is a join and an aggregation, so the
work is spread over the cluster however large the network grows. The driver only sees
whether anything changed. Inputs and round results are written as reliable checkpoints
in the session's checkpoint folder, so a round reads files instead of recomputing the
whole chain of earlier rounds.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import checkpoint_root


def _checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back (cuts lineage)."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/fareflow/graph-rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _any(df: DataFrame, condition) -> bool:
    return df.where(condition).limit(1).count() > 0


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between distinct vertices, once each."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")) \
        .where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _unfinished(rounds: int) -> RuntimeError:
    return RuntimeError(f"the graph rounds did not settle within {rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = 10_000) -> DataFrame:
    """(vertex, component, size): component is the smallest vertex id reachable.

    Min-label propagation: each round every vertex takes the smallest label among its own
    and its neighbours'; it stops when no label drops, and raises if labels still drop after
    ``max_rounds``.
    """
    links = _checkpointed(undirected(edges))
    labels = _checkpointed(vertices.select("vertex").distinct()
                           .select("vertex", F.col("vertex").alias("label")))
    for _ in range(max_rounds):
        offered = (links.join(labels.withColumnRenamed("vertex", "src"), "src")
                   .groupBy(F.col("dst").alias("vertex")).agg(F.min("label").alias("offer")))
        labels = _checkpointed(
            labels.join(offered, "vertex", "left")
            .select("vertex", F.least("label", "offer").alias("label"),
                    F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("dropped")))
        if not _any(labels, F.col("dropped")):
            break
        labels = labels.drop("dropped")
    else:
        raise _unfinished(max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("vertex", F.col("label").alias("component"), "size")


def cheapest_paths(edges: DataFrame, source: str, max_rounds: int = 10_000) -> DataFrame:
    """(vertex, cost, hops) from ``source`` over weighted directed edges (src, dst, weight).

    Bellman-Ford on (cost, hops) pairs compared in that order, so among the cheapest paths
    the one with fewest edges wins. Weights must be positive; it stops when no vertex
    improves, and raises if one still does after ``max_rounds``.
    """
    edges = _checkpointed(edges.select("src", "dst", "weight"))
    weight_type = edges.schema["weight"].dataType
    best = _checkpointed(edges.sparkSession.createDataFrame([(source,)], "vertex string")
                         .select("vertex", F.lit(0).cast(weight_type).alias("cost"),
                                 F.lit(0).alias("hops")))
    for _ in range(max_rounds):
        reached = (best.join(edges.withColumnRenamed("src", "vertex"), "vertex")
                   .groupBy(F.col("dst").alias("vertex"))
                   .agg(F.min(F.struct((F.col("cost") + F.col("weight")).cast(weight_type)
                                       .alias("cost"), (F.col("hops") + 1).alias("hops")))
                        .alias("offer")))
        current = F.struct("cost", "hops")
        best = _checkpointed(
            best.join(reached, "vertex", "full")
            .select("vertex",
                    F.when(F.col("cost").isNull() | (F.col("offer") < current), F.col("offer"))
                    .otherwise(current).alias("b"),
                    F.coalesce(F.col("cost").isNull() | (F.col("offer") < current), F.lit(False))
                    .alias("improved"))
            .select("vertex", "b.cost", "b.hops", "improved"))
        if not _any(best, F.col("improved")):
            break
        best = best.drop("improved")
    else:
        raise _unfinished(max_rounds)
    return best.drop("improved")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-9, rounds_per_check: int = 12,
             max_rounds: int = 2000) -> DataFrame:
    """(vertex, rank): the PageRank fixed point, with the rank of vertices without
    out-edges spread evenly over all vertices (ranks sum to 1).

    Even shares, whether of teleports or of such vertices, raise all vertices alike. So the
    fixed point is proportional to the visits that start once at every vertex and follow
    edges with probability ``damping``, and one total turns those visits into ranks. Rounds
    run ``rounds_per_check`` at a time between checkpoints until no vertex gains more than
    ``tolerance`` more; an error is raised if that takes over ``max_rounds``.
    """
    v = _checkpointed(vertices.select("vertex").distinct())
    out = edges.select("src", "dst").distinct()
    degree = out.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = _checkpointed(out.join(degree, "src")
                          .select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w")))
    visits = _checkpointed(v.select("vertex", F.lit(1.0).alias("visits")))
    for _ in range(0, max_rounds, rounds_per_check):
        before = visits
        for _ in range(rounds_per_check):
            arrived = (visits.withColumnRenamed("vertex", "src").join(links, "src")
                       .groupBy(F.col("dst").alias("vertex"))
                       .agg(F.sum(F.col("visits") * F.col("w")).alias("arrived")))
            visits = v.join(arrived, "vertex", "left").select(
                "vertex", (1.0 + F.coalesce("arrived", F.lit(0.0))).alias("visits"))
        visits = _checkpointed(visits)
        gained = visits.join(before.withColumnRenamed("visits", "old"), "vertex")
        if not _any(gained, F.col("visits") - F.col("old") > tolerance):
            break
    else:
        raise _unfinished(max_rounds)
    total = visits.agg(F.sum("visits")).first()[0]
    return visits.select("vertex", (F.col("visits") / F.lit(total)).alias("rank"))
