"""Connected components by repeated contraction, and tables kept between steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back, so later steps
    neither recompute it nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of ``edges`` (src, dst: long); connected vertices share
    a root, which is one of them. An empty graph gives an empty table.

    In each round every vertex joins its smallest neighbour and the graph shrinks to the chosen
    ones, until no edge is left. Vertices are compared by a hash, so the order of ids cannot
    make the rounds many; a hub's edges are combined before they are shuffled.
    """
    def rank(c):
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))

    levels = []
    left = stored(edges.where("src != dst").select("src", "dst").distinct(), "component-edges")
    while left.limit(1).count():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        chosen = stored(both.groupBy("src").agg(F.min(rank("dst")).alias("m"))
                        .withColumn("own", rank("src"))
                        .select(F.col("src").alias("vertex"),
                                F.least("own", "m")["v"].alias("parent")), "component-parents")
        levels.append(chosen)
        left = stored(
            left.join(chosen.select(F.col("vertex").alias("src"), F.col("parent").alias("a")), "src")
            .join(chosen.select(F.col("vertex").alias("dst"), F.col("parent").alias("b")), "dst")
            .where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(), "component-edges")
    if not levels:
        return left.select(F.col("src").alias("vertex"), F.col("dst").alias("root"))
    roots = levels.pop().withColumnRenamed("parent", "root")
    for level in reversed(levels):
        above = roots.select(F.col("vertex").alias("parent"), "root")
        roots = level.join(above, "parent", "left").select(
            "vertex", F.coalesce("root", "parent").alias("root"))
    return roots
