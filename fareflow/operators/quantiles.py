"""Exact order statistics by group without collecting a group anywhere.

Values are first counted per (group, value); a running count over each group's distinct
values then locates the middle ranks. A task holds at most one group's distinct values,
never its rows, so a group holding a third of all offers is still cheap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def middle_values(df: DataFrame, groups, value: str) -> DataFrame:
    """Per group: n, and the values at ranks (n+1) div 2 and n div 2 + 1 (``lo``, ``hi``).

    For odd n both are the middle value; for even n they are the two middle values.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*groups).orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(ordered))
              .withColumn("_n", F.sum("_c").over(whole))
              .withColumn("_lo", F.call_function("div", F.col("_n") + 1, F.lit(2)))
              .withColumn("_hi", F.call_function("div", F.col("_n"), F.lit(2)) + 1))
    covers = lambda r: (F.col("_cum") - F.col("_c") < F.col(r)) & (F.col("_cum") >= F.col(r))
    return (ranked.where(covers("_lo") | covers("_hi"))
            .groupBy(*groups)
            .agg(F.first("_n").alias("n"),
                 F.min(F.when(covers("_lo"), F.col(value))).alias("lo"),
                 F.max(F.when(covers("_hi"), F.col(value))).alias("hi")))
