"""Rank offers within a group and compare each with the group's mean and extremes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.money import from_cents, mean_money, pct_of, round_div, to_cents


def rank_within(offers: DataFrame, keys, price: str = "price_usd") -> DataFrame:
    """Add price_rank (1 + cheaper offers in the group; ties share, gaps follow) and the
    group's exact mean, min and max, the difference from the unrounded mean and that
    difference as a percentage of it (NULL when the mean is 0).

    All window columns share one partitioning, so the plan has one exchange and one sort.
    """
    group = Window.partitionBy(*keys)
    cents = to_cents(price)
    n = F.count(F.lit(1)).over(group)
    s = F.sum(cents).over(group)
    excess = cents * n - s
    return (offers
            .withColumn("price_rank", F.rank().over(group.orderBy(F.asc_nulls_last(price)))
                        .cast("long"))
            .withColumn("_n", n).withColumn("_s", s)
            .withColumn("avg_price_usd", mean_money("_s", "_n"))
            .withColumn("min_price_usd", F.min(price).over(group))
            .withColumn("max_price_usd", F.max(price).over(group))
            .withColumn("diff_from_avg", from_cents(round_div(cents * F.col("_n") - F.col("_s"),
                                                              "_n")))
            .withColumn("pct_diff_from_avg",
                        pct_of(cents * F.col("_n") - F.col("_s"), "_s"))
            .drop("_n", "_s"))
