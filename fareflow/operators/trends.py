"""Price series: previous observation, change and running low along run dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.money import from_cents, round_div, to_cents


def with_series_changes(daily: DataFrame, series_keys, order: str = "run_date",
                        value: str = "avg_price_usd") -> DataFrame:
    """Add prev_day_avg_price (previous observation), price_change_usd, price_change_pct
    (against the previous rounded value, NULL when it is NULL or 0), all_time_min_price
    (running minimum, this row included) and is_new_low (never NULL)."""
    w = Window.partitionBy(*series_keys).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(value).over(w)
    change_cents = to_cents(value) - to_cents("prev_day_avg_price")
    return (daily
            .withColumn("prev_day_avg_price", prev)
            .withColumn("price_change_usd", F.col(value) - F.col("prev_day_avg_price"))
            .withColumn("price_change_pct",
                        from_cents(round_div(change_cents * 10000, to_cents("prev_day_avg_price"))))
            .withColumn("all_time_min_price", F.min(value).over(running))
            .withColumn("is_new_low", F.coalesce(
                (F.col(value) == F.col("all_time_min_price"))
                & F.col("prev_day_avg_price").isNotNull(), F.lit(False))))
