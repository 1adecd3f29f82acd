"""Trend rows that changed after they were first shown, because searches were stored late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.money import mean_money
from fareflow.operators.summaries import search_price_summary
from fareflow.plans.marts import trends_from_daily
from fareflow.schemas import SEARCH_KEY, SERIES_KEY
from fareflow.sources import tables
from fareflow.sources.warehouse import materialize


def restated_trends(searches: DataFrame) -> DataFrame:
    """Search keys whose previous price, running low or new-low flag in today's trend mart differ
    from the mart of the day that first showed them (``first_shown``).

    A search is known from the day it was stored, at the earliest from its run date. A trend row only
    depends on its own series, so each row is compared with what was known of its series on the day
    it appeared; no earlier mart is rebuilt.
    """
    known = F.greatest("run_date", F.to_date("pulled_at"))
    daily = materialize(
        search_price_summary(searches.withColumn("known", known), ["known"])
        .groupBy(*SEARCH_KEY, "known")
        .agg(F.sum("sum_cents").alias("sum_cents"), F.sum("offer_count").alias("offer_count"),
             F.min("min_price_usd").alias("min_price_usd")).where("offer_count > 0"), "known-prices")
    shown = daily.groupBy(*SEARCH_KEY).agg(F.min("known").alias("first_shown"))
    series = daily.select(*SERIES_KEY, F.col("run_date").alias("seen"), "known", "sum_cents", "offer_count")
    earlier = F.when(F.col("seen") < F.col("run_date"), F.col("seen"))
    first = (shown.join(series, SERIES_KEY).where("seen <= run_date AND known <= first_shown")
             .groupBy(*SEARCH_KEY, "first_shown", "seen")
             .agg(mean_money(F.sum("sum_cents"), F.sum("offer_count")).alias("price"))
             .groupBy(*SEARCH_KEY, "first_shown")
             .agg(F.max_by("price", earlier).alias("first_prev_avg"), F.min("price").alias("first_low"),
                  F.max_by("price", "seen").alias("own"))
             .withColumn("first_is_new_low", F.col("first_prev_avg").isNotNull()
                         & (F.col("own") == F.col("first_low"))))
    pairs = [("first_prev_avg", "prev_day_avg_price"), ("first_low", "all_time_min_price"),
             ("first_is_new_low", "is_new_low")]
    same = F.lit(True)
    for then, now in pairs:
        same = same & F.col(then).eqNullSafe(F.col(now))
    return (first.join(trends_from_daily(daily), SEARCH_KEY).where(~same)
            .select(*SEARCH_KEY, "first_shown", *(c for pair in pairs for c in pair)))


def restated_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_trends(tables.flight_searches(spark, data_dir))
