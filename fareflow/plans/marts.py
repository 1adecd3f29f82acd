"""Marts: the price ranking of offers within a search and the price trend of each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.money import mean_money
from fareflow.operators.ranking import rank_within
from fareflow.operators.summaries import search_price_summary
from fareflow.operators.trends import with_series_changes
from fareflow.plans.staging import stg_flights
from fareflow.schemas import (CHEAPEST_ROUTES_COLUMNS, MONEY, PRICE_TRENDS_COLUMNS, SEARCH_KEY,
                              SERIES_KEY)
from fareflow.sources import tables


def cheapest_routes(staged: DataFrame) -> DataFrame:
    """Every staged offer ranked by price within its search key and compared with the
    search's exact mean, minimum and maximum."""
    ranked = rank_within(staged.select(*SEARCH_KEY, "airline", "flight_number",
                                       "duration_minutes", "stops", "travel_class", "price_usd"),
                         SEARCH_KEY)
    return ranked.select(*CHEAPEST_ROUTES_COLUMNS)


def cheapest_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_routes(stg_flights(tables.flight_searches(spark, data_dir)))


def daily_prices(staged: DataFrame) -> DataFrame:
    """Per search key: exact mean price rounded to cents, minimum and offer count."""
    cents = (F.col("price_usd") * 100).cast("long")
    return (staged.groupBy(*SEARCH_KEY)
            .agg(F.sum(cents).alias("sum_cents"), F.count(F.lit(1)).alias("offer_count"),
                 F.min("price_usd").alias("min_price_usd")))


def trends_from_daily(daily: DataFrame) -> DataFrame:
    """From per-search sums to the trend mart: mean, lag, change and running low."""
    per_key = (daily.groupBy(*SEARCH_KEY)
               .agg(F.sum("sum_cents").alias("sum_cents"),
                    F.sum("offer_count").cast("long").alias("offer_count"),
                    F.min("min_price_usd").alias("min_price_usd"))
               .where(F.col("offer_count") > 0)
               .withColumn("avg_price_usd", mean_money("sum_cents", "offer_count")))
    out = with_series_changes(per_key, SERIES_KEY)
    return out.select(
        *SEARCH_KEY, "avg_price_usd", "min_price_usd", "offer_count", "prev_day_avg_price",
        F.col("price_change_usd").cast(MONEY).alias("price_change_usd"),
        "price_change_pct", "all_time_min_price", "is_new_low").select(*PRICE_TRENDS_COLUMNS)


def price_trends(searches: DataFrame) -> DataFrame:
    """The trend mart straight from stored searches.

    Each search's sum, count and minimum are taken inside its row, so no offer is
    exploded or shuffled; the per-search rows are hash-partitioned once by series key,
    which serves both the per-key aggregation and the series window.
    """
    summary = search_price_summary(searches).repartition(*SERIES_KEY)
    return trends_from_daily(summary)


def price_trends_from_staged(staged: DataFrame) -> DataFrame:
    """The trend mart from staged offers (one row per offer)."""
    return trends_from_daily(daily_prices(staged))


def price_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_trends(tables.flight_searches(spark, data_dir))


def ordered_trends(trends: DataFrame) -> DataFrame:
    """The trend mart sorted by search key, for presenting."""
    return trends.orderBy(*SEARCH_KEY)
