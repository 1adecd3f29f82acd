"""Reports over the marts: the dashboard questions and the price alerts.

Each takes the mart (or staged offers) it reads and returns a DataFrame; ``*_job``
variants read the stored searches from a data folder and build their input first.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.plans.marts import cheapest_routes, price_trends
from fareflow.plans.staging import stg_flights
from fareflow.schemas import MONEY, SERIES_KEY
from fareflow.sources import tables
from fareflow.sources.warehouse import materialize

HUB = "QHX"


def _staged(spark, data_dir):
    return stg_flights(tables.flight_searches(spark, data_dir))


def _trends(spark, data_dir):
    return price_trends(tables.flight_searches(spark, data_dir))


def min_price_by_airline(offers: DataFrame) -> DataFrame:
    """Lowest staged fare per exact airline value (NULL is one group)."""
    return offers.groupBy("airline").agg(F.min("price_usd").alias("min_price_usd"))


def min_price_by_airline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_price_by_airline(_staged(spark, data_dir))


def new_low_count(trends: DataFrame) -> DataFrame:
    """One row: how many trend rows mark a new low (0 when none)."""
    return trends.agg(F.count_if(F.col("is_new_low")).cast("long").alias("new_low_count"))


def new_low_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_low_count(_trends(spark, data_dir))


def cheapest_per_route(ranked: DataFrame, run_date=None) -> DataFrame:
    """Every offer ranked first in its search, ties included, cheapest first.

    ``run_date`` optionally keeps one day only.
    """
    top = ranked.where(F.col("price_rank") == 1)
    if run_date is not None:
        top = top.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return (top.select("origin", "destination", "airline", "price_usd", "stops")
            .orderBy("price_usd"))


def cheapest_per_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_per_route(cheapest_routes(_staged(spark, data_dir)))


def price_movements(trends: DataFrame) -> DataFrame:
    """Trend rows with a previous observation, newest run date first."""
    return (trends.where(F.col("price_change_usd").isNotNull())
            .select("origin", "destination", "run_date", "avg_price_usd", "price_change_usd",
                    "price_change_pct", "is_new_low")
            .orderBy(F.desc("run_date")))


def price_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_movements(_trends(spark, data_dir))


def route_price_series(trends: DataFrame, origin: str, destination: str) -> DataFrame:
    """Mean price by run date for one route, one line per departure date."""
    return (trends.where((F.col("origin") == origin) & (F.col("destination") == destination))
            .select("departure_date", "run_date", "avg_price_usd")
            .orderBy("run_date", "departure_date"))


def first_destination_from(trends: DataFrame, origin: str) -> DataFrame:
    """One-row DataFrame with the smallest destination served from ``origin``."""
    return (trends.where(F.col("origin") == origin)
            .agg(F.min("destination").alias("destination")))


def route_price_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hub's series to its first destination by code point.

    A series never spans origins, so only the hub's searches are read and parsed (the
    origin filter reaches the scan), and that small trend table is written once.
    """
    searches = tables.flight_searches(spark, data_dir).where(F.col("origin") == HUB)
    trends = materialize(price_trends(searches), "hub-trends")
    pick = first_destination_from(trends, HUB).withColumn("origin", F.lit(HUB))
    return (trends.join(pick, ["origin", "destination"], "left_semi")
            .select("departure_date", "run_date", "avg_price_usd")
            .orderBy("run_date", "departure_date"))


def price_drop_alerts(trends: DataFrame, threshold_pct: float = -10.0) -> DataFrame:
    """Observations whose mean fell at least 10% since the previous observation."""
    return (trends.where(F.col("price_change_pct") <= F.lit(threshold_pct))
            .select(*SERIES_KEY, "run_date", "prev_day_avg_price", "avg_price_usd",
                    "price_change_pct"))


def price_drop_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_drop_alerts(_trends(spark, data_dir))


def new_low_alerts(trends: DataFrame) -> DataFrame:
    """Series that reached or matched their lowest mean on the latest run date."""
    latest = trends.agg(F.max("run_date").alias("run_date"))
    return (trends.where(F.col("is_new_low"))
            .join(latest, "run_date", "left_semi")
            .select(*SERIES_KEY, "run_date", "avg_price_usd", "prev_day_avg_price"))


def new_low_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The trend mart is read twice (latest run date, then the rows), so it is written once.
    return new_low_alerts(materialize(_trends(spark, data_dir), "new-low-trends"))


def latest_fare_calendar(trends: DataFrame) -> DataFrame:
    """Most recent observed mean and minimum for every route and departure date."""
    return (trends.groupBy(*SERIES_KEY)
            .agg(F.max("run_date").alias("last_run"),
                 F.max_by("avg_price_usd", "run_date").alias("avg_price_usd"),
                 F.max_by("min_price_usd", "run_date").alias("min_price_usd"),
                 F.count(F.lit(1)).alias("observations")))


def latest_fare_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_fare_calendar(_trends(spark, data_dir))


def series_summary(trends: DataFrame) -> DataFrame:
    """How each series' mean moved from its first to its last observation."""
    return (trends.groupBy(*SERIES_KEY)
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 F.min_by("avg_price_usd", "run_date").alias("first_avg"),
                 F.max_by("avg_price_usd", "run_date").alias("last_avg"),
                 F.min("avg_price_usd").alias("lowest_avg"),
                 F.max("avg_price_usd").alias("highest_avg"))
            .withColumn("change_usd", (F.col("last_avg") - F.col("first_avg")).cast(MONEY)))


def series_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_summary(_trends(spark, data_dir))


def series_volatility(trends: DataFrame) -> DataFrame:
    """Per route: how strongly means jump between consecutive observations."""
    pct = F.col("price_change_pct").cast("double")
    return (trends.where(F.col("price_change_pct").isNotNull())
            .groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.avg(F.abs(pct)).alias("mean_abs_pct"),
                 F.stddev_samp(pct).alias("stddev_pct")))


def series_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_volatility(_trends(spark, data_dir))


def filled_daily_series(trends: DataFrame) -> DataFrame:
    """Daily as-of price per series, carrying the last observation forward.

    Days run from the first run date to the earlier of the day before departure and the
    last run date. Each observation covers the days up to the next one, so one window
    pass (next run date) and one explode produce the calendar without any join.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("run_date")
    whole = Window.partitionBy(*SERIES_KEY)
    end = F.least(F.date_sub("departure_date", 1), F.max("run_date").over(whole))
    covered = (trends
               .withColumn("_until", F.least(F.date_sub(F.lead("run_date").over(w), 1), end))
               .withColumn("_until", F.coalesce("_until", end))
               .where(F.col("run_date") <= F.col("_until")))
    days = covered.select(*SERIES_KEY, "avg_price_usd", F.col("run_date").alias("observed_on"),
                          F.explode(F.sequence("run_date", "_until")).alias("day"))
    return days.select(*SERIES_KEY, "day", "observed_on", "avg_price_usd",
                       (F.col("observed_on") == F.col("day")).alias("is_observed"))


def filled_daily_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_daily_series(_trends(spark, data_dir))
