"""Why a mean fare moved: the same itineraries at other prices, or other itineraries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.functions.money import mean_money, to_cents
from fareflow.operators import offers as O
from fareflow.plans.marts import trends_from_daily
from fareflow.schemas import MONEY, SEARCH_KEY, SERIES_KEY
from fareflow.sources import tables
from fareflow.sources.warehouse import materialize


def _itinerary(offer) -> F.Column:
    """The flight numbers of all legs in order; NULL without legs or if one lacks its number."""
    numbers = F.transform(P.get(offer, "$.flights", "array<variant>"), lambda leg: P.text(leg, "$.flight_number"))
    return F.when((F.size(numbers) > 0) & ~F.exists(numbers, lambda n: n.isNull()), numbers)


def price_change_causes(searches: DataFrame) -> DataFrame:
    """Each change of the trend mart, split into what the itineraries of both observations changed by
    and the rest, which comes from offers that appeared, went or repeat.

    Payloads are parsed once, into the prices that the trend counts and the fare of each itinerary. An
    itinerary meets its own earlier fare in a window, so observations are never joined pair by pair.
    """
    prices = F.transform("kept", lambda x: x["price_usd"])
    fares = F.transform("priced", lambda x: F.struct(_itinerary(x["offer"]).alias("flights"),
                                                     x["price_usd"].alias("fare")))
    read = materialize(O.with_kept_offers(O.with_offer_array(searches))
                       .select(*SEARCH_KEY, prices.alias("prices"), fares.alias("fares")), "itinerary-fares")
    daily = read.where(F.size("prices") > 0).select(
        *SEARCH_KEY, F.size("prices").alias("offer_count"), F.array_min("prices").alias("min_price_usd"),
        F.aggregate("prices", F.lit(0).cast("long"), lambda total, p: total + to_cents(p)).alias("sum_cents"))
    series = Window.partitionBy(*SERIES_KEY).orderBy("run_date")
    trends = (trends_from_daily(daily).select(*SEARCH_KEY, "price_change_usd")
              .withColumn("previous", F.lag("run_date").over(series)))
    same_flights = Window.partitionBy(*SERIES_KEY, "flights").orderBy("run_date")
    seen = (read.select(*SEARCH_KEY, F.explode("fares").alias("f")).select(*SEARCH_KEY, "f.*")
            .where("flights IS NOT NULL").groupBy(*SEARCH_KEY, "flights").agg(F.min("fare").alias("fare"))
            .withColumn("last_seen", F.lag("run_date").over(same_flights))
            .withColumn("change", to_cents("fare") - to_cents(F.lag("fare").over(same_flights))))
    again = F.col("last_seen") == F.col("previous")
    counted = (trends.join(seen, SEARCH_KEY, "left").groupBy(*SEARCH_KEY, "price_change_usd", "previous")
               .agg(F.count("flights").alias("now"), F.count_if(again).alias("same"),
                    F.sum(F.when(again, F.col("change"))).alias("cents"))
               .withColumn("before", F.lag("now").over(series)))
    return (counted.where("previous IS NOT NULL")
            .withColumn("same_change_usd", mean_money("cents", "same"))
            .select(*SEARCH_KEY, "price_change_usd", "same", (F.col("now") - F.col("same")).alias("added"),
                    (F.col("before") - F.col("same")).alias("gone"), "same_change_usd",
                    (F.col("price_change_usd") - F.col("same_change_usd")).cast(MONEY).alias("other_change_usd")))


def price_change_causes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_change_causes(tables.flight_searches(spark, data_dir))
