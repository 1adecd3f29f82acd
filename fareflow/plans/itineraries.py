"""Itinerary structure: every leg of every offer, connections and trip durations.

These read all object offers of ``best_flights``, priced or not; staging rules do not
apply. Legs are the object elements of an offer's ``flights`` array.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.operators import offers as O
from fareflow.sources import tables


def object_offers(searches: DataFrame) -> DataFrame:
    """One row per object element of ``best_flights`` with ``pos`` and ``offer``."""
    return O.offer_elements(searches).where(P.is_object("offer"))


def with_legs(offers: DataFrame) -> DataFrame:
    """Add ``legs``: the offer's object legs as struct(leg, v), ``leg`` the array index."""
    arr = P.get("offer", "$.flights", "array<variant>")
    indexed = F.transform(arr, lambda v, i: F.struct(i.alias("leg"), v.alias("v")))
    return offers.withColumn("legs", F.filter(indexed, lambda x: P.is_object(x["v"])))


def flatten_legs(searches: DataFrame) -> DataFrame:
    """Every leg of every offered itinerary as a typed row."""
    legs = O.explode_computed(with_legs(object_offers(searches)), ["search_id", "pos"], "legs",
                              ["l"])
    v = F.col("l.v")
    return legs.select(
        "search_id", "pos", F.col("l.leg").alias("leg"),
        P.text(v, "$.airline").alias("airline"),
        P.text(v, "$.flight_number").alias("flight_number"),
        P.text(v, "$.departure_airport.id").alias("from_airport"),
        P.text(v, "$.arrival_airport.id").alias("to_airport"),
        P.text(v, "$.departure_airport.time").alias("departure_time"),
        P.text(v, "$.arrival_airport.time").alias("arrival_time"),
        P.integral_int(P.get(v, "$.duration")).alias("duration_minutes"),
        P.text(v, "$.travel_class").alias("travel_class"),
        P.text(v, "$.airplane").alias("airplane"))


def flatten_legs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_legs(tables.flight_searches(spark, data_dir))


def multi_airline_itineraries(searches: DataFrame) -> DataFrame:
    """Offers whose legs are flown by more than one airline; all work stays in the row."""
    offers = with_legs(object_offers(searches))
    airlines = F.array_sort(F.array_distinct(F.filter(
        F.transform("legs", lambda x: P.text(x["v"], "$.airline")), lambda a: a.isNotNull())))
    return (offers.select("search_id", "pos", F.size("legs").alias("legs"),
                          airlines.alias("airlines"))
            .where(F.size("airlines") >= 2))


def multi_airline_itineraries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_airline_itineraries(tables.flight_searches(spark, data_dir))


def layover_airports(searches: DataFrame) -> DataFrame:
    """Connection airports: arrival airport of every leg but the last.

    Connections are counted per offer and airport, then per route and airport, so no row is
    multiplied to count distinct offers and distinct routes.
    """
    offers = with_legs(object_offers(searches))
    connections = O.explode_computed(
        offers, ["search_id", "pos", "origin", "destination"],
        F.slice("legs", 1, F.greatest(F.size("legs") - 1, F.lit(0))), ["l"])
    by_offer = (connections
                .groupBy(P.text("l.v", "$.arrival_airport.id").alias("airport"),
                         "origin", "destination", "search_id", "pos")
                .agg(F.count(F.lit(1)).alias("connections"))
                .where(F.col("airport").isNotNull()))
    by_route = (by_offer.groupBy("airport", "origin", "destination")
                .agg(F.sum("connections").alias("connections"), F.count("search_id").alias("offers")))
    known = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    return (by_route.groupBy("airport")
            .agg(F.sum("connections").alias("connections"), F.sum("offers").alias("offers"),
                 F.count(F.when(known, 1)).alias("routes")))


def layover_airports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layover_airports(tables.flight_searches(spark, data_dir))


def trip_duration_stats(searches: DataFrame) -> DataFrame:
    """Total trip time per route and number of stops, from each offer's total_duration."""
    offers = with_legs(object_offers(searches)).select(
        "origin", "destination",
        F.array_size(P.get("offer", "$.flights", "array<struct<>>")).alias("elements"),
        F.size("legs").alias("n_legs"),
        P.integral_int(P.get("offer", "$.total_duration")).alias("minutes"))
    return (offers.where((F.col("elements") > 0) & F.col("minutes").isNotNull())
            .groupBy("origin", "destination", (F.col("n_legs") - 1).alias("stops"))
            .agg(F.count(F.lit(1)).alias("offers"), F.min("minutes").alias("min_minutes"),
                 F.max("minutes").alias("max_minutes"),
                 F.avg(F.col("minutes").cast("double")).alias("avg_minutes")))


def trip_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_stats(tables.flight_searches(spark, data_dir))
