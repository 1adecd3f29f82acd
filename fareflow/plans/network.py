"""The route network: connected airport groups, cheapest chained fares and hub ranks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.keys import valid_route
from fareflow.operators.aggregates import per_search_key
from fareflow.operators.graph import cheapest_paths, connected_components, pagerank
from fareflow.schemas import MONEY, ROUTE_KEY
from fareflow.sources import tables

HUB = "QHX"


def route_network_components(routes: DataFrame, searches: DataFrame) -> DataFrame:
    """Airports grouped into networks joined by configured (valid) and searched routes."""
    pairs = (searches.select(*ROUTE_KEY)
             .unionByName(routes.where(F.coalesce(valid_route(), F.lit(False))).select(*ROUTE_KEY))
             .distinct())
    vertices = (pairs.select(F.col("origin").alias("vertex"))
                .unionByName(pairs.select(F.col("destination").alias("vertex"))).distinct())
    edges = pairs.select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
    return connected_components(vertices, edges).select(
        F.col("vertex").alias("airport"), "component", "size")


def route_network_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_network_components(tables.routes(spark, data_dir),
                                    tables.flight_searches(spark, data_dir))


def cheapest_fare_paths(searches: DataFrame, source: str = HUB) -> DataFrame:
    """Cheapest chained fare from ``source`` to every reachable airport, and its hops.

    Each route's weight is its lowest staged fare over all dates, in cents.
    """
    weights = (per_search_key(searches).groupBy(*ROUTE_KEY)
               .agg(F.min("min_price_usd").alias("low"))
               .select(F.col("origin").alias("src"), F.col("destination").alias("dst"),
                       (F.col("low") * 100).cast("long").alias("weight")))
    best = cheapest_paths(weights, source)
    return best.where(F.col("vertex") != source).select(
        F.col("vertex").alias("airport"),
        (F.col("cost").cast("decimal(20,0)") / 100).cast(MONEY).alias("cheapest_usd"),
        F.col("hops").cast("int").alias("hops"))


def cheapest_fare_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_fare_paths(tables.flight_searches(spark, data_dir))


def hub_rank(searches: DataFrame) -> DataFrame:
    """PageRank of airports over the distinct searched routes (self-routes left out)."""
    pairs = searches.select(*ROUTE_KEY).distinct()
    vertices = (pairs.select(F.col("origin").alias("vertex"))
                .unionByName(pairs.select(F.col("destination").alias("vertex"))).distinct())
    edges = (pairs.where(F.col("origin") != F.col("destination"))
             .select(F.col("origin").alias("src"), F.col("destination").alias("dst")))
    return pagerank(vertices, edges).select(F.col("vertex").alias("airport"), "rank")


def hub_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_rank(tables.flight_searches(spark, data_dir))
