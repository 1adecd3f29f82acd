"""Help with choosing a fare: the best offers of a search, whether to wait, where fares are going."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.functions.keys import days_between
from fareflow.functions.money import mean_money, to_cents
from fareflow.operators import offers as O
from fareflow.operators.aggregates import per_search_key
from fareflow.plans.staging import stg_flights
from fareflow.schemas import ROUTE_KEY, SERIES_KEY
from fareflow.sources import tables

LEVELS = ("low", "typical", "high")


def best_value_offers(searches: DataFrame) -> DataFrame:
    """Offers that no other offer of their search beats on both fare and total travel time.

    Offers are walked once, cheapest first: one stays if it is quicker than all cheaper ones, or equal
    to the last that stayed. Everything happens inside the stored search's row.
    """
    minutes = F.transform(O.priced_offers("offer_array"), lambda x: F.struct(
        x["price_usd"].alias("price_usd"),
        P.integral_int(P.get(x["offer"], "$.total_duration")).alias("total_minutes"),
        x["pos"].alias("pos"), x["airline"].alias("airline"), x["offer"].alias("offer")))
    # Variants have no order, so positions are sorted and the offers looked up at the end.
    rivals = F.array_sort(F.transform(
        F.filter("timed", lambda x: (x["price_usd"] > 0) & x["total_minutes"].isNotNull()),
        lambda x: F.struct(x["price_usd"], x["total_minutes"], x["pos"])))
    walk = F.expr("""aggregate(rivals,
        named_struct('quickest', cast(null as int), 'price', cast(null as decimal(18, 2)),
                     'kept', cast(array() as array<int>)),
        (a, x) -> if(a.quickest is null or x.total_minutes < a.quickest
                     or (x.total_minutes = a.quickest and x.price_usd = a.price),
                     named_struct('quickest', x.total_minutes, 'price', x.price_usd,
                                  'kept', array_append(a.kept, x.pos)), a),
        a -> a.kept)""")
    offer = F.col("o.offer")
    stops = next(c for c in O.first_leg_columns(offer)[-1:])
    return (O.with_offer_array(searches).select("search_id", minutes.alias("timed"))
            .withColumn("rivals", rivals).withColumn("kept", walk)
            .select("search_id", "timed", F.explode_outer("kept").alias("pos")).where("pos IS NOT NULL")
            .select("search_id", "pos", F.element_at("timed", F.col("pos") + 1).alias("o"))
            .select("search_id", "pos", F.col("o.airline").alias("airline"), stops,
                    F.col("o.price_usd").alias("price_usd"), F.col("o.total_minutes").alias("total_minutes")))


def best_value_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_value_offers(tables.flight_searches(spark, data_dir))


def wait_or_book(searches: DataFrame) -> DataFrame:
    """Per route and lead time: how often the same departure became cheaper on a later run date, and
    the mean change of its lowest fare until then."""
    later = Window.partitionBy(*SERIES_KEY).orderBy("run_date").rowsBetween(1, Window.unboundedFollowing)
    change = to_cents("later_min") - to_cents("min_price_usd")
    return (per_search_key(searches).withColumn("later_min", F.min("min_price_usd").over(later))
            .where("later_min IS NOT NULL").groupBy(*ROUTE_KEY, "days_ahead")
            .agg(F.count("*").alias("searches"),
                 F.count_if(F.col("later_min") < F.col("min_price_usd")).alias("cheaper_later"),
                 F.sum(change).alias("change_cents"))
            .select(*ROUTE_KEY, "days_ahead", "searches", "cheaper_later",
                    (F.col("cheaper_later") / F.col("searches")).alias("cheaper_share"),
                    mean_money("change_cents", "searches").alias("avg_change_usd")))


def wait_or_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_or_book(tables.flight_searches(spark, data_dir))


def fare_index(searches: DataFrame) -> DataFrame:
    """Monthly fare level against the first month (100): the geometric mean over all routes and lead
    times searched in both months, so a changing mix of them has no effect."""
    cell = Window.partitionBy(*ROUTE_KEY, "days_ahead")
    levels = (per_search_key(searches)
              .groupBy(*ROUTE_KEY, "days_ahead", F.date_format("run_date", "yyyy-MM").alias("month"))
              .agg((F.sum(to_cents("min_price_usd")) / F.count("*")).alias("level")))
    # A cell's first month is only its base if it is the first month of all cells. That is known once
    # the ratios to each cell's own first month are added up by both months.
    first = F.min(F.struct("month", "level")).over(cell)
    sums = (levels.withColumn("first", first)
            .groupBy("month", F.col("first.month").alias("base"))
            .agg(F.count("*").alias("cells"), F.sum(F.log(F.col("level") / F.col("first.level"))).alias("logs")))
    start = Window.orderBy("base").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    based = sums.withColumn("is_base", F.col("base") == F.min("base").over(start))
    return (based.groupBy("month")
            .agg(F.coalesce(F.sum(F.when(F.col("is_base"), F.col("cells"))), F.lit(0)).alias("cells"),
                 F.sum(F.when(F.col("is_base"), F.col("logs"))).alias("logs"))
            .select("month", "cells", (100 * F.exp(F.col("logs") / F.col("cells"))).alias("fare_index")))


def fare_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_index(tables.flight_searches(spark, data_dir))


def airline_names(staged: DataFrame) -> DataFrame:
    """One name for all spellings of an airline that differ only in case and outer white space: its
    most frequent spelling, without that white space."""
    def bare(c):
        return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    spelled = staged.where("airline IS NOT NULL").groupBy("airline").agg(F.count("*").alias("offers"))
    most = Window.partitionBy(F.lower(bare("airline")))
    named = F.min(F.struct(-F.col("offers"), "airline")).over(most)["airline"]
    return spelled.select("airline", bare(named).alias("name"), "offers")


def airline_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_names(stg_flights(tables.flight_searches(spark, data_dir)))


def search_price_levels(searches: DataFrame) -> DataFrame:
    """Share of searches that the API labels low, typical or high per route, lead time and month."""
    label = P.get(P.parse("raw_payload"), "$.price_insights.price_level", "string")
    grouped = (searches.select(*ROUTE_KEY, days_between("departure_date", "run_date").alias("days_ahead"),
                               F.date_format("run_date", "yyyy-MM").alias("month"), label.alias("label"))
               .groupBy(*ROUTE_KEY, "days_ahead", "month")
               .agg(F.count("*").alias("searches"), F.count_if(F.col("label").isin(*LEVELS)).alias("labelled"),
                    *(F.count_if(F.col("label") == v).alias(v) for v in LEVELS)))
    return grouped.select(*ROUTE_KEY, "days_ahead", "month", "searches", "labelled",
                          *(F.try_divide(v, "labelled").alias(f"{v}_share") for v in LEVELS))


def search_price_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_price_levels(tables.flight_searches(spark, data_dir))
