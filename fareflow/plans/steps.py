"""Each step of the load, staging and mart jobs as a job of its own over the tables.

These expose the intermediate result of one step (one operator) so that it can be
inspected, tested or reused on its own: the offers before filtering, the dedupe
survivors, each window column of the marts, each expression of the request plan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.functions.keys import iso_date, search_id, utc_date
from fareflow.functions.money import mean_money, to_cents
from fareflow.operators import offers as O
from fareflow.operators.planning import request_grid, split_valid
from fareflow.operators.quality import CHECKS, check_not_null, check_unique
from fareflow.operators.responses import distinct_responses
from fareflow.plans.ingest import choose_payloads, replay_fetch
from fareflow.plans.marts import (cheapest_routes, daily_prices, ordered_trends,
                                  price_trends_from_staged)
from fareflow.plans.staging import stg_flights
from fareflow.schemas import SEARCH_KEY
from fareflow.session import new_work_dir
from fareflow.sources import tables
from fareflow.sources.warehouse import (SearchStore, constraint_violations, create_layers,
                                        insert_if_absent, layer_path)


def _searches(spark, data_dir):
    return tables.flight_searches(spark, data_dir)


def _staged(spark, data_dir):
    return stg_flights(_searches(spark, data_dir))


def _offers(spark, data_dir):
    return O.offer_elements(_searches(spark, data_dir))


# ---- offers -------------------------------------------------------------------------

def explode_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of best_flights with its position, as JSON text."""
    return _offers(spark, data_dir).select("search_id", "pos", F.to_json("offer").alias("offer"))


def extract_offer_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offer and first-leg fields of every element, before any filter."""
    o = F.col("offer")
    return _offers(spark, data_dir).select(
        "search_id", "pos", P.price_usd(o).alias("price_usd"),
        P.text(o, "$.type").alias("flight_type"),
        P.text(o, "$.booking_token").alias("booking_token"),
        P.text(o, f"{O.FIRST_LEG}.airline").alias("airline"), *O.first_leg_columns(o))


def filter_priced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers with a positive price, duplicates still included."""
    fields = extract_offer_fields_job(spark, data_dir)
    return fields.where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))


def dedupe_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving (lowest position) offer of each (search, airline, price)."""
    kept = O.with_kept_offers(O.with_offer_array(_searches(spark, data_dir)))
    return O.explode_computed(kept, ["search_id"], "kept", ["k"]).select(
        "search_id", F.col("k.pos").alias("pos"), F.col("k.airline").alias("airline"),
        F.col("k.price_usd").alias("price_usd"))


def project_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged offers in published column order."""
    return _staged(spark, data_dir)


def default_empty_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search, its offer count where a missing or null array counts as empty."""
    parsed = O.with_offer_array(_searches(spark, data_dir))
    return parsed.select("search_id", O.offer_array_state(parsed).alias("state"),
                         F.coalesce(F.array_size("offer_array"), F.lit(0)).alias("offers"))


def json_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata fields read by path from every payload (NULL when absent)."""
    v = P.parse("raw_payload")
    return _searches(spark, data_dir).select(
        "search_id", P.text(v, "$.search_metadata.id").alias("metadata_id"),
        P.text(v, "$.search_metadata.status").alias("metadata_status"),
        P.text(v, "$.search_parameters.outbound_date").alias("outbound_date"),
        P.text(v, "$.price_insights.price_level").alias("price_level"))


def first_leg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first leg of every offer as JSON text (NULL when there is none)."""
    return _offers(spark, data_dir).select(
        "search_id", "pos", F.to_json(P.get("offer", O.FIRST_LEG)).alias("first_leg"))


def stops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of every offer: legs minus one, 0 without legs, -1 for an empty list."""
    legs = P.get("offer", "$.flights", "array<struct<>>")
    return _offers(spark, data_dir).select(
        "search_id", "pos", F.coalesce(F.array_size(legs) - 1, F.lit(0)).alias("stops"))


def typed_casts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and duration text of every offer next to their typed values."""
    o = F.col("offer")
    return _offers(spark, data_dir).select(
        "search_id", "pos", P.text(o, "$.price").alias("price_text"),
        P.price_usd(o).alias("price_usd"),
        P.text(o, f"{O.FIRST_LEG}.duration").alias("duration_text"),
        P.integral_int(P.get(o, f"{O.FIRST_LEG}.duration")).alias("duration_minutes"))


# ---- marts --------------------------------------------------------------------------

def _ranked(spark, data_dir):
    return cheapest_routes(_staged(spark, data_dir))


def price_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*SEARCH_KEY, "airline", "price_usd", "price_rank")


def route_day_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*SEARCH_KEY, "airline", "price_usd", "avg_price_usd")


def route_day_min_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*SEARCH_KEY, "airline", "price_usd", "min_price_usd")


def route_day_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*SEARCH_KEY, "airline", "price_usd", "max_price_usd")


def round_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: exact mean of its staged prices and that mean rounded to cents."""
    cents = to_cents("price_usd")
    return (_staged(spark, data_dir).groupBy(*SEARCH_KEY)
            .agg(F.sum(cents).alias("sum_cents"), F.count(F.lit(1)).alias("offers"))
            .select(*SEARCH_KEY, (F.col("sum_cents") / F.col("offers") / 100).alias("exact_mean"),
                    mean_money("sum_cents", "offers").alias("avg_price_usd")))


def diff_from_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*SEARCH_KEY, "airline", "price_usd", "diff_from_avg")


def pct_diff_from_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*SEARCH_KEY, "airline", "price_usd",
                                           "pct_diff_from_avg")


def _trends(spark, data_dir):
    return price_trends_from_staged(_staged(spark, data_dir))


def daily_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search key: rounded mean, minimum and offer count."""
    return (daily_prices(_staged(spark, data_dir))
            .select(*SEARCH_KEY, mean_money("sum_cents", "offer_count").alias("avg_price_usd"),
                    "min_price_usd", "offer_count"))


def previous_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir).select(*SEARCH_KEY, "avg_price_usd", "prev_day_avg_price")


def price_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir).select(*SEARCH_KEY, "avg_price_usd", "price_change_usd")


def price_change_pct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir).select(*SEARCH_KEY, "avg_price_usd", "price_change_pct")


def running_min_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir).select(*SEARCH_KEY, "avg_price_usd", "all_time_min_price")


def flag_new_low_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir).select(*SEARCH_KEY, "avg_price_usd", "all_time_min_price",
                                           "is_new_low")


def ordered_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend mart sorted by search key."""
    return ordered_trends(_trends(spark, data_dir))


def load_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged offers stamped with the build time, beside their search's load time."""
    return O.stage(_searches(spark, data_dir), F.current_timestamp(), ["pulled_at"]).select(
        "search_id", "airline", "price_usd", "_loaded_at", "pulled_at")


# ---- planning and loading -------------------------------------------------------------

def _log(spark, data_dir):
    return tables.api_responses(spark, data_dir)


def _grid(spark, data_dir):
    return request_grid(tables.routes(spark, data_dir), tables.lookaheads(spark, data_dir),
                        _log(spark, data_dir).select("run_date"))


def request_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (route, lead time, run date of the log) request, valid or not."""
    return _grid(spark, data_dir).select(*SEARCH_KEY, "days_ahead")


def departure_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure date of every planned request: run date plus lead time."""
    return _grid(spark, data_dir).select("run_date", "days_ahead", "departure_date").distinct()


def outbound_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request parameter text of every planned departure date."""
    return _grid(spark, data_dir).select("departure_date",
                                         iso_date("departure_date").alias("outbound_date")).distinct()


def search_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search id of every valid planned request."""
    valid, _ = split_valid(_grid(spark, data_dir))
    return valid.select(*SEARCH_KEY, search_id().alias("search_id"))


def run_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run date (UTC day) of every logged outcome next to the run date it was for."""
    return distinct_responses(_log(spark, data_dir)).select(
        "response_id", "run_date", "received_at", utc_date("received_at").alias("logged_on"))


def payload_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged body: parses as JSON, is an object, carries an error key, and its
    normalized JSON text."""
    v = P.parse("body")
    return distinct_responses(_log(spark, data_dir)).select(
        "response_id", v.isNotNull().alias("is_json"),
        F.coalesce(P.is_object(v), F.lit(False)).alias("is_object"),
        F.coalesce(P.is_object(v) & P.get(v, "$.error").isNotNull(), F.lit(False))
        .alias("has_error"), F.to_json(v).alias("json"))


def collect_fetched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches of the log as records to store, one per request."""
    log = distinct_responses(_log(spark, data_dir))
    return choose_payloads(log)


def check_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored or fetched records the raw table would refuse."""
    fetched = collect_fetched_job(spark, data_dir)
    return constraint_violations(fetched)


def _store(spark, data_dir, name):
    work = new_work_dir(spark, name)
    return work, SearchStore(spark, layer_path(work, "raw", "flight_searches"),
                             seed_paths=[tables.table_path(data_dir, "flight_searches")])


def insert_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log's successful fetches to a raw table seeded with the stored searches,
    first write wins; returns the rows appended."""
    work, store = _store(spark, data_dir, "insert-if-absent")
    batch = collect_fetched_job(spark, data_dir).withColumn("pulled_at", F.current_timestamp())
    batch.write.parquet(f"{work}/batch")
    new = insert_if_absent(store, spark.read.parquet(f"{work}/batch")).withColumn(
        "id", F.lit(None).cast("long"))
    new.write.parquet(f"{work}/new")
    store.append(spark.read.parquet(f"{work}/new"))
    return spark.read.parquet(f"{work}/new").drop("id")


def load_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: requested, rejected, pending, fetched, submitted and inserted."""
    from fareflow.plans.ingest import extract_and_load, response_run_dates
    work, store = _store(spark, data_dir, "load-counts")
    log = _log(spark, data_dir)
    return extract_and_load(spark, tables.routes(spark, data_dir),
                            tables.lookaheads(spark, data_dir), store, response_run_dates(log),
                            replay_fetch(log), f"{work}/load").report


def scan_searches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored searches read with the declared schema, payload left out."""
    return _searches(spark, data_dir).drop("raw_payload")


def create_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw, staging and mart databases and the raw table; list the layers."""
    work = new_work_dir(spark, "layers")
    prefix = f"layers_{work.rsplit('-', 1)[-1]}_"
    create_layers(spark, work, prefix)
    return spark.sql(f"SHOW DATABASES LIKE '{prefix}*'")


def materialize_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging published as a temporary view, recomputed on every read."""
    name = f"stg_flights_{new_work_dir(spark, 'view').rsplit('-', 1)[-1]}"
    _staged(spark, data_dir).createOrReplaceTempView(name)
    return spark.table(name)


def materialize_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts rebuilt in full into a warehouse folder; the trend mart read back."""
    from fareflow.plans.daily import build_relations
    work = new_work_dir(spark, "tables")
    prefix = f"tables_{work.rsplit('-', 1)[-1]}_"
    return build_relations(spark, _searches(spark, data_dir), work, prefix)["price_trends"]


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the raw table's required columns."""
    return check_not_null(_searches(spark, data_dir), "flight_searches",
                          CHECKS["flight_searches"][0])


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated search ids of the raw table."""
    return check_unique(_searches(spark, data_dir), "flight_searches", "search_id")
