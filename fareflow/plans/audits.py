"""Audits of the fetch log, the route configuration and the raw table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.keys import search_id, utc_date, valid_route
from fareflow.functions.text import error_kind
from fareflow.operators.planning import (probe_loaded, request_grid, split_valid, stored_on_run_dates,
                                         with_search_id)
from fareflow.operators.responses import (OK, TRANSIENT, classify_responses, distinct_responses, is_success,
                                          with_outcome)
from fareflow.operators.summaries import lowest_staged_price
from fareflow.schemas import MONEY, ROUTE_KEY, SEARCH_KEY
from fareflow.sources import tables
from fareflow.sources.warehouse import materialize

# The backfill span planned and audited by default.
SPAN = ("2026-01-01", "2026-06-30")
# Free-tier quota of the flight-search API, in requests per month.
MONTHLY_QUOTA = 250


def in_span(searches: DataFrame, span) -> DataFrame:
    """Stored searches whose run date lies in the span (a filter the scan applies)."""
    first, last = span
    return searches.where(F.col("run_date").between(F.lit(first).cast("date"),
                                                    F.lit(last).cast("date")))


def classify_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_responses(tables.api_responses(spark, data_dir))


def fetch_outcome_summary(classified: DataFrame) -> DataFrame:
    """Per run date and outcome: responses, distinct requests and attempts spent."""
    return (classified.groupBy("run_date", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct(F.struct(*SEARCH_KEY)).alias("requests"),
                 F.sum("attempts").cast("long").alias("attempts")))


def fetch_outcome_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_outcome_summary(classify_responses(tables.api_responses(spark, data_dir)))


def error_catalog(log: DataFrame) -> DataFrame:
    """Client error kinds with counts, first and last occurrence and statuses seen."""
    return (distinct_responses(log.where(F.col("error").isNotNull()))
            .groupBy(error_kind("error").alias("error_kind"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen"),
                 F.sort_array(F.collect_set("status")).alias("statuses")))


def error_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_catalog(tables.api_responses(spark, data_dir))


def monthly_request_usage(log: DataFrame, quota: int = MONTHLY_QUOTA) -> DataFrame:
    """Requests and attempts per UTC calendar month against the monthly quota."""
    return (distinct_responses(log)
            .groupBy(F.date_format(utc_date("received_at"), "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum("attempts").cast("long").alias("attempts"))
            .withColumn("over_quota", F.col("attempts") > quota))


def monthly_request_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_request_usage(tables.api_responses(spark, data_dir))


def late_loads(searches: DataFrame) -> DataFrame:
    """Searches stored on a later UTC day than their run date, and by how many days."""
    day = utc_date("pulled_at")
    return (searches.where(F.col("pulled_at").isNotNull() & (day > F.col("run_date")))
            .select("search_id", "run_date", "pulled_at",
                    F.datediff(day, F.col("run_date")).alias("lag_days")))


def late_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_loads(tables.flight_searches(spark, data_dir))


def verify_search_ids(searches: DataFrame) -> DataFrame:
    """Whether each stored search_id is the hash of its own search key."""
    return (searches.select("id", "search_id", search_id().alias("expected_search_id"))
            .withColumn("matches", F.coalesce(
                F.col("search_id") == F.col("expected_search_id"), F.lit(False))))


def verify_search_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_search_ids(tables.flight_searches(spark, data_dir))


def already_loaded(log: DataFrame, searches: DataFrame) -> DataFrame:
    """For every distinct logged request key, whether a stored search has it."""
    keys = log.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return probe_loaded(keys, searches)


def already_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return already_loaded(tables.api_responses(spark, data_dir),
                          tables.flight_searches(spark, data_dir))


def pending_requests(routes: DataFrame, lookaheads: DataFrame, searches: DataFrame,
                     span=SPAN) -> DataFrame:
    """Every valid request of every run date in the span without a stored search."""
    valid, _ = split_valid(request_grid(routes, lookaheads, span))
    pending = valid.join(in_span(searches, span).select(*SEARCH_KEY), SEARCH_KEY, "left_anti")
    return with_search_id(pending).select(*SEARCH_KEY, "days_ahead", "search_id")


def pending_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_requests(tables.routes(spark, data_dir), tables.lookaheads(spark, data_dir),
                            tables.flight_searches(spark, data_dir))


def coverage_gaps(routes: DataFrame, lookaheads: DataFrame, searches: DataFrame,
                  span=SPAN) -> DataFrame:
    """Per valid route and run date in the span: expected versus stored searches,
    incomplete days only."""
    valid, _ = split_valid(request_grid(routes, lookaheads, span))
    stored = in_span(searches, span).select(*SEARCH_KEY).distinct().withColumn("_hit", F.lit(1))
    hits = valid.join(stored, SEARCH_KEY, "left")
    return (hits.groupBy(*ROUTE_KEY, "run_date")
            .agg(F.count("days_ahead").cast("int").alias("expected"),
                 F.count("_hit").cast("int").alias("stored"))
            .where(F.col("stored") < F.col("expected"))
            .withColumn("missing", F.col("expected") - F.col("stored")))


def coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_gaps(tables.routes(spark, data_dir), tables.lookaheads(spark, data_dir),
                         tables.flight_searches(spark, data_dir))


def searches_per_route(searches: DataFrame) -> DataFrame:
    return (searches.groupBy(*ROUTE_KEY)
            .agg(F.count(F.lit(1)).alias("searches"), F.min("run_date").alias("first_run"),
                 F.max("run_date").alias("last_run")))


def route_config_issues(routes: DataFrame, searches: DataFrame) -> DataFrame:
    """Each configured pair: copies, whether its codes are valid, and stored searches."""
    pairs = routes.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    counts = searches_per_route(searches).select(*ROUTE_KEY, "searches")
    return (pairs.join(counts, ROUTE_KEY, "left")
            .select(*ROUTE_KEY, "copies", F.coalesce(valid_route(), F.lit(False)).alias("valid"),
                    F.coalesce("searches", F.lit(0)).cast("long").alias("searches")))


def route_config_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_config_issues(tables.routes(spark, data_dir),
                               tables.flight_searches(spark, data_dir))


def unlisted_routes(routes: DataFrame, searches: DataFrame) -> DataFrame:
    """Searched pairs that the route configuration no longer lists."""
    return searches_per_route(searches).join(routes.select(*ROUTE_KEY), ROUTE_KEY, "left_anti")


def unlisted_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_routes(tables.routes(spark, data_dir), tables.flight_searches(spark, data_dir))


def refetch_price_drift(searches: DataFrame, log: DataFrame) -> DataFrame:
    """Stored cheapest fare against the cheapest fare of the first successful refetch.

    Both sides are reduced to their lowest price where they are read, so no payload is shuffled.
    """
    priced = log.select("response_id", *SEARCH_KEY, "received_at", is_success().alias("ok"),
                        lowest_staged_price("body").alias("refetched_min"))
    first = (distinct_responses(priced).where("ok").groupBy(*SEARCH_KEY)
             .agg(F.min_by(F.struct("response_id", "refetched_min"),
                           F.struct("received_at", "response_id")).alias("r"))
             .select(*SEARCH_KEY, "r.response_id", "r.refetched_min"))
    stored = searches.select("search_id", *SEARCH_KEY,
                             lowest_staged_price("raw_payload").alias("stored_min"))
    return (stored.join(first, SEARCH_KEY)
            .select("search_id", "response_id", "stored_min", "refetched_min",
                    (F.col("refetched_min") - F.col("stored_min")).cast(MONEY).alias("change")))


def refetch_price_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refetch_price_drift(tables.flight_searches(spark, data_dir),
                               tables.api_responses(spark, data_dir))


def request_status(routes: DataFrame, lookaheads: DataFrame, searches: DataFrame,
                   log: DataFrame) -> DataFrame:
    """What became of every request planned for the run dates of a response log: rejected, stored,
    fetched, not_asked, or how its latest response failed; with its responses and attempts.

    The log may be the warehouse's ``fetch_log``, which holds the outcomes of live fetches too.
    """
    grid = request_grid(routes, lookaheads, log.select("run_date").distinct()).select(*SEARCH_KEY).distinct()
    answers = (distinct_responses(with_outcome(log).select("response_id", *SEARCH_KEY, "outcome", "attempts",
                                                           "received_at"))
               .groupBy(*SEARCH_KEY)
               .agg(F.count("*").alias("responses"), F.sum("attempts").alias("attempts"),
                    F.max("received_at").alias("last_received_at"), F.bool_or(F.col("outcome") == OK).alias("ok"),
                    F.max_by("outcome", F.struct("received_at", "response_id")).alias("latest")))
    stored = stored_on_run_dates(searches, grid).distinct().withColumn("stored", F.lit(True))
    status = (F.when(~F.coalesce(valid_route(), F.lit(False)), "rejected").when(F.col("stored"), "stored")
              .when(F.col("ok"), "fetched").when(F.col("responses").isNull(), "not_asked")
              .otherwise(F.col("latest")))
    return (grid.join(answers, SEARCH_KEY, "left").join(stored, SEARCH_KEY, "left")
            .select(*SEARCH_KEY, status.alias("status"), F.coalesce("responses", F.lit(0)).alias("responses"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_received_at"))


def request_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_status(tables.routes(spark, data_dir), tables.lookaheads(spark, data_dir),
                          tables.flight_searches(spark, data_dir), tables.api_responses(spark, data_dir))


def fetch_outages(log: DataFrame) -> DataFrame:
    """Every unbroken run of failed responses, in order of arrival, with its length and its cost.

    An outage is known by the number of successes before it, and ends with the next one. These numbers
    are counted within ranges of the log and moved up by the totals of the ranges before, so neither the
    whole log nor a long outage has to pass through one task.
    """
    arrived = ["received_at", "response_id"]
    responses = distinct_responses(with_outcome(log).select(*arrived, "attempts", "outcome"))
    ranges = materialize(responses.repartitionByRange(*arrived)
                         .withColumn("range", F.spark_partition_id()), "arrivals")
    ok = F.col("outcome") == OK
    # One row for each range: few enough for one window and for every task.
    before = (ranges.groupBy("range").agg(F.count_if(ok).alias("successes"))
              .select("range", F.coalesce(F.sum("successes").over(
                  Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                  .alias("earlier")))
    within = Window.partitionBy("range").orderBy(*arrived).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("successes", F.coalesce(F.count_if(ok).over(within), F.lit(0)))
            .join(F.broadcast(before), "range")
            .groupBy((F.col("earlier") + F.col("successes")).alias("successes"))
            .agg(F.min(F.when(~ok, F.struct(*arrived))).alias("first"),
                 F.max(F.when(~ok, F.col("received_at"))).alias("last_failed_at"),
                 F.max(F.when(ok, F.col("received_at"))).alias("recovered_at"),
                 F.count_if(~ok).alias("failures"), F.count_if(F.col("outcome") == TRANSIENT).alias("transient"),
                 F.sum(F.when(~ok, F.col("attempts"))).cast("long").alias("attempts"))
            .where("failures > 0")
            .select(F.col("first.response_id").alias("first_response_id"),
                    F.col("first.received_at").alias("started_at"), "last_failed_at", "recovered_at",
                    "failures", "transient", "attempts"))


def fetch_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_outages(tables.api_responses(spark, data_dir))
