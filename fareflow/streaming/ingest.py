"""Load the response stream into the raw search table, and stage its offers.

Every micro-batch keeps the successful responses with valid codes whose search is not in
the table that existed before the stream began, picks per search key the response with
the earliest received_at (then lowest response_id), and appends it when it beats what
earlier batches appended for that key. Responses with invalid codes go to a rejects
folder. Each batch writes only its own folder, so a batch replayed after a failure
replaces its earlier attempt, and restarts neither lose nor repeat rows.

Reading the table resolves each key to its best appended response, so the result does
not depend on batch boundaries or on the order in which responses arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.keys import search_id, valid_route
from fareflow.operators import offers as O
from fareflow.operators.planning import stored_on_run_dates
from fareflow.operators.responses import is_success
from fareflow.schemas import SEARCH_KEY
from fareflow.session import new_work_dir
from fareflow.sources.warehouse import SearchStore, append_absent, first_per_key
from fareflow.streaming.source import read_batches, response_stream, run_available, write_batch

INGESTED_COLUMNS = ["search_id", "origin", "destination", "departure_date", "run_date",
                    "raw_payload", "pulled_at"]
ORDER = ["received_at", "response_id"]


def _rank(prefix=""):
    return F.struct(F.col(f"{prefix}received_at"), F.col(f"{prefix}response_id"))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stored: DataFrame,
                 out_dir: str, stage: bool = False) -> None:
    """Process one micro-batch of the response log (see the module text)."""
    log = batch.dropDuplicates(["response_id"])
    ok = log.where(is_success())
    valid = F.coalesce(valid_route(), F.lit(False))
    write_batch(ok.where(~valid).select("response_id", *SEARCH_KEY,
                                        F.lit("invalid_code").alias("reason")),
                f"{out_dir}/rejects", batch_id)
    candidates = ok.where(valid)
    fresh = candidates.join(stored_on_run_dates(stored, candidates), SEARCH_KEY, "left_anti")
    best = first_per_key(fresh.select(*SEARCH_KEY, "response_id", "received_at", "body"),
                         SEARCH_KEY, ORDER)
    earlier = read_batches(spark, f"{out_dir}/candidates")
    if earlier is not None:
        held = (earlier.where(F.col("batch_id") < batch_id)
                .groupBy(*SEARCH_KEY).agg(F.min(_rank()).alias("held")))
        best = (best.join(held, SEARCH_KEY, "left")
                .where(F.col("held").isNull() | (_rank() < F.col("held"))).drop("held"))
    rows = best.select(search_id().alias("search_id"), *SEARCH_KEY,
                       F.col("body").alias("raw_payload"),
                       F.current_timestamp().alias("pulled_at"), "response_id", "received_at")
    write_batch(rows, f"{out_dir}/candidates", batch_id)
    if stage:
        appended = spark.read.parquet(f"{out_dir}/candidates/batch_id={batch_id}")
        offers = O.stage(appended, extra_columns=["response_id"])
        write_batch(offers, f"{out_dir}/offers", batch_id)


def ingest_stream(spark: SparkSession, source_dir: str, stored: DataFrame, out_dir: str,
                  checkpoint_dir: str, stage: bool = False,
                  max_files_per_trigger: int = None) -> None:
    """Run the ingest over every file available in ``source_dir``."""
    query = (response_stream(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: ingest_batch(spark, df, batch_id, stored,
                                                              out_dir, stage))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_available(query)


def winners(spark: SparkSession, out_dir: str):
    """Per search key, the appended response that the table shows."""
    candidates = read_batches(spark, f"{out_dir}/candidates")
    if candidates is None:
        return None
    return first_per_key(candidates.drop("batch_id"), SEARCH_KEY, ORDER)


def ingested_searches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows the stream added to the raw search table, one per search key."""
    best = winners(spark, out_dir)
    if best is None:
        return spark.createDataFrame([], "search_id string, origin string, destination string, "
                                         "departure_date date, run_date date, "
                                         "raw_payload string, pulled_at timestamp")
    return best.select(*INGESTED_COLUMNS)


def streamed_offers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Staged offers of the responses the table shows, with their response_id."""
    offers = read_batches(spark, f"{out_dir}/offers")
    best = winners(spark, out_dir)
    columns = ["search_id", "response_id", "origin", "destination", "departure_date",
               "run_date", "airline", "flight_number", "departure_time", "arrival_time",
               "duration_minutes", "travel_class", "stops", "price_usd", "flight_type",
               "booking_token"]
    if offers is None or best is None:
        return None
    return (offers.join(best.select(*SEARCH_KEY, "response_id"), [*SEARCH_KEY, "response_id"],
                        "left_semi").select(*columns))


def incremental_ingest(spark: SparkSession, source_dir: str, store: SearchStore, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = None) -> DataFrame:
    """Load all responses that have arrived into the raw search table; returns the searches that the
    stream has brought there so far.

    The best response of each search is appended once the run has read every file, and only if its
    search is not stored yet. So a run that was stopped is completed by the next, a repeated one adds
    nothing, and stored rows never change: a response that arrives in a later run does not replace one.
    """
    ingest_stream(spark, source_dir, store.read(), out_dir, checkpoint_dir, False, max_files_per_trigger)
    brought = ingested_searches(spark, out_dir)
    append_absent(store, brought, new_work_dir(spark, "streamed-searches"))
    return store.read().join(brought.select(*SEARCH_KEY), SEARCH_KEY, "left_semi").select(*INGESTED_COLUMNS)


def stream_stage_offers(spark: SparkSession, source_dir: str, stored: DataFrame, out_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int = None) -> DataFrame:
    ingest_stream(spark, source_dir, stored, out_dir, checkpoint_dir, True,
                  max_files_per_trigger)
    return streamed_offers(spark, out_dir)
