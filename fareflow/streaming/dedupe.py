"""Drop repeated deliveries from the response stream.

The stream keeps every seen response_id in its state store, so a copy delivered later,
even after a restart, is dropped; the file sink's commit log makes each output file count
once. Different response_ids for the same request are all kept.
"""

from pyspark.sql import DataFrame, SparkSession

from fareflow import schemas
from fareflow.streaming.source import response_stream, run_available


def dedupe_responses(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = None) -> DataFrame:
    """Run the stream over everything available and return the deduplicated log."""
    stream = response_stream(spark, source_dir, max_files_per_trigger)
    query = (stream.dropDuplicates(["response_id"])
             .writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_available(query)
    return spark.read.schema(schemas.API_RESPONSES).parquet(out_dir)
