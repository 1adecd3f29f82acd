"""The daily run: load new searches, rebuild staging and both marts, then check them.

Steps run in order and a failing step stops the rest, so no mart is replaced after a
failed load or staging build. Checks run after the marts are published and undo nothing;
their report is written first and the run then fails if any check failed.

Run it as ``python -m fareflow.plans.daily --data DIR --warehouse DIR``; the exit status
is non-zero when a step or a check fails.
"""

import argparse
import datetime
import os
import sys
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.quality import QualityCheckFailed, quality_report, raise_on_failures
from fareflow.plans.ingest import (LoadResult, extract_and_load, replay_fetch,
                                   response_run_dates)
from fareflow.plans.marts import cheapest_routes, price_trends_from_staged
from fareflow.plans.staging import offer_rejects, stg_flights
from fareflow.schemas import SEARCH_KEY, SERIES_KEY
from fareflow.session import build_session, new_work_dir
from fareflow.sources import tables
from fareflow.sources.http import http_fetch
from fareflow.sources.warehouse import (SearchStore, create_layers, layer_path, open_store, publish,
                                        published)

__all__ = ["DailyResult", "QualityCheckFailed", "build_relations", "daily_run", "daily_run_job",
           "quality_report_job"]

API_KEY_VARIABLE = "FLIGHT_API_KEY"


@dataclass
class DailyResult:
    load: LoadResult
    report: DataFrame

    @property
    def passed(self) -> bool:
        return self.report.where("NOT passed").isEmpty()


def _write_version(df: DataFrame, name: str, path: str, buckets: int = 0) -> str:
    """Write a new version of a table to its own folder, under a name of its own."""
    writer = (df.repartition(buckets, *SERIES_KEY) if buckets else df).write
    if buckets:
        writer = writer.bucketBy(buckets, *SERIES_KEY)
    writer.option("path", path).saveAsTable(name)
    return name


def build_relations(spark: SparkSession, searches: DataFrame, warehouse: str,
                    prefix: str = "", buckets: int = None) -> dict:
    """Publish staging and both marts; return the four relations as stored.

    Staging is written once, bucketed by series key, and both marts read it: payloads are
    parsed once, and since a series key bucket holds whole searches, neither the ranking
    windows nor the trend aggregation and window need a shuffle. Every table is written to
    a new versioned folder. Only after all three writes succeeded does the warehouse record
    them as current (see :func:`fareflow.sources.warehouse.published`) and do the session's
    names, which are views, follow; so a failed build replaces nothing.
    """
    create_layers(spark, warehouse, prefix)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:12]
    names = {"stg_flights": f"`{prefix}staging`.stg_flights",
             "cheapest_routes": f"`{prefix}mart`.cheapest_routes",
             "price_trends": f"`{prefix}mart`.price_trends"}
    layer = {"stg_flights": "staging", "cheapest_routes": "mart", "price_trends": "mart"}
    version = {k: f"`{prefix}{layer[k]}`.{k}_{run}" for k in names}
    path = {k: f"{layer_path(warehouse, layer[k], k)}/run={run}" for k in names}
    staged = spark.table(_write_version(stg_flights(searches), version["stg_flights"],
                                        path["stg_flights"], buckets))
    _write_version(cheapest_routes(staged), version["cheapest_routes"], path["cheapest_routes"])
    _write_version(price_trends_from_staged(staged).orderBy(*SEARCH_KEY),
                   version["price_trends"], path["price_trends"])
    publish(spark, warehouse, {k: [path[k]] for k in names})
    for k in names:
        spark.sql(f"CREATE OR REPLACE VIEW {names[k]} AS SELECT * FROM {version[k]}")
    return {"flight_searches": searches, **{k: spark.table(names[k]) for k in names}}


def write_report(spark: SparkSession, relations: dict, warehouse: str) -> DataFrame:
    """Write and publish the report of this run, and read it back."""
    path = _write_run(quality_report(relations), warehouse, "mart", "quality_report")
    publish(spark, warehouse, {"quality_report": [path]})
    return spark.read.parquet(path)


def _write_run(df: DataFrame, warehouse: str, layer: str, table: str) -> str:
    path = f"{layer_path(warehouse, layer, table)}/run={uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def daily_run(spark: SparkSession, routes: DataFrame, lookaheads: DataFrame,
              store: SearchStore, run_dates, fetch, warehouse: str,
              prefix: str = "") -> DailyResult:
    """Load, stage, publish marts and check. Raises on a failed step; the returned report
    tells whether every check passed (use :func:`raise_on_failures` to fail the run).

    Besides the relations, the run publishes what it left out and why: ``request_rejects``
    and ``load_report`` of this load, and ``offer_rejects`` of all stored searches. Its
    ``fetch_log`` holds the outcome of every request that any run has sent."""
    create_layers(spark, warehouse, prefix, store)
    load = extract_and_load(spark, routes, lookaheads, store, run_dates, fetch,
                            f"{warehouse}/_loads/{uuid.uuid4().hex[:12]}")
    spark.sql(f"ALTER TABLE `{prefix}raw`.flight_searches RECOVER PARTITIONS")
    publish(spark, warehouse, {
        "flight_searches": store.seed_paths,
        "fetch_log": [f"{warehouse}/_loads/*/responses"],
        "request_rejects": [_write_run(load.rejects, warehouse, "raw", "request_rejects")],
        "load_report": [_write_run(load.report, warehouse, "raw", "load_report")],
        "offer_rejects": [_write_run(offer_rejects(store.read()), warehouse, "staging",
                                     "offer_rejects")]})
    relations = build_relations(spark, store.read(), warehouse, prefix)
    return DailyResult(load, write_report(spark, relations, warehouse))


def _daily_from_folder(spark, data_dir, warehouse, prefix, fetch=None, run_dates=None):
    """A daily run over the tables of a folder; by default requests are answered from the
    folder's response log and its run dates are planned."""
    log = tables.api_responses(spark, data_dir)
    store = open_store(spark, warehouse, [tables.table_path(data_dir, "flight_searches")])
    return daily_run(spark, tables.routes(spark, data_dir), tables.lookaheads(spark, data_dir),
                     store, run_dates or response_run_dates(log), fetch or replay_fetch(log),
                     warehouse, prefix)


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run into a fresh warehouse seeded with the stored searches; returns the
    quality report it wrote."""
    work = new_work_dir(spark, "daily-run")
    prefix = f"run_{uuid.uuid4().hex[:8]}_"
    return _daily_from_folder(spark, data_dir, work, prefix).report


LAYER_OF = {"flight_searches": "raw", "stg_flights": "staging", "cheapest_routes": "mart",
            "price_trends": "mart"}


def published_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """What readers of a warehouse find in its tables: rows, searches and span of run dates."""
    out = None
    for table, layer in LAYER_OF.items():
        counted = (published(spark, warehouse, table).groupBy(*SEARCH_KEY).count()
                   .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"), F.count("*").alias("searches"),
                        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"))
                   .select(F.lit(layer).alias("layer"), F.lit(table).alias("relation"), "*"))
        out = counted if out is None else out.unionByName(counted)
    return out


def published_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables that one daily run into a fresh warehouse leaves behind."""
    work = new_work_dir(spark, "published-tables")
    _daily_from_folder(spark, data_dir, work, f"run_{uuid.uuid4().hex[:8]}_")
    return published_tables(spark, work)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 checks over the stored searches and the relations built from them."""
    work = new_work_dir(spark, "quality-report")
    searches = tables.flight_searches(spark, data_dir)
    prefix = f"checks_{uuid.uuid4().hex[:8]}_"
    return write_report(spark, build_relations(spark, searches, work, prefix), work)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with routes, lookaheads, "
                        "flight_searches and api_responses")
    parser.add_argument("--warehouse", required=True, help="folder of the raw, staging and "
                        "mart layers")
    parser.add_argument("--prefix", default="", help="prefix of the layer database names")
    parser.add_argument("--run-date", nargs="+", type=datetime.date.fromisoformat,
                        help="plan these run dates (yyyy-MM-dd) and fetch them from the live "
                        f"API, with the key in {API_KEY_VARIABLE}; without it the folder's "
                        "response log answers")
    parser.add_argument("--api-url", help="address of the API for live fetches")
    parser.add_argument("--concurrency", type=int, default=1,
                        help="parallel API sessions for live fetches")
    args = parser.parse_args(argv)
    fetch = run_dates = None
    if args.run_date:
        key = os.environ.get(API_KEY_VARIABLE)
        if not args.api_url or not key:
            parser.error(f"--run-date needs --api-url and a key in {API_KEY_VARIABLE}")
        fetch = http_fetch(args.api_url, key, args.concurrency)
    spark = build_session()
    if args.run_date:
        run_dates = spark.createDataFrame([(d,) for d in sorted(set(args.run_date))],
                                          "run_date date")
    result = _daily_from_folder(spark, args.data, args.warehouse, args.prefix, fetch, run_dates)
    result.report.show(30, truncate=False)
    try:
        raise_on_failures(result.report)
    except QualityCheckFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
