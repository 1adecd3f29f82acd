"""The daily run, the quality report and the incremental trend mart."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from builders import offer, search_row, searches
from compare import spark_rows
from fareflow.operators.quality import QualityCheckFailed, quality_report, raise_on_failures
from fareflow.plans import daily, marts
from fareflow.plans.incremental import TrendMart
from fareflow.plans.staging import stg_flights
from fareflow.session import new_work_dir
from fareflow.sources import tables
from fareflow.sources.warehouse import  published


def test_quality_report_counts_planted_defects(spark):
    good = offer(100, "A", "A1")
    rows = [search_row(1, {"best_flights": [good]}), search_row(2, {"best_flights": [good]}),
            search_row(3, {"best_flights": [offer(90, None, "N1")]})]
    raw = searches(spark, rows).withColumn(
        "search_id", F.when(F.col("id") == 2, F.lit("id%030d" % 1)).otherwise(F.col("search_id")))
    raw = raw.withColumn("raw_payload", F.when(F.col("id") != 3, F.col("raw_payload")))
    raw = raw.unionByName(searches(spark, [search_row(4, {"best_flights": [offer(80, None, "M")]})]))
    staged = stg_flights(raw)
    report = quality_report({"flight_searches": raw, "stg_flights": staged,
                             "cheapest_routes": marts.cheapest_routes(staged),
                             "price_trends": marts.price_trends_from_staged(staged)})
    got = {(r.relation, r.column, r.check): r.failures for r in report.collect()}
    assert len(got) == 23
    assert got[("flight_searches", "search_id", "unique")] == 1
    assert got[("flight_searches", "raw_payload", "not_null")] == 1
    assert got[("stg_flights", "airline", "not_null")] == 1
    assert sum(got.values()) == 3
    with pytest.raises(QualityCheckFailed):
        raise_on_failures(report)


def test_incremental_trends_equal_full_build_and_repeat_safely(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    all_searches = tables.flight_searches(spark, data_dir)
    cut = F.col("run_date") < F.lit(datetime.date(2026, 4, 1))
    late = F.col("id") % 7 == 0
    mart = TrendMart(spark, new_work_dir(spark, "trend-test"))
    mart.build(all_searches.where(cut & ~late))
    increment = all_searches.where(~cut | late)
    mart.apply(increment)
    full = spark_rows(marts.price_trends(all_searches))[0]
    assert spark_rows(mart.read())[0] == full
    versions = spark.read.parquet(mart.trends_path).groupBy("version").count().collect()
    mart.apply(increment)
    assert spark_rows(mart.read())[0] == full
    assert spark.read.parquet(mart.trends_path).groupBy("version").count().collect() == versions


def test_increment_rewrites_only_changed_series(spark, data_root):
    searches = tables.flight_searches(spark, os.path.join(data_root, "sf0.01"))
    late = F.col("run_date") >= F.lit(datetime.date(2026, 6, 1))
    mart = TrendMart(spark, new_work_dir(spark, "trend-series"))
    mart.build(searches.where(~late))
    mart.apply(searches.where(late))
    series = ["origin", "destination", "departure_date"]
    written = spark.read.parquet(mart.trends_path).where("version > 0").select(*series).distinct()
    gained = marts.price_trends(searches).where(late).select(*series).distinct()
    assert spark_rows(written)[0] == spark_rows(gained)[0]


def test_failed_build_replaces_no_table(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    work = new_work_dir(spark, "failed-build")
    searches = tables.flight_searches(spark, data_dir)
    daily.build_relations(spark, searches, work, "fail_")
    before = spark_rows(spark.table("`fail_mart`.price_trends"))[0]

    def broken(staged):
        raise RuntimeError("ranking failed")
    monkeypatch.setattr(daily, "cheapest_routes", broken)
    with pytest.raises(RuntimeError):
        daily.build_relations(spark, searches.where(F.col("id") % 2 == 0), work, "fail_")
    assert spark_rows(spark.table("`fail_mart`.price_trends"))[0] == before
    assert spark_rows(published(spark, work, "price_trends"))[0] == before

    def stopped(*_):
        raise RuntimeError("stopped while publishing")
    monkeypatch.undo()
    monkeypatch.setattr(daily, "publish", stopped)
    with pytest.raises(RuntimeError):
        daily.build_relations(spark, searches.where(F.col("id") % 2 == 0), work, "fail_")
    assert spark_rows(spark.table("`fail_mart`.price_trends"))[0] == before
    assert spark_rows(published(spark, work, "price_trends"))[0] == before
