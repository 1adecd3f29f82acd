"""Physical plans: what runs in Python, which columns are read, how many shuffles."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from fareflow.plans import audits, daily, marts, staging, steps
from fareflow.session import new_work_dir
from fareflow.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(text: str):
    return re.findall(r"^\(\d+\) (?:Exchange|ShuffleQueryStage)[^\n]*\n(?:[^\n]+\n)*?Arguments: ([^\n]*)",
                      text, re.M)


def test_staging_and_marts_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for df in (staging.stg_flights_job(spark, data_dir), marts.cheapest_routes_job(spark, data_dir),
               marts.price_trends_job(spark, data_dir)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_shuffles_of_staging_and_marts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    assert exchanges(plan(staging.stg_flights_job(spark, data_dir))) == []
    for job in (marts.cheapest_routes_job, marts.price_trends_job):
        found = exchanges(plan(job(spark, data_dir)))
        assert len(found) == 1, (job.__name__, found)


def test_classified_bodies_are_not_shuffled(spark, data_root):
    text = plan(audits.classify_responses_job(spark, os.path.join(data_root, "sf0.01")))
    shuffled = re.findall(r"^\(\d+\) Exchange[^\n]*\nInput[^\n]*: \[([^\]]*)\]", text, re.M)
    assert shuffled and all("body" not in columns for columns in shuffled)


def test_bucketed_staging_feeds_marts_without_shuffles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    work = new_work_dir(spark, "plan-test")
    relations = daily.build_relations(spark, tables.flight_searches(spark, data_dir), work,
                                      "plans_")
    staged = relations["stg_flights"]
    assert exchanges(plan(marts.cheapest_routes(staged))) == []
    assert exchanges(plan(marts.price_trends_from_staged(staged))) == []


def test_scans_read_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    text = plan(audits.late_loads_job(spark, data_dir))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "raw_payload" not in schema
    text = plan(audits.pending_requests_job(spark, data_dir))
    assert "raw_payload" not in text


def test_filters_reach_the_scan(spark, data_root):
    from fareflow.plans import reports
    data_dir = os.path.join(data_root, "sf0.01")
    text = plan(audits.pending_requests_job(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*run_date", text)
    text = plan(reports.route_price_series_job(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(origin,QHX\)", text)


def test_payloads_are_not_shuffled(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    for job in (staging.collapsed_duplicate_offers_job, steps.load_timestamps_job):
        assert exchanges(plan(job(spark, data_dir))) == [], job.__name__
    for job in (audits.refetch_price_drift_job, audits.classify_responses_job):
        moved = re.findall(r"^\(\d+\) Exchange[^\n]*\nInput \[\d+\]: ([^\n]*)",
                           plan(job(spark, data_dir)), re.M)
        assert moved and not any("raw_payload" in m or "body" in m for m in moved), moved


def test_request_grid_is_made_by_many_tasks(spark, data_root):
    grid = steps.request_grid_job(spark, os.path.join(data_root, "sf0.1"))
    assert grid.select(F.spark_partition_id()).distinct().count() > 1
