"""Streaming jobs over a landing folder of made-up response-log files."""

import datetime
import json
import random

from compare import spark_rows
from fareflow import schemas
from fareflow.plans.staging import stg_flights
from fareflow.session import new_work_dir
from fareflow.sources.warehouse import SearchStore
from fareflow.streaming import ingest, lows

RUN = datetime.date(2026, 1, 1)
T0 = datetime.datetime(2026, 1, 1, 8, 0)


def body(*prices):
    return json.dumps({"best_flights": [{"price": p, "flights": [{"airline": f"A{i}"}]}
                                         for i, p in enumerate(prices)]})


def row(i, origin, days, status, text, minutes):
    return (i, origin, "HAN", RUN + datetime.timedelta(days=days), RUN, status, text, 1, None,
            T0 + datetime.timedelta(minutes=minutes))


# Made-up responses, delivered in three files; file 3 repeats a row and brings an earlier
# success for a key that file 2 already answered.
FILES = [
    [row(1, "SGN", 1, 200, body(120, 110), 10), row(2, "DAD", 1, 200, body(90), 11),
     row(3, "SGN", 7, 503, "oops", 12)],
    [row(4, "SGN", 7, 200, body(300, 100), 30), row(5, "SGN", 1, 200, body(80), 31),
     row(6, None, 1, 200, body(10), 32)],
    [row(4, "SGN", 7, 200, body(300, 100), 30), row(7, "SGN", 7, 200, body(95), 20),
     row(8, "DAD", 7, 200, '{"error": "quota"}', 40)],
]


def landing(spark, files=FILES):
    folder = new_work_dir(spark, "landing-test")
    for rows in files:
        spark.createDataFrame(rows, schemas.API_RESPONSES).coalesce(1) \
            .write.mode("append").parquet(folder)
    return folder


def all_rows(spark, files=FILES):
    return spark.createDataFrame([r for f in files for r in f], schemas.API_RESPONSES)


def stored(spark):
    return spark.createDataFrame([], schemas.FLIGHT_SEARCHES)


def test_ingest_keeps_earliest_success_whatever_the_batches(spark):
    src = landing(spark)
    results = []
    for per_trigger in (1, 3):
        work = new_work_dir(spark, "ingest-test")
        store = SearchStore(spark, f"{work}/raw")
        got = ingest.incremental_ingest(spark, src, store, f"{work}/out",
                                        f"{work}/ck", max_files_per_trigger=per_trigger)
        results.append({(r.origin, r.departure_date): json.loads(r.raw_payload)
                        for r in got.collect()})
    assert results[0] == results[1]
    assert results[0][("SGN", RUN + datetime.timedelta(days=7))]["best_flights"][0]["price"] == 95
    assert results[0][("SGN", RUN + datetime.timedelta(days=1))]["best_flights"][0]["price"] == 120
    assert len(results[0]) == 3


def test_streamed_searches_reach_the_raw_table_once(spark):
    work = new_work_dir(spark, "ingest-raw")
    store, src = SearchStore(spark, f"{work}/raw"), landing(spark)
    for run, brought in (("a", 3), ("a", 3), ("b", 0)):  # run again, then all files as a new stream
        got = ingest.incremental_ingest(spark, src, store, f"{work}/{run}/out", f"{work}/{run}/ck").collect()
        held = store.read().collect()
        assert len(got) == brought and len(held) == len({r.id for r in held}) == 3
        assert {r.raw_payload for r in got} <= {r.raw_payload for r in held}
        assert stg_flights(store.read()).select("search_id").distinct().count() == 3


def test_ingest_restart_resumes_without_repeats(spark):
    folder = new_work_dir(spark, "landing-restart")
    work = new_work_dir(spark, "ingest-restart")
    for rows in FILES:
        spark.createDataFrame(rows, schemas.API_RESPONSES).coalesce(1) \
            .write.mode("append").parquet(folder)
        got = ingest.stream_stage_offers(spark, folder, stored(spark), f"{work}/out",
                                         f"{work}/ck", max_files_per_trigger=1)
    searches = ingest.ingested_searches(spark, f"{work}/out")
    expected = stg_flights(searches).drop("_loaded_at")
    columns = [c for c in got.columns if c != "response_id"]
    assert spark_rows(got, columns)[0] == spark_rows(expected, columns)[0]


def test_route_lows_alert_on_new_route_lows(spark):
    in_order = sorted((r for f in FILES for r in f), key=lambda r: (r[-1], r[0]))
    src = landing(spark, [in_order[:3], in_order[3:6], in_order[6:]])
    work = new_work_dir(spark, "lows-test")
    got = {r.response_id: r for r in
           lows.route_lows_stream(spark, src, f"{work}/out", f"{work}/ck", 1).collect()}
    # SGN->HAN minimums by arrival time: 110 (t10), 95 (t20), 100 (t30), 80 (t31).
    assert sorted(got) == [1, 2, 5, 7]
    assert got[7].previous_low == got[1].response_min
    assert got[2].previous_low is None


def test_route_lows_do_not_depend_on_arrival_order(spark):
    random.seed(3)
    # Made-up responses of two routes, some at the same moment, one in ten delivered twice.
    rows = [row(i, random.choice(["SGN", "DAD"]), 1, 200, body(random.randint(50, 900)),
                random.randint(0, 60)) for i in range(120)]
    want = {}
    for r in rows:
        price = lambda x: json.loads(x[6])["best_flights"][0]["price"]
        low = min((price(o) for o in rows if o[1] == r[1] and o[-1] < r[-1]), default=None)
        if low is None or price(r) < low:
            want[r[0]] = (r[-1], price(r), low)
    rows += random.sample(rows, 12)
    random.shuffle(rows)
    src = landing(spark, [rows[:50], rows[50:90]])
    work = new_work_dir(spark, "lows-order-test")
    lows.route_lows_stream(spark, src, f"{work}/out", f"{work}/ck", 1)
    spark.createDataFrame(rows[90:], schemas.API_RESPONSES).write.mode("append").parquet(src)
    again = lows.route_lows_stream(spark, src, f"{work}/out", f"{work}/ck", 1)  # a restart
    assert {r.response_id: (r.received_at, r.response_min, r.previous_low)
            for r in again.collect()} == want
