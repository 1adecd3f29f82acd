"""Properties that hold whatever the data: partitioning does not change results, the
running low never rises, and a random payload stages like its plain-Python reading."""

import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from builders import search_row, searches
from compare import rows_of, spark_rows
from fareflow.plans.marts import cheapest_routes, price_trends
from fareflow.plans.staging import stg_flights
from fareflow.sources import tables


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = tables.flight_searches(spark, os.path.join(data_root, "odd"))
    one = spark_rows(cheapest_routes(stg_flights(raw.coalesce(1))))[0]
    many = spark_rows(cheapest_routes(stg_flights(raw.repartition(13))))[0]
    assert one == many
    assert spark_rows(price_trends(raw.coalesce(1)))[0] == \
        spark_rows(price_trends(raw.repartition(7, "run_date")))[0]


def test_running_low_never_rises(spark, data_root):
    trends = price_trends(tables.flight_searches(spark, os.path.join(data_root, "sf0.01")))
    w = Window.partitionBy("origin", "destination", "departure_date").orderBy("run_date")
    rises = (trends.withColumn("before", F.lag("all_time_min_price").over(w))
             .where(F.col("all_time_min_price") > F.col("before")))
    assert rises.count() == 0
    assert trends.where(F.col("all_time_min_price") > F.col("avg_price_usd")).count() == 0


# Made-up offers: prices as numbers, numeric text or junk; airlines possibly missing.
price = st.one_of(st.none(), st.integers(-50, 500), st.decimals(-10, 500, places=3).map(float),
                  st.sampled_from(["120", "99.5", "n/a", "", True]))
leg = st.fixed_dictionaries({"airline": st.sampled_from(["A", "B", "a ", None]),
                             "duration": st.one_of(st.integers(30, 600), st.just(95.5))})
offer = st.one_of(st.integers(), st.fixed_dictionaries(
    {"price": price, "flights": st.one_of(st.none(), st.lists(leg, max_size=3))}))


@settings(max_examples=25, deadline=None)
@given(st.lists(offer, max_size=12))
def test_random_payload_stages_like_plain_python(spark, offers):
    payload = json.dumps({"best_flights": offers})
    got, columns = spark_rows(stg_flights(searches(spark, [search_row(1, payload)])),
                              ["airline", "price_usd", "stops", "duration_minutes"])
    rows = [dict(search_id="id%030d" % 1, raw_payload=payload, origin="SGN", destination="HAN",
                 departure_date=None, run_date=None)]
    assert got == rows_of(brute.staged_offers(rows), columns)
