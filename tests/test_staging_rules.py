"""Staging, ranking and trend rules on hand-built searches."""

import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import offer, search_row, searches
from fareflow.functions.keys import search_id
from fareflow.functions.money import round_div
from fareflow.plans.marts import cheapest_routes, price_trends, price_trends_from_staged
from fareflow.plans.staging import stg_flights

D = Decimal


def ranking_search(spark):
    payload = {"best_flights": [
        offer(100, "Air A", "AA 1", duration=125),
        offer(100, "Air A", "AA 2", duration=130),
        offer(100, "Air B", "BB 1", legs=2, duration=80),
        offer(150, "Air C", "CC 1"),
        offer(0, "Air C", "CC 2"),
        offer(None, "Air D", "DD 1")],
        "other_flights": [offer(10, "Air Z", "ZZ 1")]}
    return searches(spark, [search_row(1, payload)])


def test_search_id_is_md5_of_key(spark):
    df = spark.createDataFrame([("SGN", "HAN", datetime.date(2025, 4, 1), datetime.date(2025, 3, 1)),
                                ("HAN", "DAD", datetime.date(2025, 4, 1), datetime.date(2025, 3, 1))],
                               "origin string, destination string, departure_date date, run_date date")
    got = [r[0] for r in df.select(search_id()).collect()]
    assert got == ["ff7ddecf9476da35e77c67ca80e31425", "414563cc079b9ca083450916d028a72a"]


def test_ranking_keeps_first_duplicate_and_ranks_with_gaps(spark):
    rows = sorted(cheapest_routes(stg_flights(ranking_search(spark))).collect(),
                  key=lambda r: r.flight_number)
    assert [r.flight_number for r in rows] == ["AA 1", "BB 1", "CC 1"]
    assert [r.price_rank for r in rows] == [1, 1, 3]
    assert [r.stops for r in rows] == [0, 1, 0]
    assert [r.duration_minutes for r in rows] == [125, 80, 120]
    assert {r.avg_price_usd for r in rows} == {D("116.67")}
    assert [r.diff_from_avg for r in rows] == [D("-16.67"), D("-16.67"), D("33.33")]
    assert [r.pct_diff_from_avg for r in rows] == [D("-14.29"), D("-14.29"), D("28.57")]


def test_percentages_use_the_exact_mean(spark):
    payload = {"best_flights": [offer(201, "A", "A1"), offer(298, "B", "B1"), offer(301, "C", "C1")]}
    rows = cheapest_routes(stg_flights(searches(spark, [search_row(1, payload)]))) \
        .orderBy("price_usd").collect()
    assert [r.pct_diff_from_avg for r in rows] == [D("-24.63"), D("11.75"), D("12.88")]


def test_trend_series(spark):
    days = [(datetime.date(2025, 3, 2), [100, 100, 150]), (datetime.date(2025, 3, 18), [90, 110]),
            (datetime.date(2025, 3, 25), [120]), (datetime.date(2025, 3, 31), [100])]
    rows = [search_row(i, {"best_flights": [offer(p, f"Air {j}", f"F{j}") for j, p in enumerate(ps)]},
                       run=run) for i, (run, ps) in enumerate(days)]
    for build in (lambda s: price_trends(s), lambda s: price_trends_from_staged(stg_flights(s))):
        got = build(searches(spark, rows)).orderBy("run_date").collect()
        assert [r.avg_price_usd for r in got] == [D("116.67"), D("100.00"), D("120.00"), D("100.00")]
        assert [r.offer_count for r in got] == [3, 2, 1, 1]
        assert [r.prev_day_avg_price for r in got] == [None, D("116.67"), D("100.00"), D("120.00")]
        assert [r.price_change_usd for r in got] == [None, D("-16.67"), D("20.00"), D("-20.00")]
        assert [r.price_change_pct for r in got] == [None, D("-14.29"), D("20.00"), D("-16.67")]
        assert [r.all_time_min_price for r in got] == [D("116.67"), D("100.00"), D("100.00"),
                                                       D("100.00")]
        assert [r.is_new_low for r in got] == [False, True, False, True]


def test_payload_edge_cases(spark):
    cases = [
        ("{}", 0), ('{"best_flights": []}', 0), ('{"best_flights": null}', 0),
        ('{"best_flights": 5}', 0), ("not json at all", 0),
        ('{"best_flights": [7, {"price": 2}]}', 1),
    ]
    for text, n in cases:
        assert stg_flights(searches(spark, [search_row(1, text)])).count() == n, text


def test_offer_field_rules(spark):
    payload = {"best_flights": [
        {"price": 50, "type": "One way"},
        offer(60, "X", "X1", legs=0),
        offer("120", "Y", "Y1"),
        dict(offer(None, "N", "N1"), price=None),
        offer(-5, "M", "M1"),
        offer("n/a", "P", "P1"),
        offer(70.005, "Q", "Q1", duration=95.5),
        offer(80, None, "U1"), offer(80, None, "U2"),
        offer(True, "B", "B1")]}
    rows = {r.price_usd: r for r in stg_flights(searches(spark, [search_row(1, payload)])).collect()}
    assert set(rows) == {D("50.00"), D("60.00"), D("120.00"), D("70.01"), D("80.00")}
    assert rows[D("50.00")].stops == 0 and rows[D("50.00")].airline is None
    assert rows[D("60.00")].stops == -1 and rows[D("60.00")].flight_number is None
    assert rows[D("70.01")].duration_minutes is None
    assert rows[D("80.00")].flight_number == "U1" and rows[D("80.00")].airline is None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1,
                max_size=20))
def test_round_div_matches_exact_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_div("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        x = Fraction(a, b)
        expected = int((abs(x) * 2 + 1) // 2) * (1 if x >= 0 else -1)
        assert g == expected


def test_strict_staging_refuses_untyped_offers(spark):
    import pytest
    from fareflow.plans.staging import UntypedOffers
    good = searches(spark, [search_row(1, {"best_flights": [offer(100, "A", "A1")]})])
    assert stg_flights(good, strict=True).count() == 1
    bad = searches(spark, [search_row(1, {"best_flights": [offer("n/a", "A", "A1")]})])
    with pytest.raises(UntypedOffers):
        stg_flights(bad, strict=True)
