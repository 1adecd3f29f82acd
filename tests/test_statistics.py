"""Statistics, streaks, filled series and approximations against plain Python."""

import datetime
import math
import os
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

import brute
from compare import rows_of, spark_rows
from fareflow.plans import fares, reports

FOLDERS = ["sf0.01", "odd"]


def staged(data_dir):
    rows = pd.read_parquet(os.path.join(data_dir, "flight_searches.parquet")).to_dict("records")
    return brute.staged_offers(rows)


def by_route(offers):
    groups = defaultdict(list)
    for o in offers:
        groups[(o["origin"], o["destination"])].append(o)
    return groups


def exact_median(values):
    v = sorted(values)
    n = len(v)
    return Fraction(v[n // 2]) if n % 2 else (Fraction(v[n // 2 - 1]) + Fraction(v[n // 2])) / 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_streaks(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    daily = defaultdict(dict)
    for r in staged(d):
        key = (r["origin"], r["destination"])
        day = r["run_date"]
        daily[key][day] = min(daily[key].get(day, r["price_usd"]), r["price_usd"])
    expected = []
    for key, days in daily.items():
        ordered = sorted(days.items())
        best, best_end, run = 0, None, 0
        for (day, price), (_, prev) in zip(ordered[1:], ordered[:-1]):
            run = run + 1 if price < prev else 0
            if run > best:
                best, best_end = run, day
        expected.append(dict(origin=key[0], destination=key[1], longest_decline=best,
                             streak_end=best_end))
    got, cols = spark_rows(fares.route_price_streaks_job(spark, d))
    assert got == rows_of(expected, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_filled_daily_series(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    series = defaultdict(dict)
    for t in brute.price_trends(staged(d)):
        series[(t["origin"], t["destination"], t["departure_date"])][t["run_date"]] = t["avg_price_usd"]
    expected = []
    for (o, dst, dep), obs in series.items():
        first, last = min(obs), max(obs)
        end = min(dep - datetime.timedelta(days=1), last)
        day, seen = first, None
        while day <= end:
            if day in obs:
                seen = day
            expected.append(dict(origin=o, destination=dst, departure_date=dep, day=day,
                                 observed_on=seen, avg_price_usd=obs[seen],
                                 is_observed=seen == day))
            day += datetime.timedelta(days=1)
    got, cols = spark_rows(reports.filled_daily_series_job(spark, d))
    assert got == rows_of(expected, cols)
