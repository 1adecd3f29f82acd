"""Upkeep of the raw table, outages of the fetch log and causes of price changes, against plain Python."""

import datetime
import hashlib
import os
from collections import defaultdict
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from builders import  searches
from fareflow import schemas
from fareflow.plans import audits, causes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def stored(folder):
    return pd.read_parquet(os.path.join(folder, "flight_searches.parquet")).to_dict("records")


def rows(df):
    return sorted(map(str, df.select(*[f.name for f in schemas.FLIGHT_SEARCHES.fields]).collect()))


def files_read(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def outcomes(spark, folder):
    log = pd.read_parquet(os.path.join(folder, "api_responses.parquet")).drop_duplicates("response_id")
    outcome = {r.response_id: r.outcome for r in audits.classify_responses_job(spark, folder).collect()}
    ordered = sorted(log.to_dict("records"), key=lambda r: (r["received_at"], r["response_id"]))
    return [(r, outcome[r["response_id"]]) for r in ordered]


def test_outages(spark, folder):
    want, run = [], []
    for r, outcome in [*outcomes(spark, folder), (None, "ok")]:
        if outcome != "ok":
            run.append((r, outcome))
        elif run:
            want.append((run[0][0]["response_id"], run[0][0]["received_at"], run[-1][0]["received_at"],
                         r and r["received_at"], len(run), sum(o == "transient" for _, o in run),
                         sum(a["attempts"] for a, _ in run)))
            run = []
    got = audits.fetch_outages_job(spark, folder).toPandas()
    found = [tuple(None if pd.isna(v) else v for v in r) for r in got.itertuples(index=False)]
    naive = [tuple(v.tz_localize(None) if isinstance(v, pd.Timestamp) else v for v in w) for w in want]
    assert sorted(found) == sorted(naive)


def test_causes_of_price_changes(spark, folder):
    table = stored(folder)
    fares = defaultdict(dict)
    for s in table:
        for o in brute.offers_of(s["raw_payload"]):
            price, legs = brute.price(o), o.get("flights") if isinstance(o, dict) else None
            if price is None or price <= 0 or not isinstance(legs, list) or not legs:
                continue
            flights = tuple(leg.get("flight_number") if isinstance(leg, dict) else None for leg in legs)
            if None not in flights:
                own = fares[brute.key(s)]
                own[flights] = min(price, own.get(flights, price))
    want, before = set(), {}
    for t in sorted(brute.price_trends(brute.staged_offers(table)), key=lambda t: t["run_date"]):
        key = brute.key(t)
        now = fares[key]
        if key[:3] in before:
            then = before[key[:3]]
            same = now.keys() & then.keys()
            mean = brute.round_money(sum(Fraction(now[f] - then[f]) for f in same) / len(same)) if same else None
            want.add((*key, t["price_change_usd"], len(same), len(now) - len(same), len(then) - len(same),
                      mean, t["price_change_usd"] - mean if same else None))
        before[key[:3]] = now
    got = causes.price_change_causes_job(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
