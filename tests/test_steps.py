"""Single-step jobs against plain-Python readings of the same payloads."""

import json
import os

import pandas as pd
import pytest

import brute
from compare import rows_of, spark_rows
from fareflow.plans import steps


def searches(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "flight_searches.parquet")).to_dict("records")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offer_steps(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    fields, states = [], []
    for s in searches(d):
        try:
            doc = json.loads(s["raw_payload"])
        except (TypeError, ValueError):
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        arr = doc.get("best_flights", "<missing>")
        state = ("missing" if arr == "<missing>" else "null" if arr is None else
                 "not_array" if not isinstance(arr, list) else "empty" if not arr else "array")
        states.append(dict(search_id=s["search_id"], state=state,
                           offers=len(arr) if isinstance(arr, list) else 0))
        for pos, o in enumerate(brute.offers_of(s["raw_payload"])):
            leg = brute.leg0(o) if isinstance(o, dict) else {}
            legs = o.get("flights") if isinstance(o, dict) else None
            fields.append(dict(search_id=s["search_id"], pos=pos, price_usd=brute.price(o),
                               airline=brute._text(leg.get("airline")),
                               duration_minutes=brute.integral(leg.get("duration")),
                               stops=len(legs) - 1 if isinstance(legs, list) else 0))
    columns = ["search_id", "pos", "price_usd", "airline", "duration_minutes", "stops"]
    got, _ = spark_rows(steps.extract_offer_fields_job(spark, d), columns)
    assert got == rows_of(fields, columns)
    got, _ = spark_rows(steps.default_empty_offers_job(spark, d))
    assert got == rows_of(states, ["search_id", "state", "offers"])
    priced = [f for f in fields if f["price_usd"] is not None and f["price_usd"] > 0]
    assert steps.filter_priced_job(spark, d).count() == len(priced)
    staged = brute.staged_offers(searches(d))
    got, _ = spark_rows(steps.dedupe_offers_job(spark, d), ["search_id", "pos", "airline",
                                                            "price_usd"])
    assert got == rows_of(staged, ["search_id", "pos", "airline", "price_usd"])
