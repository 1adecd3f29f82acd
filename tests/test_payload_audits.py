"""Payload audits and itinerary jobs against plain-Python readings of the same payloads."""

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from compare import rows_of, spark_rows
from fareflow.plans import audits, fares, itineraries, staging

FOLDERS = ["sf0.01", "odd"]


def searches(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "flight_searches.parquet")).to_dict("records")


def doc_of(text):
    try:
        d = json.loads(text)
    except (TypeError, ValueError):
        return None
    return d


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def check(spark, df, expected, columns=None):
    got, columns = spark_rows(df, columns)
    assert got == rows_of(expected, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_offer_rejects(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = []
    for s in searches(d):
        doc = doc_of(s["raw_payload"])
        if not isinstance(doc, dict) or "best_flights" not in doc or doc["best_flights"] is None:
            continue
        arr = doc["best_flights"]
        if not isinstance(arr, list):
            out.append(dict(search_id=s["search_id"], pos=None, reason="not_array"))
            continue
        for i, o in enumerate(arr):
            if not isinstance(o, dict):
                out.append(dict(search_id=s["search_id"], pos=i, reason="not_object"))
                continue
            if o.get("price") is not None and brute.price(o) is None:
                out.append(dict(search_id=s["search_id"], pos=i, reason="bad_price"))
            dur = brute.leg0(o).get("duration")
            if dur is not None and brute.integral(dur) is None:
                out.append(dict(search_id=s["search_id"], pos=i, reason="bad_duration"))
    check(spark, staging.offer_rejects_job(spark, d), out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_staging_funnel_and_collapsed_groups(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    funnel = defaultdict(Counter)
    groups = []
    for s in searches(d):
        f = funnel[s["run_date"]]
        f["searches"] += 1
        arr = brute.offers_of(s["raw_payload"])
        by_key = defaultdict(list)
        for pos, o in enumerate(arr):
            f["offers"] += 1
            p = brute.price(o)
            if p is None:
                f["unpriced"] += 1
            elif p <= 0:
                f["non_positive"] += 1
            else:
                by_key[(brute._text(brute.leg0(o).get("airline")), p)].append(o)
        for (airline, p), members in by_key.items():
            f["staged"] += 1
            f["duplicates"] += len(members) - 1
            if len(members) > 1:
                numbers = {brute._text(brute.leg0(o).get("flight_number")) for o in members}
                groups.append(dict(search_id=s["search_id"], airline=airline, price_usd=p,
                                   kept_flight_number=brute._text(
                                       brute.leg0(members[0]).get("flight_number")),
                                   collapsed=len(members) - 1,
                                   distinct_flight_numbers=len(numbers - {None})))
    expected = [dict(run_date=k, **{c: v[c] for c in ("searches", "offers", "unpriced",
                                                      "non_positive", "duplicates", "staged")})
                for k, v in funnel.items()]
    check(spark, staging.staging_funnel_job(spark, d), expected)
    check(spark, staging.collapsed_duplicate_offers_job(spark, d), groups)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_key_profile(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    counts = Counter()
    for s in searches(d):
        doc = doc_of(s["raw_payload"])
        if not isinstance(doc, dict):
            continue
        for k, v in doc.items():
            counts[("$." + k, json_type(v))] += 1
        if isinstance(doc.get("best_flights"), list):
            for o in doc["best_flights"]:
                if isinstance(o, dict):
                    for k, v in o.items():
                        counts[("$.best_flights[*]." + k, json_type(v))] += 1
    expected = [dict(path=p, json_type=t, occurrences=n) for (p, t), n in counts.items()]
    check(spark, staging.payload_key_profile_job(spark, d), expected)


def object_offers(rows):
    for s in rows:
        for pos, o in enumerate(brute.offers_of(s["raw_payload"])):
            if isinstance(o, dict):
                legs = o.get("flights")
                legs = [(i, leg) for i, leg in enumerate(legs) if isinstance(leg, dict)] \
                    if isinstance(legs, list) else []
                yield s, pos, o, legs


@pytest.mark.parametrize("folder", FOLDERS)
def test_itineraries(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = searches(d)
    multi, flat = [], []
    airports = defaultdict(lambda: [0, set(), set()])
    trips = defaultdict(list)
    for s, pos, o, legs in object_offers(rows):
        names = sorted({brute._text(leg.get("airline")) for _, leg in legs} - {None})
        if len(names) >= 2:
            multi.append(dict(search_id=s["search_id"], pos=pos, legs=len(legs), airlines=names))
        for i, leg in legs:
            dep = leg.get("departure_airport") if isinstance(leg.get("departure_airport"), dict) else {}
            arr = leg.get("arrival_airport") if isinstance(leg.get("arrival_airport"), dict) else {}
            flat.append(dict(search_id=s["search_id"], pos=pos, leg=i,
                             airline=brute._text(leg.get("airline")),
                             flight_number=brute._text(leg.get("flight_number")),
                             from_airport=brute._text(dep.get("id")),
                             to_airport=brute._text(arr.get("id")),
                             departure_time=brute._text(dep.get("time")),
                             arrival_time=brute._text(arr.get("time")),
                             duration_minutes=brute.integral(leg.get("duration")),
                             travel_class=brute._text(leg.get("travel_class")),
                             airplane=brute._text(leg.get("airplane"))))
        for _, leg in legs[:-1]:
            arr = leg.get("arrival_airport") if isinstance(leg.get("arrival_airport"), dict) else {}
            a = brute._text(arr.get("id"))
            if a is not None:
                airports[a][0] += 1
                airports[a][1].add((s["search_id"], pos))
                airports[a][2].add((s["origin"], s["destination"]))
        flights = o.get("flights")
        minutes = brute.integral(o.get("total_duration"))
        if isinstance(flights, list) and flights and minutes is not None:
            trips[(s["origin"], s["destination"], len(legs) - 1)].append(minutes)
    check(spark, itineraries.multi_airline_itineraries_job(spark, d), multi)
    check(spark, itineraries.flatten_legs_job(spark, d), flat)
    check(spark, itineraries.layover_airports_job(spark, d),
          [dict(airport=a, connections=v[0], offers=len(v[1]), routes=len(v[2]))
           for a, v in airports.items()])
    check(spark, itineraries.trip_duration_stats_job(spark, d),
          [dict(origin=k[0], destination=k[1], stops=k[2], offers=len(m), min_minutes=min(m),
                max_minutes=max(m), avg_minutes=sum(m) / len(m)) for k, m in trips.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_offer_prices(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    best = {}
    for s in searches(d):
        mins = []
        for name in ("best_flights", "other_flights"):
            ps = [p for p in (brute.price(o) for o in brute.offers_of(s["raw_payload"], name))
                  if p is not None and p > 0]
            mins.append(min(ps) if ps else None)
        key = (s["origin"], s["destination"], s["departure_date"], s["run_date"])
        if mins[0] is None and mins[1] is None:
            continue
        old = best.get(key, (None, None))
        lo = lambda a, b: b if a is None else (a if b is None else min(a, b))
        best[key] = (lo(old[0], mins[0]), lo(old[1], mins[1]))
    expected = [dict(origin=k[0], destination=k[1], departure_date=k[2], run_date=k[3],
                     best_min=b, other_min=o,
                     overall_min=min(x for x in (b, o) if x is not None),
                     best_is_cheapest=b is not None and b <= (o if o is not None else b))
                for k, (b, o) in best.items()]
    check(spark, fares.all_offer_prices_job(spark, d), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_anomalies(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    out = []
    for s in searches(d):
        doc = doc_of(s["raw_payload"])
        doc = doc if isinstance(doc, dict) else {}
        counts = Counter()
        if "best_flights" not in doc:
            state = "missing"
        elif doc["best_flights"] is None:
            state = "null"
        elif not isinstance(doc["best_flights"], list):
            state = "not_array"
        else:
            arr = doc["best_flights"]
            state = "array" if arr else "empty"
            for o in arr:
                counts["offers"] += 1
                if not isinstance(o, dict):
                    counts["non_object"] += 1
                    continue
                if o.get("price") is None:
                    counts["unpriced"] += 1
                elif brute.price(o) is None:
                    counts["bad_price"] += 1
                elif brute.price(o) <= 0:
                    counts["non_positive"] += 1
                legs = o.get("flights")
                if legs is None or legs == []:
                    counts["no_legs"] += 1
                elif brute.leg0(o).get("airline") is None:
                    counts["no_airline"] += 1
                leg = brute.leg0(o)
                if "duration" in leg and brute.integral(leg["duration"]) is None:
                    counts["bad_duration"] += 1
        out.append(dict(search_id=s["search_id"], best_flights_state=state,
                        **{c: counts[c] for c in ("offers", "non_object", "unpriced", "bad_price",
                                                  "non_positive", "no_legs", "no_airline",
                                                  "bad_duration")}))
    check(spark, staging.payload_anomalies_job(spark, d), out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refetch_price_drift(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    stored = {(s["origin"], s["destination"], s["departure_date"], s["run_date"]): s
              for s in searches(d)}
    log = pd.read_parquet(os.path.join(d, "api_responses.parquet")).drop_duplicates("response_id")
    first = {}
    for r in log.sort_values(["received_at", "response_id"]).to_dict("records"):
        key = (r["origin"], r["destination"], r["departure_date"], r["run_date"])
        doc = doc_of(r["body"])
        ok = r["status"] == 200 and isinstance(doc, dict) and "error" not in doc
        if ok and key in stored and key not in first:
            first[key] = r

    def low(text):
        ps = [p for p in (brute.price(o) for o in brute.offers_of(text)) if p is not None and p > 0]
        return min(ps) if ps else None
    expected = []
    for key, r in first.items():
        a, b = low(stored[key]["raw_payload"]), low(r["body"])
        expected.append(dict(search_id=stored[key]["search_id"], response_id=r["response_id"],
                             stored_min=a, refetched_min=b,
                             change=None if a is None or b is None else b - a))
    check(spark, audits.refetch_price_drift_job(spark, d), expected)
