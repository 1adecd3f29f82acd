"""Fare choices, restated trends and request states against plain-Python readings of the tables."""

import datetime
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd
import pytest

import brute
from fareflow.plans import audits, choices, restated

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def searches(folder):
    return pd.read_parquet(os.path.join(folder, "flight_searches.parquet")).to_dict("records")


def minimums(searches):
    out = {}
    for o in brute.staged_offers(searches):
        out[brute.key(o)] = min(out.get(brute.key(o), o["price_usd"]), o["price_usd"])
    return out


def test_best_value_offers(spark, folder, searches):
    want = set()
    for s in searches:
        found = [(brute.price(o), brute.integral(o.get("total_duration")), i)
                 for i, o in enumerate(brute.offers_of(s["raw_payload"])) if isinstance(o, dict)]
        found = [f for f in found if f[0] is not None and f[0] > 0 and f[1] is not None]
        want |= {(s["search_id"], i, p, m) for p, m, i in found
                 if not any(q <= p and n <= m and (q, n) != (p, m) for q, n, _ in found)}
    got = choices.best_value_offers_job(spark, folder).collect()
    assert {(r.search_id, r.pos, r.price_usd, r.total_minutes) for r in got} == want


def test_wait_or_book_and_fare_index(spark, folder, searches):
    lows = minimums(searches)
    groups, levels = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for (o, d, dep, run), low in lows.items():
        later = [v for k, v in lows.items() if k[:3] == (o, d, dep) and k[3] > run]
        if later:
            groups[o, d, (dep - run).days].append(min(later) - low)
        levels[f"{run:%Y-%m}"][o, d, (dep - run).days].append(low)
    want = {k: (len(v), sum(c < 0 for c in v), brute.round_money(sum(map(Fraction, v)) / len(v)))
            for k, v in groups.items()}
    got = choices.wait_or_book_job(spark, folder).collect()
    assert {(r.origin, r.destination, r.days_ahead): (r.searches, r.cheaper_later, r.avg_change_usd)
            for r in got} == want
    base = levels[min(levels)]
    index = {r.month: r for r in choices.fare_index_job(spark, folder).collect()}
    assert set(index) == set(levels)
    for month, cells in levels.items():
        logs = [math.log(sum(v) / len(v) * len(base[c]) / sum(base[c])) for c, v in cells.items() if c in base]
        assert index[month].cells == len(logs)
        assert index[month].fare_index == (
            pytest.approx(100 * math.exp(sum(logs) / len(logs))) if logs else None)


def test_airline_names(spark, folder, searches):
    counts = Counter(o["airline"] for o in brute.staged_offers(searches) if o["airline"] is not None)
    best = {}
    for name, n in counts.items():
        own = best.setdefault(name.strip().lower(), (-n, name))
        best[name.strip().lower()] = min(own, (-n, name))
    want = {(a, best[a.strip().lower()][1].strip(), n) for a, n in counts.items()}
    assert {tuple(r) for r in choices.airline_names_job(spark, folder).collect()} == want


def test_search_price_levels(spark, folder):
    for r in choices.search_price_levels_job(spark, folder).collect():
        shares = (r.low_share, r.typical_share, r.high_share)
        assert sum(shares) == pytest.approx(1) if r.labelled else shares == (None, None, None)


def test_restated_trends(spark, folder, searches):
    def known(s):
        stored = s["pulled_at"]
        return s["run_date"] if pd.isna(stored) else max(s["run_date"], stored.date())

    columns = ["prev_day_avg_price", "all_time_min_price", "is_new_low"]
    by_series = defaultdict(list)
    for s in searches:
        by_series[s["origin"], s["destination"], s["departure_date"]].append(s)
    want = set()
    for rows in by_series.values():
        marts = {day: {brute.key(t): t for t in brute.price_trends(brute.staged_offers(
            [s for s in rows if known(s) <= day]))} for day in sorted({known(s) for s in rows})}
        for key, now in marts[max(marts)].items():
            shown = min(day for day, mart in marts.items() if key in mart)
            first = marts[shown][key]
            if any(first[c] != now[c] for c in columns):
                want.add((*key, shown, *(t[c] for c in columns for t in (first, now))))
    assert {tuple(r) for r in restated.restated_trends_job(spark, folder).collect()} == want


def test_request_status(spark, folder, searches):
    log = pd.read_parquet(os.path.join(folder, "api_responses.parquet")).drop_duplicates("response_id")
    outcome = {r.response_id: r.outcome for r in audits.classify_responses_job(spark, folder).collect()}
    answers = defaultdict(list)
    for r in log.to_dict("records"):
        answers[brute.key(r)].append(r)
    stored = {brute.key(s) for s in searches}
    got = audits.request_status_job(spark, folder).collect()
    assert len({brute.key(r.asDict()) for r in got}) == len(got)
    for r in got:
        valid = all(c is not None and len(c) <= 10 for c in (r.origin, r.destination))
        own = answers[brute.key(r.asDict())] if None not in (r.origin, r.destination) else []
        last = max(own, key=lambda a: (a["received_at"], a["response_id"]), default=None)
        want = ("rejected" if not valid else "stored" if brute.key(r.asDict()) in stored else
                "fetched" if any(outcome[a["response_id"]] == "ok" for a in own) else
                outcome[last["response_id"]] if last else "not_asked")
        assert (r.status, r.responses, r.attempts) == (want, len(own), sum(a["attempts"] for a in own))
    assert isinstance(got[0].run_date, datetime.date)
