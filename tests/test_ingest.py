"""Loading searches: planning, insert-if-absent, reruns, response classification."""

import datetime
import json

from fareflow import schemas
from fareflow.operators.responses import classify_responses
from fareflow.session import new_work_dir
from fareflow.sources.warehouse import SearchStore, constraint_violations

RUN = datetime.date(2026, 1, 1)
PAYLOAD = json.dumps({"best_flights": [{"price": 100, "flights": [{"airline": "A"}]}]})
T0 = datetime.datetime(2026, 1, 1, 8, 0)


def log_row(i, origin, destination, days, status=200, body=PAYLOAD, attempts=1, error=None,
            minutes=0):
    return (i, origin, destination, RUN + datetime.timedelta(days=days), RUN, status, body,
            attempts, error, T0 + datetime.timedelta(minutes=minutes))


def test_constraint_check_finds_null_keys_and_long_codes(spark):
    rows = spark.createDataFrame([
        ("a" * 32, "SGN", "HAN", RUN, RUN, PAYLOAD),
        ("b" * 32, None, "HAN", RUN, RUN, PAYLOAD),
        ("c" * 32, "SGN", "X" * 11, RUN, RUN, PAYLOAD),
        ("d" * 33, "SGN", "HAN", RUN, RUN, PAYLOAD),
        ("e" * 32, "SGN", "HAN", RUN, RUN, None)],
        "search_id string, origin string, destination string, departure_date date, "
        "run_date date, raw_payload string")
    bad = sorted(r.search_id[0] for r in constraint_violations(rows).collect())
    assert bad == ["b", "c", "d", "e"]


def test_classification_rules(spark):
    # Made-up log rows, including a made-up API key in the error text.
    rows = [
        log_row(1, "SGN", "HAN", 1),
        log_row(2, "SGN", "HAN", 1, status=None, body=None,
                error="ReadTimeout: timed out for url: https://api.test/s?a=1&api_key=SECRET1&b=2"),
        log_row(3, "SGN", "HAN", 1, status=429, body='{"error": "slow down"}', attempts=3),
        log_row(4, "SGN", "HAN", 1, status=400, body='{"error": "bad date"}'),
        log_row(5, "SGN", "HAN", 1, status=400, body="plain text"),
        log_row(6, "SGN", "HAN", 1, status=503, body="oops"),
        log_row(7, "SGN", "HAN", 1, status=200, body="<html>"),
        log_row(8, "SGN", "HAN", 1, status=200, body='{"error": "quota"}'),
        log_row(9, "SGN", "HAN", 1, status=200, body='{"error": null, "best_flights": []}'),
        log_row(10, None, "HAN", 1, error="x api_key=SECRET2"),
        log_row(10, None, "HAN", 1, error="x api_key=SECRET2"),
    ]
    got = {r.response_id: r for r in
           classify_responses(spark.createDataFrame(rows, schemas.API_RESPONSES)).collect()}
    assert len(got) == 10
    assert [(got[i].outcome, got[i].detail) for i in range(1, 10)] == [
        ("ok", None), ("transient", None), ("transient", None), ("permanent", "bad date"),
        ("permanent", "plain text"), ("permanent", "HTTP 503"), ("permanent", "invalid JSON"),
        ("permanent", "quota"), ("permanent", None)]
    assert got[2].error_redacted == "ReadTimeout: timed out for url: https://api.test/s?a=1&api_key=***&b=2"
    assert got[10].error_redacted == "x api_key=***" and got[10].valid_codes is False


def test_single_key_probe(spark, data_root):
    import os
    from fareflow.operators.planning import is_loaded
    from fareflow.sources import tables
    stored = tables.flight_searches(spark, os.path.join(data_root, "sf0.001"))
    row = stored.select("origin", "destination", "departure_date", "run_date").first()
    assert is_loaded(stored, row.origin, row.destination, row.departure_date, row.run_date)
    assert not is_loaded(stored, row.origin.lower() + "x", row.destination,
                         row.departure_date, row.run_date)


def test_missing_seed_raises(spark):
    import pytest
    from pyspark.errors import AnalysisException
    work = new_work_dir(spark, "missing-seed")
    assert SearchStore(spark, f"{work}/raw").read().count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        SearchStore(spark, f"{work}/raw", [f"{work}/misspelt"]).read()
