"""Fetching with retries against scripted transports (no network)."""

import datetime
import http.client
import io
import sys
import urllib.error

import pytest

from fareflow import schemas
from fareflow.operators.responses import classify_responses
from fareflow.session import ship_with_functions
from fareflow.plans import daily
from fareflow.sources import http as api

RUN = datetime.date(2026, 1, 1)

# Scripted outcomes per destination code; made up for the test.
SCRIPTS = {
    "OK1": [(200, '{"best_flights": []}')],
    "TMO": ["timeout", (200, '{"best_flights": []}')],
    "R2X": [(429, "{}"), (429, "{}"), (200, '{"best_flights": []}')],
    "R3X": [(429, "{}"), (429, "{}"), (429, "{}")],
    "BAD": [(400, '{"error": "bad date"}')],
    "ERR": [(500, "oops")],
    "HTM": [(200, "<html>")],
    "NET": ["reset", "reset", "reset"],
}


class ScriptedTransport:
    """Answers each request from SCRIPTS, one entry per attempt."""

    def __init__(self):
        self.calls = {}

    def send(self, request):
        code = request["destination"]
        n = self.calls.get(code, 0)
        self.calls[code] = n + 1
        step = SCRIPTS[code][n]
        if step == "timeout":
            raise TimeoutError("read timed out")
        if step == "reset":
            raise ConnectionError("connection reset by peer")
        return step


def test_retry_rules_and_waits():
    transport, waits = ScriptedTransport(), []
    got = {}
    for code in SCRIPTS:
        request = {"destination": code, "params": {"api_key": "made-up-key", "arrival_id": code}}
        got[code] = api.call_with_retries(transport, request, sleep=waits.append)
    assert {k: (v[0], v[2]) for k, v in got.items()} == {
        "OK1": (200, 1), "TMO": (200, 2), "R2X": (200, 3), "R3X": (429, 3), "BAD": (400, 1),
        "ERR": (500, 1), "HTM": (200, 1), "NET": (None, 3)}
    assert all(2.0 <= w <= 10.0 for w in waits)
    assert "made-up-key" not in " ".join(v[3] or "" for v in got.values())
    assert "api_key=***" in got["NET"][3]


def test_fetch_on_executors_logs_one_row_per_request(spark):
    ship_with_functions(sys.modules[__name__])
    pending = spark.createDataFrame(
        [("SGN", code, RUN + datetime.timedelta(days=1), RUN) for code in SCRIPTS],
        schemas.REQUESTS)
    log = api.fetch_requests(pending, ScriptedTransport, api_key="made-up-key", concurrency=1,
                              sleep=lambda s: None)
    rows = {r.destination: r for r in log.collect()}
    assert len(rows) == len(SCRIPTS)
    assert rows["R2X"].attempts == 3 and rows["R2X"].status == 200
    classified = {r.destination: r.outcome for r in classify_responses(log).collect()}
    assert classified == {"OK1": "ok", "TMO": "ok", "R2X": "ok", "R3X": "transient",
                          "BAD": "permanent", "ERR": "permanent", "HTM": "permanent",
                          "NET": "transient"}


def test_cut_off_response_is_retried(monkeypatch):
    class Answer(io.BytesIO):
        status = 200

    class CutOff(Answer):
        def read(self, *_):
            raise http.client.IncompleteRead(b"{", 10)

    # Made-up answers: two break off, one of them an error page; the third is whole.
    answers = [CutOff(), urllib.error.HTTPError("u", 500, "oops", {}, CutOff()), Answer(b"{}")]

    def urlopen(url, timeout):
        answer = answers.pop(0)
        if isinstance(answer, urllib.error.HTTPError):
            raise answer
        return answer
    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    transport = api.UrllibTransport("https://api.example/search")
    assert api.call_with_retries(transport, {"params": {}}, sleep=lambda s: None) == (
        200, "{}", 3, None)


def test_live_fetch_needs_address_and_key(monkeypatch):
    monkeypatch.delenv(daily.API_KEY_VARIABLE, raising=False)
    for url, key in (("", "made-up-key"), ("https://api.example/search", "")):
        with pytest.raises(ValueError):
            api.http_fetch(url, key)
    with pytest.raises(SystemExit):
        daily.main(["--data", "d", "--warehouse", "w", "--run-date", "2026-01-01", "2026-01-02",
                    "--api-url", "https://api.example/search"])
