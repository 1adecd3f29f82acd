"""Fetch searches from the flight-search API on executors.

Pending requests are spread over ``concurrency`` partitions; each partition opens one
transport and sends its requests one after another, so the partition count bounds the
load on the API. A request is retried (up to three attempts, exponential wait clamped to
2..10 seconds) when no response arrives or the API answers 429; any other answer is
final. Each request yields one log row: request key, final status (NULL without a
response), body, attempts, the client error with the API key redacted, and the time the
outcome was logged.

The transport is injected: anything with ``send(request) -> (status, text)`` that raises
``ConnectionError`` or ``TimeoutError`` when no response arrives. Requests cost quota and
Spark reruns tasks on failure, so callers write the log once and read it back.
"""

import datetime
import functools
import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.keys import search_id
from fareflow.session import ship_with_functions

# Fixed request parameters: one-way (type 2) fares in US dollars with English text.
REQUEST_PARAMS = {"engine": "google_flights", "type": "2", "currency": "USD", "hl": "en"}
MAX_ATTEMPTS = 3
WAIT_MIN_S, WAIT_MAX_S = 2.0, 10.0
TIMEOUT_S = 30.0

LOG_SCHEMA = ("origin string, destination string, departure_date date, run_date date, "
              "status int, body string, attempts int, error string, received_at timestamp")


class UrllibTransport:
    """HTTP GET with the standard library. A response cut off midway counts as none."""

    def __init__(self, base_url: str, timeout: float = TIMEOUT_S):
        self.base_url = base_url
        self.timeout = timeout

    def send(self, request: dict):
        url = f"{self.base_url}?{urllib.parse.urlencode(request['params'])}"
        try:
            try:
                answer = urllib.request.urlopen(url, timeout=self.timeout)
            except urllib.error.HTTPError as refused:
                answer = refused
            with answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.URLError as err:
            raise ConnectionError(str(err.reason)) from err
        except http.client.HTTPException as err:
            raise ConnectionError(f"{type(err).__name__}: {err}") from err


def redact(text):
    import re
    return None if text is None else re.sub(r"(api_key=)[^&]*", r"\1***", text)


def request_params(row: dict, api_key: str) -> dict:
    return {**REQUEST_PARAMS, "departure_id": row["origin"], "arrival_id": row["destination"],
            "outbound_date": row["departure_date"].strftime("%Y-%m-%d"), "api_key": api_key}


def call_with_retries(transport, request: dict, sleep=time.sleep):
    """(status, body, attempts, error) of one request after its retries."""
    url = f"{getattr(transport, 'base_url', '')}?{urllib.parse.urlencode(request['params'])}"
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = transport.send(request)
            error = None
            if status == 429:
                error = f"RetryError: 429 Too Many Requests for url: {url}"
            elif status != 200:
                error = f"HTTPError: {status} for url: {url}"
            if status != 429 or attempt == MAX_ATTEMPTS:
                return status, body, attempt, redact(error)
        except (ConnectionError, TimeoutError) as err:
            if attempt == MAX_ATTEMPTS:
                return None, None, attempt, redact(f"{type(err).__name__}: {err} for url: {url}")
        sleep(min(WAIT_MAX_S, max(WAIT_MIN_S, 2.0 ** attempt)))
    raise AssertionError("unreachable")


def _fetch_partitions(transport_factory, api_key, sleep):
    def run(batches):
        transport = transport_factory()
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                request = {**row, "params": request_params(row, api_key)}
                status, body, attempts, error = call_with_retries(transport, request, sleep)
                out.append({"origin": row["origin"], "destination": row["destination"],
                            "departure_date": row["departure_date"], "run_date": row["run_date"],
                            "status": status, "body": body, "attempts": attempts, "error": error,
                            "received_at": datetime.datetime.now(datetime.timezone.utc)
                            .replace(tzinfo=None)})
            yield pd.DataFrame(out, columns=["origin", "destination", "departure_date",
                                             "run_date", "status", "body", "attempts", "error",
                                             "received_at"]).astype({"status": "Int32",
                                                                     "attempts": "int32"})
    return run


def fetch_requests(pending: DataFrame, transport_factory, api_key: str,
                   concurrency: int = 1, sleep=time.sleep) -> DataFrame:
    """The response log of ``pending`` requests (a lazy DataFrame: write it once)."""
    ship_with_functions(sys.modules[__name__])
    spread = pending.repartition(concurrency, "origin", "destination", "departure_date",
                                 "run_date")
    log = spread.mapInPandas(_fetch_partitions(transport_factory, api_key, sleep), LOG_SCHEMA)
    return log.withColumn("response_id", F.xxhash64(search_id(), F.col("received_at"))) \
        .select("response_id", "origin", "destination", "departure_date", "run_date", "status",
                "body", "attempts", "error", "received_at")


def http_fetch(base_url: str, api_key: str, concurrency: int = 1, sleep=time.sleep):
    """A fetch from the API at ``base_url`` for :func:`fareflow.plans.ingest.extract_and_load`.
    Without an address or a key it raises before anything is planned."""
    if not base_url or not api_key:
        raise ValueError("live fetches need the address of the API and a key")
    transport = functools.partial(UrllibTransport, base_url)
    return lambda pending: fetch_requests(pending, transport, api_key, concurrency, sleep)
