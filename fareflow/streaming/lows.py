"""Alert when a route's cheapest fare beats every earlier response for that route.

Responses may arrive in any order. Per route the stream keeps, in checkpointed state, the
responses that alert so far: a response whose minimum is strictly below every response of the
route with an earlier received_at. The lowest fare before any moment is always that of an
alerting response, and a response that does not alert never will, so nothing else is needed to
judge late arrivals and to correct verdicts that they overturn. Corrections are appended as new
verdicts; readers take the newest one of each response.
"""

import sys
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fareflow.functions.keys import valid_route
from fareflow.operators.responses import is_success
from fareflow.operators.summaries import lowest_staged_price
from fareflow.session import ship_with_functions
from fareflow.streaming.source import response_stream, run_available

VERDICTS = ("response_id long, origin string, destination string, micros long, "
            "response_min decimal(18,2), previous_low decimal(18,2), alerts boolean, "
            "revision long")
STATE = "ids array<long>, times array<long>, cents array<long>, revision long"


def alerting(responses) -> dict:
    """{response: lowest cents before it, or None} of the (id, time, cents) that alert."""
    found, low = {}, None
    for _, same_time in groupby(sorted(responses, key=itemgetter(1)), key=itemgetter(1)):
        new = [r for r in same_time if low is None or r[2] < low]
        found |= dict.fromkeys(new, low)
        low = min([r[2] for r in new], default=low)
    return found


def judge_route(key, batches, state):
    """applyInPandasWithState function: new and changed verdicts of one route."""
    ids, times, cents, revision = state.get if state.exists else ([], [], [], 0)
    before = now = alerting(zip(ids, times, cents))
    for batch in batches:
        now = alerting({*now, *zip(batch["response_id"].tolist(), batch["micros"].tolist(),
                                   batch["cents"].tolist())})
    changed = [(r, low, True) for r, low in now.items() if r not in before or before[r] != low]
    changed += [(r, low, False) for r, low in before.items() if r not in now]
    if not changed:
        return
    kept = [list(values) for values in zip(*now)]
    state.update((*kept, revision + 1))

    def money(amount):
        return None if amount is None else Decimal(amount).scaleb(-2)
    yield pd.DataFrame(
        [(r[0], *key, r[1], money(r[2]), money(low), alerts, revision + 1)
         for r, low, alerts in changed],
        columns=["response_id", "origin", "destination", "micros", "response_min",
                 "previous_low", "alerts", "revision"])


def newest_verdicts(verdicts: DataFrame) -> DataFrame:
    """The responses that alert by their newest verdict."""
    newest = F.max_by(F.struct(*verdicts.columns), "revision").alias("v")
    return (verdicts.groupBy("response_id").agg(newest).where("v.alerts")
            .select("response_id", "v.origin", "v.destination",
                    F.timestamp_micros("v.micros").alias("received_at"),
                    "v.response_min", "v.previous_low"))


def route_lows_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = None) -> DataFrame:
    stream = response_stream(spark, source_dir, max_files_per_trigger)
    priced = (stream.where(is_success() & F.coalesce(valid_route(), F.lit(False)))
              .select("response_id", "origin", "destination",
                      F.unix_micros("received_at").alias("micros"),
                      (lowest_staged_price("body") * 100).cast("long").alias("cents"))
              .where("micros IS NOT NULL AND cents IS NOT NULL"))
    ship_with_functions(sys.modules[__name__])
    verdicts = priced.groupBy("origin", "destination").applyInPandasWithState(
        judge_route, VERDICTS, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (verdicts.writeStream.outputMode("append").format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_available(query)
    return newest_verdicts(spark.read.schema(VERDICTS).parquet(out_dir))
