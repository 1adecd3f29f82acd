"""Per-search price summaries computed inside each stored search row.

A stored search holds all of its offers, so its sum, count and extremes come from the
deduplicated offer array without exploding or shuffling offers. Aggregations across
searches then move one small row per search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.functions.money import to_cents
from fareflow.operators import offers as O
from fareflow.schemas import MONEY


def _fold_prices(kept) -> F.Column:
    """One pass over the kept offers: struct(sum_cents, offer_count, min, max)."""
    init = F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n"),
                    F.lit(None).cast(MONEY).alias("lo"), F.lit(None).cast(MONEY).alias("hi"))
    return F.aggregate(kept, init, lambda acc, x: F.struct(
        (acc["s"] + to_cents(x["price_usd"])).alias("s"), (acc["n"] + 1).alias("n"),
        F.least(acc["lo"], x["price_usd"]).alias("lo"),
        F.greatest(acc["hi"], x["price_usd"]).alias("hi")))


def search_price_summary(searches: DataFrame, extra_columns=()) -> DataFrame:
    """One row per stored search: sum_cents, offer_count, min_price_usd, max_price_usd of
    its staged offers (offer_count 0 and NULL extremes when it has none).

    Searches without offers are kept; filter them after any aggregation, because a filter
    here would be pushed into the scan and evaluate the offer array twice.
    """
    kept = O.with_kept_offers(O.with_offer_array(searches))
    folded = kept.select(*O.SEARCH_COLUMNS, *extra_columns,
                         F.coalesce(_fold_prices("kept"),
                                    F.struct(F.lit(0).cast("long").alias("s"),
                                             F.lit(0).cast("long").alias("n"),
                                             F.lit(None).cast(MONEY).alias("lo"),
                                             F.lit(None).cast(MONEY).alias("hi"))).alias("f"))
    return folded.select(*O.SEARCH_COLUMNS, *extra_columns,
                         F.col("f.s").alias("sum_cents"), F.col("f.n").alias("offer_count"),
                         F.col("f.lo").alias("min_price_usd"),
                         F.col("f.hi").alias("max_price_usd"))


def lowest_staged_price(payload_text, array_name: str = "best_flights"):
    """Lowest positive offer price of a JSON payload under the staging rules; NULL if none.

    Deduplication never changes a minimum, so only prices are read.
    """
    arr = P.get(P.parse(payload_text), f"$.{array_name}", "array<variant>")
    return F.array_min(F.filter(F.transform(O.priced_offers(arr), lambda x: x["price_usd"]),
                                lambda p: p > 0))
