"""Flatten search payloads into offers.

An offer is an element of the payload's ``best_flights`` array; other arrays are ignored.
Deduplication groups (search, airline, price) never cross a stored search, and a stored
search is one row, so the whole staging step runs inside each row: parse, type, filter,
dedupe and explode happen in one map-side stage with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions import payload as P

SEARCH_COLUMNS = ["search_id", "origin", "destination", "departure_date", "run_date"]
FIRST_LEG = "$.flights[0]"


def with_offer_array(searches: DataFrame, payload_col: str = "raw_payload",
                     array_name: str = "best_flights", parts: int = None) -> DataFrame:
    """Add ``payload`` (VARIANT) and ``offer_array`` (array<variant>, NULL unless an array).

    ``parts`` deals the searches out to that many partitions before parsing. It shuffles whole
    payloads, so it only pays for a table stored as a few big row groups.
    """
    return ((searches.repartition(parts) if parts else searches)
            .withColumn("payload", P.parse(payload_col))
            .withColumn("offer_array", P.get("payload", f"$.{array_name}", "array<variant>")))


def _dedupe_order(left: Column, right: Column) -> Column:
    """Order offers by airline (NULL first), price, then array position."""
    return (F.when(left["airline"].isNull() & right["airline"].isNotNull(), F.lit(-1))
            .when(left["airline"].isNotNull() & right["airline"].isNull(), F.lit(1))
            .when(left["airline"] < right["airline"], F.lit(-1))
            .when(left["airline"] > right["airline"], F.lit(1))
            .when(left["price_usd"] < right["price_usd"], F.lit(-1))
            .when(left["price_usd"] > right["price_usd"], F.lit(1))
            .otherwise(left["pos"] - right["pos"]))


def priced_offers(offer_array) -> Column:
    """Elements as struct(pos, price_usd, airline, offer), typed in stages so that each
    variant lookup runs once per element."""
    located = F.transform(offer_array, lambda o, i: F.struct(
        i.alias("pos"), o.alias("offer"),
        P.get(o, "$.price").alias("p"),
        P.text(o, f"{FIRST_LEG}.airline").alias("airline")))
    parts = F.transform(located, lambda x: F.struct(
        x["pos"].alias("pos"), x["offer"].alias("offer"), x["airline"].alias("airline"),
        F.schema_of_variant(x["p"]).alias("kind"),
        P.get(x["p"], "$", P.WIDE_DECIMAL).alias("dec"),
        P.get(x["p"], "$", "string").alias("txt")))
    return F.transform(parts, lambda x: F.struct(
        x["pos"].alias("pos"),
        P.to_cents_decimal(P.numeric_from_parts(x["kind"], x["dec"], x["txt"])).alias("price_usd"),
        x["airline"].alias("airline"), x["offer"].alias("offer")))


def with_kept_offers(searches: DataFrame) -> DataFrame:
    """Add ``priced`` and ``kept``: the positively priced offers and their deduplicated set.

    Each element is struct(pos, price_usd, airline, offer). Sorting by (airline, price,
    pos) puts every duplicate group together with its lowest position first, so keeping
    the first element of each run keeps the offer the staging rules keep.
    """
    priced = F.filter(priced_offers("offer_array"), lambda x: x["price_usd"] > 0)
    ordered = F.array_sort(priced, _dedupe_order)
    same_group = lambda prev, x: prev["airline"].eqNullSafe(x["airline"]) & \
        (prev["price_usd"] == x["price_usd"])
    return (searches
            .withColumn("priced", ordered)
            .withColumn("kept", F.filter("priced", lambda x, j: (j == 0) | ~same_group(
                F.element_at(F.col("priced"), j), x))))


def first_leg_columns(offer: Column) -> list:
    """The offer's first-leg fields and stop count, as staged."""
    legs = P.get(offer, "$.flights", "array<struct<>>")
    return [
        P.text(offer, f"{FIRST_LEG}.flight_number").alias("flight_number"),
        P.text(offer, f"{FIRST_LEG}.departure_airport.time").alias("departure_time"),
        P.text(offer, f"{FIRST_LEG}.arrival_airport.time").alias("arrival_time"),
        P.integral_int(P.get(offer, f"{FIRST_LEG}.duration")).alias("duration_minutes"),
        P.text(offer, f"{FIRST_LEG}.travel_class").alias("travel_class"),
        F.coalesce(F.array_size(legs) - 1, F.lit(0)).alias("stops"),
    ]


def stage(searches: DataFrame, loaded_at: Column = None, extra_columns=()) -> DataFrame:
    """Typed, positively priced, deduplicated offers: one row per staged offer."""
    kept = with_kept_offers(with_offer_array(searches))
    leg = first_leg_columns(F.col("k.offer"))
    # explode_outer plus a null filter: a plain explode makes the optimizer add a
    # size(kept) > 0 filter that would compute the whole offer array a second time.
    out = (kept
           .select(*SEARCH_COLUMNS, *extra_columns, F.explode_outer("kept").alias("k"))
           .where(F.col("k").isNotNull())
           .select(*SEARCH_COLUMNS, *extra_columns,
                   F.col("k.airline").alias("airline"),
                   *leg,
                   F.col("k.price_usd").alias("price_usd"),
                   P.text("k.offer", "$.type").alias("flight_type"),
                   P.text("k.offer", "$.booking_token").alias("booking_token")))
    if loaded_at is not None:
        out = out.withColumn("_loaded_at", loaded_at)
    return out


def explode_computed(df: DataFrame, keep, array_col, names, with_pos: bool = False):
    """Explode an array that is computed from a payload, skipping NULL and empty arrays.

    The outer form with a null filter keeps the optimizer from adding a size(array) > 0
    filter, which would evaluate the (expensive) array expression twice.
    """
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    gen = F.posexplode_outer(c) if with_pos else F.explode_outer(c)
    out = df.select(*keep, gen.alias(*names))
    return out.where(F.col(names[-1]).isNotNull() if not with_pos else F.col(names[0]).isNotNull())


def offer_elements(searches: DataFrame, array_name: str = "best_flights",
                   extra_columns=()) -> DataFrame:
    """Every element of the offer array with its 0-based ``pos`` and VARIANT ``offer``."""
    return (with_offer_array(searches, array_name=array_name)
            .select(*SEARCH_COLUMNS, *extra_columns,
                    F.posexplode_outer("offer_array").alias("pos", "offer"))
            .where(F.col("pos").isNotNull()))


def offer_array_state(searches: DataFrame) -> Column:
    """'missing', 'null', 'not_array', 'empty' or 'array' for ``best_flights``.

    Expects the columns added by :func:`with_offer_array`.
    """
    raw = P.get("payload", "$.best_flights")
    return (F.when(raw.isNull(), F.lit("missing"))
            .when(F.is_variant_null(raw), F.lit("null"))
            .when(F.col("offer_array").isNull(), F.lit("not_array"))
            .when(F.array_size("offer_array") == 0, F.lit("empty"))
            .otherwise(F.lit("array")))
