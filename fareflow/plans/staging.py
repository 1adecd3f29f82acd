"""Staging: stored search payloads to typed offers, plus the audits of that step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.operators import offers as O
from fareflow.schemas import STG_FLIGHTS_COLUMNS
from fareflow.sources import tables


class UntypedOffers(ValueError):
    """Raised in strict mode when some offer's price or duration cannot be typed."""


def stg_flights(searches: DataFrame, loaded_at=None, strict: bool = False) -> DataFrame:
    """Typed, deduplicated, positively priced offers; one row per offer.

    Offers whose price or duration cannot be typed are staged without them (see
    :func:`offer_rejects` for the quarantine list); with ``strict`` the build fails
    instead when there is any. ``loaded_at`` defaults to the build time.
    """
    if strict and not offer_rejects(searches).isEmpty():
        raise UntypedOffers("some offers have a non-numeric price or a non-integral "
                            "duration; see offer_rejects")
    loaded = F.current_timestamp() if loaded_at is None else loaded_at
    return O.stage(searches, loaded_at=loaded).select(*STG_FLIGHTS_COLUMNS)


def stg_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_flights(tables.flight_searches(spark, data_dir))


def offer_rejects(searches: DataFrame) -> DataFrame:
    """Quarantine: offers and payloads staging cannot type, with the reason.

    'not_array' (pos NULL) for a present, non-null, non-array ``best_flights``; for array
    elements 'not_object', 'bad_price' and 'bad_duration'. An offer may have two rows.
    Each search builds its own list of rejects, so payloads are parsed once.
    """
    parsed = O.with_offer_array(searches)
    raw = P.get("payload", "$.best_flights")
    entry = lambda pos, reason: F.struct(pos.cast("int").alias("pos"), reason.alias("reason"))
    whole = F.when(raw.isNotNull() & ~F.is_variant_null(raw) & F.col("offer_array").isNull(),
                   F.array(entry(F.lit(None), F.lit("not_array"))))
    per_offer = F.flatten(F.transform("offer_array", lambda o, i: F.array(
        F.when(~P.is_object(o), entry(i, F.lit("not_object"))),
        F.when(P.is_object(o) & P.bad_price(o), entry(i, F.lit("bad_price"))),
        F.when(P.is_object(o) & P.bad_integral(P.get(o, f"{O.FIRST_LEG}.duration")),
               entry(i, F.lit("bad_duration"))))))
    reasons = F.filter(F.concat(F.coalesce(whole, F.array().cast("array<struct<pos:int,reason:string>>")),
                                F.coalesce(per_offer,
                                           F.array().cast("array<struct<pos:int,reason:string>>"))),
                       lambda r: r.isNotNull())
    return O.explode_computed(parsed, ["search_id"], reasons, ["r"]).select(
        "search_id", "r.pos", "r.reason")


def offer_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offer_rejects(tables.flight_searches(spark, data_dir))


def _count_where(array_col, predicate) -> F.Column:
    return F.coalesce(F.size(F.filter(array_col, predicate)), F.lit(0)).cast("int")


def payload_anomalies(searches: DataFrame) -> DataFrame:
    """Per stored search: the shape of ``best_flights`` and counts of each kind of bad offer."""
    parsed = O.with_offer_array(searches)
    arr = F.col("offer_array")
    dur = lambda o: P.get(o, f"{O.FIRST_LEG}.duration")
    legs_raw = lambda o: P.get(o, "$.flights")
    no_legs = lambda o: legs_raw(o).isNull() | F.is_variant_null(legs_raw(o)) | \
        (F.array_size(P.get(o, "$.flights", "array<struct<>>")) == 0)
    return parsed.select(
        "search_id",
        O.offer_array_state(parsed).alias("best_flights_state"),
        F.coalesce(F.array_size(arr), F.lit(0)).cast("int").alias("offers"),
        _count_where(arr, lambda o: ~P.is_object(o)).alias("non_object"),
        _count_where(arr, lambda o: P.is_object(o) & (P.get(o, "$.price").isNull()
                                                      | F.is_variant_null(P.get(o, "$.price"))))
        .alias("unpriced"),
        _count_where(arr, lambda o: P.is_object(o) & P.bad_price(o)).alias("bad_price"),
        _count_where(arr, lambda o: P.price_usd(o) <= 0).alias("non_positive"),
        _count_where(arr, lambda o: P.is_object(o) & no_legs(o)).alias("no_legs"),
        _count_where(arr, lambda o: P.is_object(o) & ~no_legs(o)
                     & P.text(o, f"{O.FIRST_LEG}.airline").isNull()).alias("no_airline"),
        _count_where(arr, lambda o: P.is_object(o) & dur(o).isNotNull()
                     & P.integral_int(dur(o)).isNull()).alias("bad_duration"),
    )


def payload_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_anomalies(tables.flight_searches(spark, data_dir))


def staging_funnel(searches: DataFrame) -> DataFrame:
    """Per run date: offers entering staging and where they drop out.

    Counted inside each search row from the same arrays staging builds, then summed by
    run date (a partial aggregation, so only one row per run date and task is shuffled).
    """
    per_search = (O.with_kept_offers(O.with_offer_array(searches))
                  .select("run_date",
                          F.coalesce(F.array_size("offer_array"), F.lit(0)).alias("offers"),
                          _count_where("offer_array", lambda o: P.price_usd(o).isNull())
                          .alias("unpriced"),
                          _count_where("offer_array", lambda o: P.price_usd(o) <= 0)
                          .alias("non_positive"),
                          F.coalesce(F.array_size("priced") - F.array_size("kept"), F.lit(0))
                          .alias("duplicates"),
                          F.coalesce(F.array_size("kept"), F.lit(0)).alias("staged")))
    return per_search.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("searches"),
        *[F.sum(c).cast("long").alias(c) for c in
          ("offers", "unpriced", "non_positive", "duplicates", "staged")])


def staging_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_funnel(tables.flight_searches(spark, data_dir))


def collapsed_duplicate_offers(searches: DataFrame) -> DataFrame:
    """Staged offers that absorbed others of the same airline and price.

    A group lives inside one search row, so it is counted there and nothing is shuffled.
    """
    number = lambda x: P.text(x["offer"], f"{O.FIRST_LEG}.flight_number")
    same_group = lambda k, x: (x["airline"].eqNullSafe(k["airline"])
                               & (x["price_usd"] == k["price_usd"]))
    groups = F.transform("kept", lambda k: F.struct(
        k["airline"].alias("airline"), k["price_usd"].alias("price_usd"),
        F.transform(F.filter("priced", lambda x: same_group(k, x)), number).alias("numbers")))
    found = O.explode_computed(O.with_kept_offers(O.with_offer_array(searches)), ["search_id"],
                               F.filter(groups, lambda g: F.size(g["numbers"]) > 1), ["g"])
    return found.select(
        "search_id", "g.airline", "g.price_usd",
        F.col("g.numbers")[0].alias("kept_flight_number"),
        (F.size("g.numbers") - 1).cast("long").alias("collapsed"),
        F.size(F.array_distinct(F.array_compact("g.numbers"))).cast("long")
        .alias("distinct_flight_numbers"))


def collapsed_duplicate_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapsed_duplicate_offers(tables.flight_searches(spark, data_dir))


def payload_key_profile(searches: DataFrame) -> DataFrame:
    """Which keys appear at the payload top level and in offers, with which JSON types."""
    parsed = O.with_offer_array(searches)
    top = (O.explode_computed(parsed, [], P.get("payload", "$", "map<string,variant>"),
                              ["key", "v"])
           .select(F.concat(F.lit("$."), "key").alias("path"), P.json_type("v").alias("json_type")))
    offers = O.explode_computed(parsed, [], "offer_array", ["o"])
    offer_keys = (O.explode_computed(offers, [], P.get("o", "$", "map<string,variant>"),
                                     ["key", "v"])
                  .select(F.concat(F.lit("$.best_flights[*]."), "key").alias("path"),
                          P.json_type("v").alias("json_type")))
    return (top.unionByName(offer_keys)
            .groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("occurrences")))


def payload_key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_key_profile(tables.flight_searches(spark, data_dir))
