"""Fare analytics: when to book, which date, weekday or hour is cheapest, and how
airlines compete on each route.

Search-level questions start from :func:`per_search_key`, which reduces every stored
search inside its row before any shuffle; offer-level questions start from staged offers.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.money import from_cents, mean_money, pct_of, round_div, to_cents
from fareflow.operators import offers as O
from fareflow.operators.aggregates import per_search_key
from fareflow.operators.summaries import search_price_summary
from fareflow.plans.marts import cheapest_routes
from fareflow.plans.staging import stg_flights
from fareflow.schemas import MONEY, ROUTE_KEY, SEARCH_KEY
from fareflow.sources import tables


def _searches(spark, data_dir):
    return tables.flight_searches(spark, data_dir)


def _staged(spark, data_dir):
    return stg_flights(_searches(spark, data_dir))


def booking_curve(searches: DataFrame) -> DataFrame:
    """Staged fares per route by days between run date and departure."""
    return (per_search_key(searches)
            .groupBy(*ROUTE_KEY, "days_ahead")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.sum("offer_count").cast("long").alias("offers"),
                 F.sum("sum_cents").alias("_s"),
                 F.min("min_price_usd").alias("min_price_usd"),
                 F.max("max_price_usd").alias("max_price_usd"))
            .withColumn("avg_price_usd", mean_money("_s", "offers"))
            .select(*ROUTE_KEY, "days_ahead", "searches", "offers", "avg_price_usd",
                    "min_price_usd", "max_price_usd"))


def booking_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_curve(_searches(spark, data_dir))


def _mean_of_minimums(keyed: DataFrame, *group) -> DataFrame:
    return (keyed.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.sum(to_cents("min_price_usd")).alias("min_sum_cents"),
                 F.min("min_price_usd").alias("low_usd")))


def best_lookahead_per_route(searches: DataFrame) -> DataFrame:
    """For each route, the lead time whose searches have the lowest mean search minimum
    (ties to the smallest lead time)."""
    per_lead = _mean_of_minimums(per_search_key(searches), *ROUTE_KEY, "days_ahead")
    exact_mean = F.col("min_sum_cents").cast("double") / F.col("searches")
    best = (per_lead.groupBy(*ROUTE_KEY)
            .agg(F.min_by(F.struct("days_ahead", "min_sum_cents", "searches"),
                          F.struct(exact_mean, F.col("days_ahead"))).alias("b")))
    return best.select(*ROUTE_KEY, F.col("b.days_ahead").alias("best_days_ahead"),
                       mean_money("b.min_sum_cents", "b.searches").alias("best_mean_min_usd"),
                       F.col("b.searches").alias("searches"))


def best_lookahead_per_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_lookahead_per_route(_searches(spark, data_dir))


def last_minute_premium(searches: DataFrame, near: int = 1, far: int = 30) -> DataFrame:
    """Per route, how much more the mean search minimum costs ``near`` days ahead than
    ``far`` days ahead, in percent of the far mean (from unrounded means)."""
    keyed = per_search_key(searches).where(F.col("days_ahead").isin(near, far))
    cents = to_cents("min_price_usd")
    agg = (keyed.groupBy(*ROUTE_KEY)
           .agg(F.sum(F.when(F.col("days_ahead") == near, cents)).alias("s1"),
                F.count_if(F.col("days_ahead") == near).alias("n1"),
                F.sum(F.when(F.col("days_ahead") == far, cents)).alias("s30"),
                F.count_if(F.col("days_ahead") == far).alias("n30"))
           .where((F.col("n1") > 0) & (F.col("n30") > 0)))
    d = lambda c: F.col(c).cast("decimal(38,0)")
    return agg.select(
        *ROUTE_KEY,
        mean_money("s1", "n1").alias("avg_min_1"),
        mean_money("s30", "n30").alias("avg_min_30"),
        pct_of(d("s1") * d("n30") - d("s30") * d("n1"), d("s30") * d("n1")).alias("premium_pct"))


def last_minute_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_minute_premium(_searches(spark, data_dir))


def cheapest_departure_date(searches: DataFrame) -> DataFrame:
    """Per route and run date: the searched departure date with the lowest fare (ties to
    the earliest date) and how many departure dates had fares."""
    return (per_search_key(searches)
            .groupBy(*ROUTE_KEY, "run_date")
            .agg(F.min_by(F.struct("departure_date", "min_price_usd"),
                          F.struct("min_price_usd", "departure_date")).alias("b"),
                 F.count(F.lit(1)).alias("departures"))
            .select(*ROUTE_KEY, "run_date", F.col("b.departure_date").alias("departure_date"),
                    F.col("b.min_price_usd").alias("min_price_usd"), "departures"))


def cheapest_departure_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cheapest_departure_date(_searches(spark, data_dir))


def departure_weekday_prices(searches: DataFrame) -> DataFrame:
    """Mean and lowest search minimum by ISO weekday of departure (1 Monday .. 7 Sunday)."""
    keyed = per_search_key(searches).withColumn("weekday", F.weekday("departure_date") + 1)
    return (_mean_of_minimums(keyed, *ROUTE_KEY, "weekday")
            .select(*ROUTE_KEY, "weekday", "searches",
                    mean_money("min_sum_cents", "searches").alias("avg_min_usd"), "low_usd"))


def departure_weekday_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_weekday_prices(_searches(spark, data_dir))


HOUR_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}$"


def departure_hour_profile(offers: DataFrame) -> DataFrame:
    """Fares by hour of day the first leg departs, per route."""
    hour = F.when(F.col("departure_time").rlike(HOUR_TEXT),
                  F.substring("departure_time", 12, 2).cast("int"))
    return (offers.withColumn("hour", hour).where(F.col("hour").isNotNull())
            .groupBy(*ROUTE_KEY, "hour")
            .agg(F.count(F.lit(1)).alias("offers"), F.sum(to_cents("price_usd")).alias("_s"),
                 F.min("price_usd").alias("min_price_usd"))
            .select(*ROUTE_KEY, "hour", "offers", mean_money("_s", "offers").alias("avg_price_usd"),
                    "min_price_usd"))


def departure_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_hour_profile(_staged(spark, data_dir))


def nonstop_premium(offers: DataFrame) -> DataFrame:
    """Per search: cheapest nonstop minus cheapest connecting fare (searches with both)."""
    return (offers.groupBy(*SEARCH_KEY)
            .agg(F.min(F.when(F.col("stops") == 0, F.col("price_usd"))).alias("nonstop_min"),
                 F.min(F.when(F.col("stops") >= 1, F.col("price_usd"))).alias("connecting_min"))
            .where(F.col("nonstop_min").isNotNull() & F.col("connecting_min").isNotNull())
            .withColumn("premium_usd",
                        (F.col("nonstop_min") - F.col("connecting_min")).cast(MONEY)))


def nonstop_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonstop_premium(_staged(spark, data_dir))


def travel_class_gap(offers: DataFrame) -> DataFrame:
    """Per search: cheapest Business minus cheapest Economy first-leg fare and their ratio."""
    agg = (offers.groupBy(*SEARCH_KEY)
           .agg(F.min(F.when(F.col("travel_class") == "Economy", F.col("price_usd")))
                .alias("economy_min"),
                F.min(F.when(F.col("travel_class") == "Business", F.col("price_usd")))
                .alias("business_min"))
           .where(F.col("economy_min").isNotNull() & F.col("business_min").isNotNull()))
    return agg.select(
        *SEARCH_KEY, "economy_min", "business_min",
        (F.col("business_min") - F.col("economy_min")).cast(MONEY).alias("gap_usd"),
        from_cents(round_div(to_cents("business_min") * 100, to_cents("economy_min")))
        .alias("ratio"))


def travel_class_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_class_gap(_staged(spark, data_dir))


def route_daily_summary(searches: DataFrame) -> DataFrame:
    """Per route and run date: stored searches, searches with fares, offers, fare range."""
    rows = search_price_summary(searches)
    priced = F.col("offer_count") > 0
    return (rows.groupBy(*ROUTE_KEY, "run_date")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count_distinct(F.when(priced, F.col("departure_date"))).alias("priced_searches"),
                 F.sum("offer_count").cast("long").alias("offers"),
                 F.sum("sum_cents").alias("_s"),
                 F.min("min_price_usd").alias("min_price_usd"),
                 F.max("max_price_usd").alias("max_price_usd"))
            .select(*ROUTE_KEY, "run_date", "searches", "priced_searches", "offers",
                    "min_price_usd", "max_price_usd",
                    F.when(F.col("offers") > 0, mean_money("_s", "offers")).alias("avg_price_usd")))


def route_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_daily_summary(_searches(spark, data_dir))


def airline_route_share(offers: DataFrame) -> DataFrame:
    """Each airline's share of the staged offers on each route."""
    counts = offers.groupBy(*ROUTE_KEY, "airline").agg(F.count(F.lit(1)).alias("offers"))
    total = F.sum("offers").over(Window.partitionBy(*ROUTE_KEY))
    return counts.withColumn("share", F.col("offers") / total)


def airline_route_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_route_share(_staged(spark, data_dir))


def airline_win_rate(ranked: DataFrame) -> DataFrame:
    """How often each airline has the cheapest fare of a search on each route."""
    per_search = (ranked.groupBy(*SEARCH_KEY, "airline")
                  .agg(F.max((F.col("price_rank") == 1).cast("int")).alias("won")))
    return (per_search.groupBy(*ROUTE_KEY, "airline")
            .agg(F.count(F.lit(1)).alias("searches"), F.sum("won").cast("long").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("searches")))


def airline_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_win_rate(cheapest_routes(_staged(spark, data_dir)))


def airline_price_position(ranked: DataFrame) -> DataFrame:
    """Whether an airline prices above or below the search average across its offers."""
    return (ranked.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.avg(F.col("pct_diff_from_avg").cast("double")).alias("avg_pct_diff"),
                 (F.count_if(F.col("diff_from_avg") < 0) / F.count(F.lit(1)))
                 .alias("below_avg_share")))


def airline_price_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_price_position(cheapest_routes(_staged(spark, data_dir)))


def route_competition(offers: DataFrame) -> DataFrame:
    """Distinct airlines with staged fares per route and run date."""
    return (offers.groupBy(*ROUTE_KEY, "run_date")
            .agg(F.count_distinct("airline").alias("airlines"),
                 F.count(F.lit(1)).alias("offers")))


def route_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_competition(_staged(spark, data_dir))


def airline_route_history(offers: DataFrame) -> DataFrame:
    """First and last run date each airline offered a staged fare on each route."""
    return (offers.where(F.col("airline").isNotNull())
            .groupBy(*ROUTE_KEY, "airline")
            .agg(F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
                 F.count_distinct("run_date").alias("days_seen"),
                 F.count(F.lit(1)).alias("offers")))


def airline_route_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_route_history(_staged(spark, data_dir))


def schedule_changes(offers: DataFrame) -> DataFrame:
    """Flights whose first-leg departure time changed across observations of one date."""
    return (offers.where(F.col("flight_number").isNotNull() & F.col("departure_time").isNotNull())
            .groupBy("origin", "destination", "departure_date", "flight_number")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.sort_array(F.collect_set("departure_time")).alias("times"),
                 F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"))
            .where(F.size("times") > 1))


def schedule_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_changes(_staged(spark, data_dir))


def top_cheapest_offers(offers: DataFrame, k: int = 5) -> DataFrame:
    """The k cheapest staged offers per route, every tie at the cut included.

    The rank filter lets Spark cut each partition to its own top k before the shuffle,
    so a route holding a large share of offers still moves only k rows per task.
    """
    w = Window.partitionBy(*ROUTE_KEY).orderBy("price_usd")
    return (offers.select(*SEARCH_KEY, "airline", "price_usd")
            .withColumn("rank", F.rank().over(w).cast("long"))
            .where(F.col("rank") <= k))


def top_cheapest_offers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cheapest_offers(_staged(spark, data_dir))


def price_histogram(offers: DataFrame, width: int = 25) -> DataFrame:
    """Staged fares per route in fixed-width dollar buckets; empty buckets are absent."""
    bucket = (F.floor(F.col("price_usd") / width) * width).cast(MONEY)
    return (offers.groupBy(*ROUTE_KEY, bucket.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("offers")))


def price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_histogram(_staged(spark, data_dir))


def route_daily_minimum(searches: DataFrame) -> DataFrame:
    """Lowest staged fare per route and run date (run dates with fares only)."""
    return (per_search_key(searches).groupBy(*ROUTE_KEY, "run_date")
            .agg(F.min("min_price_usd").alias("daily_min")))


def route_rolling_min(searches: DataFrame, days: int = 7) -> DataFrame:
    """Daily cheapest fare and the cheapest over the trailing ``days`` calendar days."""
    daily = route_daily_minimum(searches).withColumn("_day", F.unix_date("run_date"))
    w = Window.partitionBy(*ROUTE_KEY).orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(*ROUTE_KEY, "run_date", "daily_min",
                        F.min("daily_min").over(w).alias("rolling_7d_min"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def route_rolling_min_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_rolling_min(_searches(spark, data_dir))


def route_price_streaks(searches: DataFrame) -> DataFrame:
    """Per route, the longest run of consecutive daily-minimum declines and where it ends.

    One window pass numbers each decline within its run of declines; the route's longest
    run is the largest number and its end the earliest day carrying it.
    """
    daily = route_daily_minimum(searches)
    w = Window.partitionBy(*ROUTE_KEY).orderBy("run_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (daily.withColumn("decline", F.coalesce(
        F.col("daily_min") < F.lag("daily_min").over(w), F.lit(False)))
        .withColumn("island", F.sum((~F.col("decline")).cast("int")).over(upto)))
    numbered = marked.withColumn("step", F.when(
        F.col("decline"), F.row_number().over(
            Window.partitionBy(*ROUTE_KEY, "island").orderBy("run_date")) - 1))
    return (numbered.groupBy(*ROUTE_KEY)
            .agg(F.coalesce(F.max("step"), F.lit(0)).cast("int").alias("longest_decline"),
                 F.min_by(F.when(F.col("step").isNotNull(), F.col("run_date")),
                          F.struct(F.coalesce(-F.col("step"), F.lit(1)), F.col("run_date")))
                 .alias("streak_end")))


def route_price_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_price_streaks(_searches(spark, data_dir))


def all_offer_prices(searches: DataFrame) -> DataFrame:
    """Cheapest fare among best offers against the cheapest among the other offers."""
    def lowest(name):
        arr = F.try_variant_get(F.col("payload"), f"$.{name}", "array<variant>")
        return F.array_min(F.filter(F.transform(O.priced_offers(arr), lambda x: x["price_usd"]),
                                    lambda p: p > 0))
    parsed = O.with_offer_array(searches).select(*SEARCH_KEY, "payload")
    per_row = parsed.select(*SEARCH_KEY, lowest("best_flights").alias("b"),
                            lowest("other_flights").alias("o"))
    return (per_row.groupBy(*SEARCH_KEY).agg(F.min("b").alias("best_min"), F.min("o").alias("other_min"))
            .where(F.col("best_min").isNotNull() | F.col("other_min").isNotNull())
            .withColumn("overall_min", F.least("best_min", "other_min"))
            .withColumn("best_is_cheapest", F.coalesce(
                F.col("best_min").isNotNull()
                & (F.col("best_min") <= F.coalesce("other_min", "best_min")), F.lit(False))))


def all_offer_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_offer_prices(_searches(spark, data_dir))
