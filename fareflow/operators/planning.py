"""Plan searches: the request grid, the requests still pending and existence probes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.keys import search_id, valid_route
from fareflow.schemas import SEARCH_KEY


def lookahead_days(lookaheads: DataFrame):
    """The distinct lead times as one sorted array value (a scalar subquery)."""
    return lookaheads.select(F.sort_array(F.collect_set("days_ahead"))).scalar()


def request_grid(routes: DataFrame, lookaheads: DataFrame, run_dates) -> DataFrame:
    """Distinct (origin, destination) × lead times × run dates.

    ``run_dates`` is a DataFrame with a ``run_date`` column, or a (first, last) pair of
    dates for every day in between. Each route row expands its own lead times and dates,
    so the grid is generated in place; only the routes are shuffled. They are spread over all
    shuffle partitions, because each of them grows into hundreds of requests.
    """
    parts = int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (routes.select("origin", "destination").repartition(parts, "origin", "destination")
             .distinct())
    with_leads = pairs.select("origin", "destination",
                              F.explode(lookahead_days(lookaheads)).alias("days_ahead"))
    if isinstance(run_dates, tuple):
        first, last = run_dates
        grid = with_leads.withColumn("run_date", F.explode(F.sequence(
            F.lit(first).cast("date"), F.lit(last).cast("date"))))
    else:
        grid = _expand_dates(with_leads, run_dates)
    return grid.withColumn("departure_date", F.date_add("run_date", F.col("days_ahead")))


def _expand_dates(with_leads: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Attach every run date to every route and lead time via one sorted array value.

    Run dates are days, so the array is bounded by the length of the calendar span.
    """
    dates = run_dates.select(F.sort_array(F.collect_set("run_date"))).scalar()
    return with_leads.withColumn("run_date", F.explode(dates))


def split_valid(requests: DataFrame):
    """(valid, rejected): codes must be non-NULL and at most 10 characters."""
    ok = F.coalesce(valid_route(), F.lit(False))
    return requests.where(ok), requests.where(~ok)


def stored_on_run_dates(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored search keys limited to the run dates the requests ask about.

    The run dates are days, so their list is bounded by the calendar span and is
    broadcast; on a table partitioned by run date only those partitions are read.
    """
    dates = requests.select("run_date").distinct()
    return stored.select(*SEARCH_KEY).join(F.broadcast(dates), "run_date", "left_semi")


def not_stored(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Requests whose search key is not in the stored searches (exact comparison)."""
    return requests.join(stored_on_run_dates(stored, requests), SEARCH_KEY, "left_anti")


def with_search_id(df: DataFrame) -> DataFrame:
    return df.withColumn("search_id", search_id())


def probe_loaded(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """For each distinct key, whether a stored search has the same four values.

    Both sides are tagged and grouped once by key, a single shuffle with no join.
    """
    asked = keys.select(*SEARCH_KEY, F.lit(True).alias("_asked"), F.lit(False).alias("_stored"))
    have = stored_on_run_dates(stored, keys).select(
        *SEARCH_KEY, F.lit(False).alias("_asked"), F.lit(True).alias("_stored"))
    return (asked.unionByName(have).groupBy(*SEARCH_KEY)
            .agg(F.max("_asked").alias("_asked"), F.max("_stored").alias("loaded"))
            .where("_asked").drop("_asked"))


def is_loaded(stored: DataFrame, origin: str, destination: str, departure_date,
              run_date) -> bool:
    """Whether one search key is stored; reads only that run date and stops at the first
    matching row."""
    key = ((F.col("run_date") == F.lit(run_date).cast("date"))
           & (F.col("origin") == origin) & (F.col("destination") == destination)
           & (F.col("departure_date") == F.lit(departure_date).cast("date")))
    return not stored.where(key).isEmpty()
