"""Keep the trend mart current by applying newly stored searches to an existing build.

The mart is stored with the exact per-search sums it is made from, both as numbered versions of
whole series: a build writes version 0 of every series, and applying new searches writes a new
version of only the series whose sums they change. Readers take each series' newest version.
Nothing is ever deleted or rewritten in place, a search applied twice replaces its own sums (so a
repeated increment writes nothing), and a late search for an old run date corrects every later row
of its series.
"""

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators.summaries import search_price_summary
from fareflow.plans.marts import trends_from_daily
from fareflow.schemas import PRICE_TRENDS_COLUMNS, SEARCH_KEY, SERIES_KEY
from fareflow.session import new_work_dir
from fareflow.sources import tables

SUMS = ["sum_cents", "offer_count", "min_price_usd"]
# Searches stored before this instant form the base build of the job below.
BASE_CUTOFF = "2026-06-01 00:00:00"


def _daily(searches: DataFrame) -> DataFrame:
    return (search_price_summary(searches).where(F.col("offer_count") > 0)
            .select(*SEARCH_KEY, *SUMS))


def _newest(df: DataFrame) -> DataFrame:
    """Rows of each series' newest version."""
    newest = F.max("version").over(Window.partitionBy(*SERIES_KEY))
    return df.withColumn("_newest", newest).where("version = _newest").drop("_newest", "version")


def changed_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """All sums of the series in which some search of ``new`` has other sums than in ``old``;
    sums of ``new`` replace those of the same search.

    One shuffle by series serves every step, since a search lies within its series.
    """
    search, series = Window.partitionBy(*SEARCH_KEY), Window.partitionBy(*SERIES_KEY)
    sums = lambda is_new: F.sort_array(F.collect_list(
        F.when(F.col("_new") == is_new, F.struct(*SUMS))).over(search))
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return (both.repartition(*SERIES_KEY)
            .withColumn("_replaced", F.max("_new").over(search))
            .withColumn("_changed", F.col("_replaced") & (sums(True) != sums(False)))
            .withColumn("_changed", F.max("_changed").over(series))
            .where(F.col("_changed") & (F.col("_new") == F.col("_replaced")))
            .select(*SEARCH_KEY, *SUMS))


class TrendMart:
    """The trend mart at ``path`` with its per-search sums beside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.daily_path = f"{path}/daily"
        self.trends_path = f"{path}/price_trends"
        self.scratch = f"{path}/_apply"

    def _append(self, daily: DataFrame, version: int) -> None:
        """Add a version of the series in ``daily``. Sums come last: a run that stops between the
        two writes is repeated in full by the next one."""
        for df, path in ((trends_from_daily(daily), self.trends_path), (daily, self.daily_path)):
            (df.withColumn("version", F.lit(version).cast("long"))
             .write.mode("append").parquet(path))

    def _current(self, path: str) -> DataFrame:
        return _newest(self.spark.read.parquet(path))

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.scratch}/{time.time_ns()}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def build(self, searches: DataFrame) -> None:
        """Build the mart in full as version 0 of every series."""
        self._append(self._keep(_daily(searches), "build"), 0)

    def apply(self, searches: DataFrame) -> None:
        """Write a new version of every series that the searches change."""
        changed = self._keep(changed_series(self._current(self.daily_path), _daily(searches)),
                             "changed")
        if not changed.isEmpty():
            self._append(changed, time.time_ns())

    def read(self) -> DataFrame:
        return self._current(self.trends_path).select(*PRICE_TRENDS_COLUMNS)


def price_trends_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from searches stored before the cutoff, then apply all the others."""
    searches = tables.flight_searches(spark, data_dir)
    before = F.col("pulled_at") < F.to_timestamp(F.lit(BASE_CUTOFF + "+00:00"))
    mart = TrendMart(spark, new_work_dir(spark, "trends-incremental"))
    mart.build(searches.where(before))
    mart.apply(searches.where(~F.coalesce(before, F.lit(False))))
    return mart.read()
