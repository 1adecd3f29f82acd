"""Per-search-key aggregates shared by the fare reports.

Stored searches are first reduced inside their rows (sum, count, min, max of staged
prices), then grouped by search key, so only one small row per search is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.keys import days_between
from fareflow.operators.summaries import search_price_summary
from fareflow.schemas import SEARCH_KEY


def per_search_key(searches: DataFrame) -> DataFrame:
    """One row per search key with staged offers: sum_cents, offer_count, min and max
    price (``min_price_usd`` is the search minimum) and days_ahead."""
    return (search_price_summary(searches)
            .groupBy(*SEARCH_KEY)
            .agg(F.sum("sum_cents").alias("sum_cents"),
                 F.sum("offer_count").cast("long").alias("offer_count"),
                 F.min("min_price_usd").alias("min_price_usd"),
                 F.max("max_price_usd").alias("max_price_usd"))
            .where(F.col("offer_count") > 0)
            .withColumn("days_ahead", days_between("departure_date", "run_date")))
