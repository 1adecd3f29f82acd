"""Declared schemas and key column lists of the project's tables.

Tables are always read with these schemas; nothing is inferred from data.
"""

from pyspark.sql import types as T

SEARCH_KEY = ["origin", "destination", "departure_date", "run_date"]
SERIES_KEY = ["origin", "destination", "departure_date"]
ROUTE_KEY = ["origin", "destination"]

MONEY = T.DecimalType(18, 2)

ROUTES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
])

LOOKAHEADS = T.StructType([
    T.StructField("days_ahead", T.IntegerType()),
])

FLIGHT_SEARCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("search_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("pulled_at", T.TimestampType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("run_date", T.DateType()),
])

STG_FLIGHTS_COLUMNS = [
    "search_id", "origin", "destination", "departure_date", "run_date", "airline",
    "flight_number", "departure_time", "arrival_time", "duration_minutes", "travel_class",
    "stops", "price_usd", "flight_type", "booking_token", "_loaded_at",
]

CHEAPEST_ROUTES_COLUMNS = [
    "origin", "destination", "departure_date", "run_date", "airline", "flight_number",
    "duration_minutes", "stops", "travel_class", "price_usd", "price_rank", "avg_price_usd",
    "min_price_usd", "max_price_usd", "diff_from_avg", "pct_diff_from_avg",
]

PRICE_TRENDS_COLUMNS = [
    "origin", "destination", "departure_date", "run_date", "avg_price_usd", "min_price_usd",
    "offer_count", "prev_day_avg_price", "price_change_usd", "price_change_pct",
    "all_time_min_price", "is_new_low",
]

QUALITY_REPORT = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
