"""Single steps of the load, staging and mart jobs, in SQL."""

from fareflow.sql.fetch_log import _SEARCH_ID, _SUCCESS
from fareflow.sql.offers import CHEAPEST_ROUTES_SQL, PRICE_TRENDS_SQL, STAGED_OFFERS_SQL

_KEY = "origin, destination, departure_date, run_date"


def _ranked(columns: str) -> str:
    return f"WITH ranked AS ({CHEAPEST_ROUTES_SQL}) SELECT {_KEY}, airline, price_usd, {columns} FROM ranked"


def _trend(columns: str) -> str:
    return f"WITH trends AS ({PRICE_TRENDS_SQL}) SELECT {_KEY}, avg_price_usd, {columns} FROM trends"


PRICE_RANK_SQL = _ranked("price_rank")
ROUTE_DAY_AVG_SQL = _ranked("avg_price_usd")
ROUTE_DAY_MIN_SQL = _ranked("min_price_usd")
ROUTE_DAY_MAX_SQL = _ranked("max_price_usd")
DIFF_FROM_AVG_SQL = _ranked("diff_from_avg")
PCT_DIFF_FROM_AVG_SQL = _ranked("pct_diff_from_avg")
PREVIOUS_PRICE_SQL = _trend("prev_day_avg_price")
PRICE_CHANGE_SQL = _trend("price_change_usd")
PRICE_CHANGE_PCT_SQL = _trend("price_change_pct")
RUNNING_MIN_PRICE_SQL = _trend("all_time_min_price")
FLAG_NEW_LOW_SQL = _trend("all_time_min_price, is_new_low")
ORDERED_TRENDS_SQL = f"{PRICE_TRENDS_SQL} ORDER BY {_KEY}"

DAILY_PRICE_SUMMARY_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT {_KEY}, avg_price_usd, min_price_usd, offer_count FROM trends
"""

PROJECT_OFFERS_SQL = STAGED_OFFERS_SQL

_REQUESTS = f"""
WITH pairs AS (SELECT DISTINCT origin, destination FROM routes),
requests AS (
  SELECT p.origin, p.destination, CAST(d.run_date + l.days_ahead AS DATE) AS departure_date,
         d.run_date, l.days_ahead
  FROM pairs p, (SELECT DISTINCT days_ahead FROM lookaheads) l,
       (SELECT DISTINCT run_date FROM api_responses) d)"""

REQUEST_GRID_SQL = f"{_REQUESTS} SELECT {_KEY}, days_ahead FROM requests"

DEPARTURE_DATE_SQL = f"{_REQUESTS} SELECT DISTINCT run_date, days_ahead, departure_date FROM requests"

OUTBOUND_DATE_SQL = f"""{_REQUESTS}
SELECT DISTINCT departure_date, strftime(departure_date, '%Y-%m-%d') AS outbound_date FROM requests
"""

SEARCH_ID_SQL = f"""{_REQUESTS}
SELECT {_KEY}, {_SEARCH_ID} AS search_id FROM requests
WHERE origin IS NOT NULL AND destination IS NOT NULL AND length(origin) <= 10
  AND length(destination) <= 10
"""

COLLECT_FETCHED_SQL = f"""
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY received_at, response_id) AS rn
  FROM (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
  WHERE {_SUCCESS})
SELECT {_SEARCH_ID} AS search_id, {_KEY}, body AS raw_payload FROM ok WHERE rn = 1
"""

SCAN_SEARCHES_SQL = """
SELECT id, search_id, origin, destination, departure_date, run_date, pulled_at FROM flight_searches
"""

CHECK_NOT_NULL_SQL = """
SELECT 'flight_searches' AS relation, c AS "column", 'not_null' AS "check", n AS failures
FROM (SELECT unnest(['search_id', 'origin', 'destination', 'departure_date', 'run_date',
                     'raw_payload']) AS c,
             unnest([count(*) FILTER (WHERE search_id IS NULL),
                     count(*) FILTER (WHERE origin IS NULL),
                     count(*) FILTER (WHERE destination IS NULL),
                     count(*) FILTER (WHERE departure_date IS NULL),
                     count(*) FILTER (WHERE run_date IS NULL),
                     count(*) FILTER (WHERE raw_payload IS NULL)]) AS n FROM flight_searches)
"""

CHECK_UNIQUE_SQL = """
SELECT 'flight_searches' AS relation, 'search_id' AS "column", 'unique' AS "check",
       count(*) AS failures
FROM (SELECT search_id FROM flight_searches WHERE search_id IS NOT NULL GROUP BY search_id
      HAVING count(*) > 1)
"""
