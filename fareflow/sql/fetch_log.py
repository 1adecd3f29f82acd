"""The fetch-log and raw-table audits, in SQL."""

CLASSIFY_RESPONSES_SQL = r"""
WITH log AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM log
), flags AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj,
         coalesce(json_type(doc) = 'OBJECT' AND json_exists(doc, '$.error'), false) AS has_error
  FROM parsed
)
SELECT response_id, origin, destination, departure_date, run_date, status, attempts,
  CASE WHEN status IS NULL OR status = 429 THEN 'transient'
       WHEN status <> 200 THEN 'permanent' WHEN NOT is_obj THEN 'permanent'
       WHEN has_error THEN 'permanent' ELSE 'ok' END AS outcome,
  CASE WHEN status IS NULL OR status = 429 THEN NULL
       WHEN status = 400 THEN CASE WHEN has_error THEN json_extract_string(doc, '$.error')
                                   ELSE body END
       WHEN status <> 200 THEN 'HTTP ' || status
       WHEN NOT is_obj THEN 'invalid JSON'
       WHEN has_error THEN json_extract_string(doc, '$.error') END AS detail,
  regexp_replace(error, '(api_key=)[^&]*', '\1***', 'g') AS error_redacted,
  coalesce(origin IS NOT NULL AND destination IS NOT NULL AND length(origin) <= 10
           AND length(destination) <= 10, false) AS valid_codes
FROM flags
"""

PENDING_REQUESTS_SQL = """
WITH pairs AS (SELECT DISTINCT origin, destination FROM routes
               WHERE origin IS NOT NULL AND destination IS NOT NULL
                 AND length(origin) <= 10 AND length(destination) <= 10),
grid AS (
  SELECT p.origin, p.destination, CAST(d.run_date AS DATE) AS run_date, l.days_ahead
  FROM pairs p, (SELECT DISTINCT days_ahead FROM lookaheads) l,
       (SELECT unnest(range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY)) AS run_date) d
), requests AS (
  SELECT origin, destination, CAST(run_date + days_ahead AS DATE) AS departure_date, run_date,
         days_ahead FROM grid
)
SELECT r.origin, r.destination, r.departure_date, r.run_date, r.days_ahead,
       md5(r.origin || r.destination || strftime(r.departure_date, '%Y-%m-%d')
           || strftime(r.run_date, '%Y-%m-%d')) AS search_id
FROM requests r ANTI JOIN flight_searches s
  ON r.origin = s.origin AND r.destination = s.destination
 AND r.departure_date = s.departure_date AND r.run_date = s.run_date
"""

ALREADY_LOADED_SQL = """
WITH keys AS (SELECT DISTINCT origin, destination, departure_date, run_date FROM api_responses
              WHERE origin IS NOT NULL AND destination IS NOT NULL)
SELECT k.*, EXISTS (SELECT 1 FROM flight_searches s WHERE s.origin = k.origin
                    AND s.destination = k.destination AND s.departure_date = k.departure_date
                    AND s.run_date = k.run_date) AS loaded
FROM keys k
"""

LATE_LOADS_SQL = """
SELECT search_id, run_date, pulled_at,
       CAST(CAST(timezone('UTC', pulled_at) AS DATE) - run_date AS INTEGER) AS lag_days
FROM flight_searches
WHERE pulled_at IS NOT NULL AND CAST(timezone('UTC', pulled_at) AS DATE) > run_date
"""

VERIFY_SEARCH_IDS_SQL = """
SELECT id, search_id,
       md5(origin || destination || strftime(departure_date, '%Y-%m-%d')
           || strftime(run_date, '%Y-%m-%d')) AS expected_search_id,
       coalesce(search_id = md5(origin || destination || strftime(departure_date, '%Y-%m-%d')
                                || strftime(run_date, '%Y-%m-%d')), false) AS matches
FROM flight_searches
"""

MONTHLY_REQUEST_USAGE_SQL = """
WITH log AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
SELECT strftime(timezone('UTC', received_at), '%Y-%m') AS month, count(*) AS responses,
       CAST(sum(attempts) AS BIGINT) AS attempts, sum(attempts) > 250 AS over_quota
FROM log GROUP BY month
"""

ROUTE_CONFIG_ISSUES_SQL = """
WITH pairs AS (SELECT origin, destination, count(*) AS copies FROM routes GROUP BY ALL),
counts AS (SELECT origin, destination, count(*) AS searches FROM flight_searches GROUP BY ALL)
SELECT p.origin, p.destination, p.copies,
       coalesce(p.origin IS NOT NULL AND p.destination IS NOT NULL AND length(p.origin) <= 10
                AND length(p.destination) <= 10, false) AS valid,
       coalesce(c.searches, 0) AS searches
FROM pairs p LEFT JOIN counts c ON p.origin = c.origin AND p.destination = c.destination
"""

UNLISTED_ROUTES_SQL = """
SELECT origin, destination, count(*) AS searches, min(run_date) AS first_run,
       max(run_date) AS last_run
FROM flight_searches s
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.origin = s.origin
                  AND r.destination = s.destination)
GROUP BY ALL
"""

FETCH_OUTCOME_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL})
SELECT run_date, outcome, count(*) AS responses,
       count(DISTINCT (origin, destination, departure_date, run_date)) AS requests,
       CAST(sum(attempts) AS BIGINT) AS attempts
FROM c GROUP BY ALL
"""

ERROR_CATALOG_SQL = """
WITH log AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE error IS NOT NULL
             ORDER BY response_id)
SELECT trim(split_part(error, ':', 1)) AS error_kind, count(*) AS responses,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       list_sort(list_distinct(list_filter(list(status), lambda x: x IS NOT NULL))) AS statuses
FROM log GROUP BY ALL
"""

COVERAGE_GAPS_SQL = """
WITH pairs AS (SELECT DISTINCT origin, destination FROM routes
               WHERE origin IS NOT NULL AND destination IS NOT NULL
                 AND length(origin) <= 10 AND length(destination) <= 10),
leads AS (SELECT DISTINCT days_ahead FROM lookaheads WHERE days_ahead IS NOT NULL),
days AS (SELECT CAST(unnest(range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE)
           AS run_date),
grid AS (SELECT p.origin, p.destination, d.run_date, l.days_ahead FROM pairs p, leads l, days d),
hits AS (
  SELECT g.*, EXISTS (SELECT 1 FROM flight_searches s WHERE s.origin = g.origin
                      AND s.destination = g.destination AND s.run_date = g.run_date
                      AND s.departure_date = g.run_date + g.days_ahead) AS hit
  FROM grid g)
SELECT origin, destination, run_date, CAST(count(*) AS INTEGER) AS expected,
       CAST(count(*) FILTER (WHERE hit) AS INTEGER) AS stored,
       CAST(count(*) - count(*) FILTER (WHERE hit) AS INTEGER) AS missing
FROM hits GROUP BY ALL HAVING count(*) FILTER (WHERE hit) < count(*)
"""

# A logged body that is a JSON object without a top-level "error" key, with status 200.
_SUCCESS = """(status = 200 AND coalesce(json_valid(body), false)
  AND CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT'
           AND NOT json_exists(CAST(body AS JSON), '$.error') ELSE false END)"""
_VALID_CODES = """(origin IS NOT NULL AND destination IS NOT NULL AND length(origin) <= 10
  AND length(destination) <= 10)"""
_SEARCH_ID = """md5(origin || destination || strftime(departure_date, '%Y-%m-%d')
  || strftime(run_date, '%Y-%m-%d'))"""

EXTRACT_AND_LOAD_SQL = f"""
WITH pairs AS (SELECT DISTINCT origin, destination FROM routes WHERE {_VALID_CODES}),
dates AS (SELECT DISTINCT run_date FROM api_responses),
requests AS (
  SELECT p.origin, p.destination, CAST(d.run_date + l.days_ahead AS DATE) AS departure_date,
         d.run_date
  FROM pairs p, (SELECT DISTINCT days_ahead FROM lookaheads) l, dates d
), pending AS (
  SELECT * FROM requests r WHERE NOT EXISTS (
    SELECT 1 FROM flight_searches s WHERE s.origin = r.origin AND s.destination = r.destination
      AND s.departure_date = r.departure_date AND s.run_date = r.run_date)
), ok AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.origin, l.destination, l.departure_date,
                                 l.run_date ORDER BY received_at, response_id) AS rn
  FROM (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id) l
  JOIN pending p USING (origin, destination, departure_date, run_date)
  WHERE {_SUCCESS}
)
SELECT {_SEARCH_ID} AS search_id, origin, destination, departure_date, run_date,
       body AS raw_payload, current_timestamp AS pulled_at
FROM ok WHERE rn = 1
"""

INCREMENTAL_INGEST_SQL = f"""
WITH log AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id),
fresh AS (
  SELECT * FROM log o WHERE {_SUCCESS} AND {_VALID_CODES} AND NOT EXISTS (
    SELECT 1 FROM flight_searches s WHERE s.origin = o.origin AND s.destination = o.destination
      AND s.departure_date = o.departure_date AND s.run_date = o.run_date)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY origin, destination, departure_date, run_date
                               ORDER BY received_at, response_id) AS rn FROM fresh
)
SELECT {_SEARCH_ID} AS search_id, origin, destination, departure_date, run_date,
       body AS raw_payload, current_timestamp AS pulled_at
FROM ranked WHERE rn = 1
"""

STREAM_DEDUPE_RESPONSES_SQL = """
SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id
"""

STREAM_FETCH_OUTCOMES_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL}),
l AS (SELECT DISTINCT ON (response_id) response_id, received_at FROM api_responses
      ORDER BY response_id)
SELECT date_trunc('hour', timezone('UTC', l.received_at)) AS window_start, outcome,
       count(*) AS responses, CAST(sum(attempts) AS BIGINT) AS attempts
FROM c JOIN l USING (response_id) GROUP BY ALL
"""


def _stream_offers_sql() -> str:
    from fareflow.sql.offers import staged_offers_from
    chosen = f"""(WITH log AS (SELECT DISTINCT ON (response_id) * FROM api_responses
                           ORDER BY response_id),
      fresh AS (SELECT * FROM log o WHERE {_SUCCESS} AND {_VALID_CODES} AND NOT EXISTS (
        SELECT 1 FROM flight_searches s WHERE s.origin = o.origin
          AND s.destination = o.destination AND s.departure_date = o.departure_date
          AND s.run_date = o.run_date)),
      ranked AS (SELECT *, row_number() OVER (PARTITION BY origin, destination,
                   departure_date, run_date ORDER BY received_at, response_id) AS rn FROM fresh)
      SELECT {_SEARCH_ID} AS search_id, response_id, origin, destination, departure_date,
             run_date, body AS raw_payload FROM ranked WHERE rn = 1)"""
    staged = staged_offers_from(chosen, "response_id")
    return f"""WITH staged AS ({staged})
SELECT search_id, response_id, origin, destination, departure_date, run_date, airline,
       flight_number, departure_time, arrival_time, duration_minutes, travel_class, stops,
       price_usd, flight_type, booking_token FROM staged"""


STREAM_STAGE_OFFERS_SQL = _stream_offers_sql()


def _stream_lows_sql() -> str:
    from fareflow.sql.offers import staged_offers_from
    ok = f"""(SELECT {_SEARCH_ID} AS search_id, response_id, received_at, origin, destination,
                    departure_date, run_date, body AS raw_payload
             FROM (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id)
             WHERE {_SUCCESS} AND {_VALID_CODES})"""
    staged = staged_offers_from(ok, "response_id, received_at")
    return f"""WITH staged AS ({staged}),
mins AS (SELECT response_id, origin, destination, received_at, min(price_usd) AS response_min
         FROM staged GROUP BY ALL),
judged AS (SELECT m.*, (SELECT min(e.response_min) FROM mins e WHERE e.origin = m.origin
                          AND e.destination = m.destination AND e.received_at < m.received_at)
                         AS previous_low FROM mins m)
SELECT response_id, origin, destination, received_at, response_min, previous_low FROM judged
WHERE previous_low IS NULL OR response_min < previous_low"""


STREAM_ROUTE_LOWS_SQL = _stream_lows_sql()
