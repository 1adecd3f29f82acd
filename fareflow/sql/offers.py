"""Staged offers and the marts built on them, in SQL."""

# round(a / b) half away from zero on integers (b > 0 or NULL result when b = 0).
def _rdiv(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE sign({a}) * sign({b}) * "
            f"((2 * abs(CAST({a} AS HUGEINT)) + abs({b})) // (2 * abs({b}))) END)")


def _money(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))"


DECIMAL_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

def staged_offers_from(source: str, extra: str = "") -> str:
    """Staged offers of the searches in ``source`` (a table name or a parenthesized query
    with the flight_searches columns); ``extra`` names more columns to carry along."""
    carry = f", {extra}" if extra else ""
    return _STAGED_TEMPLATE.format(source=source, carry=carry)


_STAGED_TEMPLATE = f"""
WITH docs AS (
  SELECT search_id, origin, destination, departure_date, run_date{{carry}},
         CASE WHEN json_valid(raw_payload) THEN CAST(raw_payload AS JSON) END AS doc
  FROM {{source}}
), arrays AS (
  SELECT *, json_extract(doc, '$.best_flights') AS bf FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.best_flights') = 'ARRAY'
), elements AS (
  SELECT search_id, origin, destination, departure_date, run_date{{carry}},
         unnest(range(CAST(json_array_length(bf) AS BIGINT))) AS pos, bf FROM arrays
), offers AS (
  SELECT search_id, origin, destination, departure_date, run_date{{carry}}, pos,
         json_extract(bf, '$[' || pos || ']') AS o FROM elements
), typed AS (
  SELECT *,
    CASE WHEN json_type(o) <> 'OBJECT' THEN NULL
         WHEN json_type(o, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
           THEN TRY_CAST(round(TRY_CAST(json_extract_string(o, '$.price') AS DECIMAL(38,10)), 2)
                         AS DECIMAL(18,2))
         WHEN json_type(o, '$.price') = 'VARCHAR'
              AND regexp_full_match(trim(json_extract_string(o, '$.price')), '{DECIMAL_PATTERN.replace("{", "{{").replace("}", "}}")}')
           THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(o, '$.price')) AS DECIMAL(38,10)), 2)
                         AS DECIMAL(18,2))
    END AS price_usd,
    json_extract_string(o, '$.flights[0].airline') AS airline,
    json_type(o, '$.flights[0].duration') AS duration_type,
    json_extract_string(o, '$.flights[0].duration') AS duration_text
  FROM offers
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY search_id, airline, price_usd ORDER BY pos) AS rn
  FROM typed WHERE price_usd > 0
)
SELECT search_id{{carry}}, origin, destination, departure_date, run_date, airline,
       json_extract_string(o, '$.flights[0].flight_number') AS flight_number,
       json_extract_string(o, '$.flights[0].departure_airport.time') AS departure_time,
       json_extract_string(o, '$.flights[0].arrival_airport.time') AS arrival_time,
       CASE WHEN duration_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(duration_text AS INTEGER)
            WHEN duration_type = 'DOUBLE'
                 AND TRY_CAST(duration_text AS DOUBLE) = floor(TRY_CAST(duration_text AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(duration_text AS DOUBLE) AS INTEGER) END AS duration_minutes,
       json_extract_string(o, '$.flights[0].travel_class') AS travel_class,
       CAST(CASE WHEN json_type(o, '$.flights') = 'ARRAY'
                 THEN CAST(json_array_length(o, '$.flights') AS BIGINT) - 1 ELSE 0 END
            AS INTEGER) AS stops,
       price_usd,
       json_extract_string(o, '$.type') AS flight_type,
       json_extract_string(o, '$.booking_token') AS booking_token,
       current_timestamp AS _loaded_at
FROM ranked WHERE rn = 1
"""

STAGED_OFFERS_SQL = staged_offers_from("flight_searches")

CHEAPEST_ROUTES_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
cents AS (SELECT *, CAST(price_usd * 100 AS BIGINT) AS p FROM staged),
windowed AS (
  SELECT *,
    rank() OVER (PARTITION BY origin, destination, departure_date, run_date ORDER BY price_usd)
      AS price_rank,
    sum(p) OVER w AS s, count(*) OVER w AS n,
    min(price_usd) OVER w AS min_price_usd, max(price_usd) OVER w AS max_price_usd
  FROM cents
  WINDOW w AS (PARTITION BY origin, destination, departure_date, run_date)
)
SELECT origin, destination, departure_date, run_date, airline, flight_number, duration_minutes,
       stops, travel_class, price_usd, CAST(price_rank AS BIGINT) AS price_rank,
       {_money(_rdiv("s", "n"))} AS avg_price_usd, min_price_usd, max_price_usd,
       {_money(_rdiv("p * n - s", "n"))} AS diff_from_avg,
       {_money(_rdiv("(p * n - s) * 10000", "s"))} AS pct_diff_from_avg
FROM windowed
"""

PRICE_TRENDS_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
daily AS (
  SELECT origin, destination, departure_date, run_date,
         {_rdiv("sum(CAST(price_usd * 100 AS BIGINT))", "count(*)")} AS avg_c,
         min(price_usd) AS min_price_usd, count(*) AS offer_count
  FROM staged GROUP BY ALL
), lagged AS (
  SELECT *, lag(avg_c) OVER (PARTITION BY origin, destination, departure_date ORDER BY run_date)
              AS prev_c,
         min(avg_c) OVER (PARTITION BY origin, destination, departure_date ORDER BY run_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS low_c
  FROM daily
)
SELECT origin, destination, departure_date, run_date, {_money("avg_c")} AS avg_price_usd,
       min_price_usd, CAST(offer_count AS BIGINT) AS offer_count,
       {_money("prev_c")} AS prev_day_avg_price, {_money("avg_c - prev_c")} AS price_change_usd,
       {_money(_rdiv("(avg_c - prev_c) * 10000", "prev_c"))} AS price_change_pct,
       {_money("low_c")} AS all_time_min_price,
       coalesce(avg_c = low_c AND prev_c IS NOT NULL, false) AS is_new_low
FROM lagged
"""

MIN_PRICE_BY_AIRLINE_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL})
SELECT airline, min(price_usd) AS min_price_usd FROM staged GROUP BY airline
"""

NEW_LOW_COUNT_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT CAST(count(*) FILTER (WHERE is_new_low) AS BIGINT) AS new_low_count FROM trends
"""

CHEAPEST_PER_ROUTE_SQL = f"""
WITH ranked AS ({CHEAPEST_ROUTES_SQL})
SELECT origin, destination, airline, price_usd, stops FROM ranked WHERE price_rank = 1
ORDER BY price_usd
"""

PRICE_MOVEMENTS_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT origin, destination, run_date, avg_price_usd, price_change_usd, price_change_pct,
       is_new_low
FROM trends WHERE price_change_usd IS NOT NULL ORDER BY run_date DESC
"""

BOOKING_CURVE_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL})
SELECT origin, destination, CAST(departure_date - run_date AS INTEGER) AS days_ahead,
       count(DISTINCT (departure_date, run_date)) AS searches, count(*) AS offers,
       {_money(_rdiv("sum(CAST(price_usd * 100 AS BIGINT))", "count(*)"))} AS avg_price_usd,
       min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
FROM staged GROUP BY origin, destination, days_ahead
"""

ROUTE_COMPETITION_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL})
SELECT origin, destination, run_date, count(DISTINCT airline) AS airlines, count(*) AS offers
FROM staged GROUP BY origin, destination, run_date
"""

PRICE_HISTOGRAM_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL})
SELECT origin, destination, CAST(floor(price_usd / 25) * 25 AS DECIMAL(18,2)) AS bucket_low,
       count(*) AS offers
FROM staged GROUP BY ALL
"""

TOP_CHEAPEST_OFFERS_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
ranked AS (
  SELECT origin, destination, departure_date, run_date, airline, price_usd,
         CAST(rank() OVER (PARTITION BY origin, destination ORDER BY price_usd) AS BIGINT) AS rank
  FROM staged
)
SELECT * FROM ranked WHERE rank <= 5
"""

AIRLINE_ROUTE_SHARE_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
counts AS (SELECT origin, destination, airline, count(*) AS offers FROM staged GROUP BY ALL)
SELECT *, offers / sum(offers) OVER (PARTITION BY origin, destination) AS share FROM counts
"""

SEARCH_MINIMUMS_CTE = f"""
staged AS ({STAGED_OFFERS_SQL}),
keyed AS (
  SELECT origin, destination, departure_date, run_date,
         CAST(departure_date - run_date AS INTEGER) AS days_ahead,
         min(price_usd) AS search_min, CAST(min(price_usd) * 100 AS BIGINT) AS min_c
  FROM staged GROUP BY origin, destination, departure_date, run_date
)"""

BEST_LOOKAHEAD_PER_ROUTE_SQL = f"""
WITH {SEARCH_MINIMUMS_CTE},
lead AS (SELECT origin, destination, days_ahead, sum(min_c) AS s, count(*) AS n
         FROM keyed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY origin, destination
                                        ORDER BY s / n, days_ahead) AS r FROM lead)
SELECT origin, destination, days_ahead AS best_days_ahead,
       {_money(_rdiv("s", "n"))} AS best_mean_min_usd, n AS searches
FROM ranked WHERE r = 1
"""

LAST_MINUTE_PREMIUM_SQL = f"""
WITH {SEARCH_MINIMUMS_CTE},
agg AS (
  SELECT origin, destination,
         sum(min_c) FILTER (WHERE days_ahead = 1) AS s1, count(*) FILTER (WHERE days_ahead = 1) AS n1,
         sum(min_c) FILTER (WHERE days_ahead = 30) AS s30,
         count(*) FILTER (WHERE days_ahead = 30) AS n30
  FROM keyed GROUP BY ALL
)
SELECT origin, destination, {_money(_rdiv("s1", "n1"))} AS avg_min_1,
       {_money(_rdiv("s30", "n30"))} AS avg_min_30,
       {_money(_rdiv("(s1 * n30 - s30 * n1) * 10000", "s30 * n1"))} AS premium_pct
FROM agg WHERE n1 > 0 AND n30 > 0
"""

CHEAPEST_DEPARTURE_DATE_SQL = f"""
WITH {SEARCH_MINIMUMS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY origin, destination, run_date
                                        ORDER BY search_min, departure_date) AS r,
                  count(*) OVER (PARTITION BY origin, destination, run_date) AS departures
           FROM keyed)
SELECT origin, destination, run_date, departure_date, search_min AS min_price_usd, departures
FROM ranked WHERE r = 1
"""

DEPARTURE_WEEKDAY_PRICES_SQL = f"""
WITH {SEARCH_MINIMUMS_CTE}
SELECT origin, destination, CAST(isodow(departure_date) AS INTEGER) AS weekday,
       count(*) AS searches, {_money(_rdiv("sum(min_c)", "count(*)"))} AS avg_min_usd,
       min(search_min) AS low_usd
FROM keyed GROUP BY origin, destination, weekday
"""

DEPARTURE_HOUR_PROFILE_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
hours AS (SELECT *, CAST(substr(departure_time, 12, 2) AS INTEGER) AS hour FROM staged
          WHERE regexp_full_match(departure_time,
                                  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-9]{{2}}'))
SELECT origin, destination, hour, count(*) AS offers,
       {_money(_rdiv("sum(CAST(price_usd * 100 AS BIGINT))", "count(*)"))} AS avg_price_usd,
       min(price_usd) AS min_price_usd
FROM hours GROUP BY origin, destination, hour
"""

NONSTOP_PREMIUM_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
agg AS (SELECT origin, destination, departure_date, run_date,
               min(price_usd) FILTER (WHERE stops = 0) AS nonstop_min,
               min(price_usd) FILTER (WHERE stops >= 1) AS connecting_min
        FROM staged GROUP BY ALL)
SELECT *, CAST(nonstop_min - connecting_min AS DECIMAL(18,2)) AS premium_usd FROM agg
WHERE nonstop_min IS NOT NULL AND connecting_min IS NOT NULL
"""

TRAVEL_CLASS_GAP_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
agg AS (SELECT origin, destination, departure_date, run_date,
               min(price_usd) FILTER (WHERE travel_class = 'Economy') AS economy_min,
               min(price_usd) FILTER (WHERE travel_class = 'Business') AS business_min
        FROM staged GROUP BY ALL)
SELECT *, CAST(business_min - economy_min AS DECIMAL(18,2)) AS gap_usd,
       {_money(_rdiv("CAST(business_min * 100 AS BIGINT) * 100", "CAST(economy_min * 100 AS BIGINT)"))}
         AS ratio
FROM agg WHERE economy_min IS NOT NULL AND business_min IS NOT NULL
"""

ROUTE_PRICE_MEDIAN_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
ordered AS (SELECT origin, destination, CAST(price_usd * 100 AS BIGINT) AS c,
                   row_number() OVER (PARTITION BY origin, destination ORDER BY price_usd) AS i,
                   count(*) OVER (PARTITION BY origin, destination) AS n
            FROM staged)
SELECT origin, destination, any_value(n) AS offers,
       {_money(_rdiv("sum(c) FILTER (WHERE i = (n + 1) // 2 OR i = n // 2 + 1) * (CASE WHEN any_value(n) % 2 = 1 THEN 2 ELSE 1 END)", "2"))}
         AS median_price_usd
FROM ordered GROUP BY origin, destination
"""

AIRLINE_ROUTE_HISTORY_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL})
SELECT origin, destination, airline, min(run_date) AS first_seen, max(run_date) AS last_seen,
       count(DISTINCT run_date) AS days_seen, count(*) AS offers
FROM staged WHERE airline IS NOT NULL GROUP BY ALL
"""

SCHEDULE_CHANGES_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL})
SELECT origin, destination, departure_date, flight_number, count(*) AS observations,
       list_sort(list_distinct(list(departure_time))) AS times, min(run_date) AS first_run,
       max(run_date) AS last_run
FROM staged WHERE flight_number IS NOT NULL AND departure_time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT departure_time) > 1
"""

AIRLINE_WIN_RATE_SQL = f"""
WITH ranked AS ({CHEAPEST_ROUTES_SQL}),
per AS (SELECT origin, destination, departure_date, run_date, airline,
               max(CASE WHEN price_rank = 1 THEN 1 ELSE 0 END) AS won
        FROM ranked GROUP BY ALL)
SELECT origin, destination, airline, count(*) AS searches, CAST(sum(won) AS BIGINT) AS wins,
       sum(won) / count(*) AS win_rate
FROM per GROUP BY ALL
"""

AIRLINE_PRICE_POSITION_SQL = f"""
WITH ranked AS ({CHEAPEST_ROUTES_SQL})
SELECT airline, count(*) AS offers, avg(CAST(pct_diff_from_avg AS DOUBLE)) AS avg_pct_diff,
       count(*) FILTER (WHERE diff_from_avg < 0) / count(*) AS below_avg_share
FROM ranked GROUP BY airline
"""

SERIES_SUMMARY_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT origin, destination, departure_date, count(*) AS observations,
       min(run_date) AS first_run, max(run_date) AS last_run,
       arg_min(avg_price_usd, run_date) AS first_avg, arg_max(avg_price_usd, run_date) AS last_avg,
       min(avg_price_usd) AS lowest_avg, max(avg_price_usd) AS highest_avg,
       CAST(arg_max(avg_price_usd, run_date) - arg_min(avg_price_usd, run_date)
            AS DECIMAL(18,2)) AS change_usd
FROM trends GROUP BY ALL
"""

SERIES_VOLATILITY_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT origin, destination, count(*) AS changes,
       avg(abs(CAST(price_change_pct AS DOUBLE))) AS mean_abs_pct,
       stddev_samp(CAST(price_change_pct AS DOUBLE)) AS stddev_pct
FROM trends WHERE price_change_pct IS NOT NULL GROUP BY ALL
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT origin, destination, departure_date, run_date, prev_day_avg_price, avg_price_usd,
       price_change_pct
FROM trends WHERE price_change_pct <= -10.00
"""

NEW_LOW_ALERTS_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT origin, destination, departure_date, run_date, avg_price_usd, prev_day_avg_price
FROM trends WHERE is_new_low AND run_date = (SELECT max(run_date) FROM trends)
"""

LATEST_FARE_CALENDAR_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT origin, destination, departure_date, max(run_date) AS last_run,
       arg_max(avg_price_usd, run_date) AS avg_price_usd,
       arg_max(min_price_usd, run_date) AS min_price_usd, count(*) AS observations
FROM trends GROUP BY ALL
"""

ROUTE_ROLLING_MIN_SQL = f"""
WITH {SEARCH_MINIMUMS_CTE},
daily AS (SELECT origin, destination, run_date, min(search_min) AS daily_min FROM keyed
          GROUP BY ALL)
SELECT a.origin, a.destination, a.run_date, a.daily_min, min(b.daily_min) AS rolling_7d_min,
       CAST(count(*) AS INTEGER) AS days_in_window
FROM daily a JOIN daily b ON a.origin = b.origin AND a.destination = b.destination
 AND b.run_date BETWEEN a.run_date - 6 AND a.run_date
GROUP BY a.origin, a.destination, a.run_date, a.daily_min
"""

ROUTE_DAILY_SUMMARY_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
stored AS (SELECT origin, destination, run_date, count(*) AS searches FROM flight_searches
           GROUP BY ALL),
offers AS (SELECT origin, destination, run_date,
                  count(DISTINCT departure_date) AS priced_searches, count(*) AS offers,
                  min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd,
                  {_money(_rdiv("sum(CAST(price_usd * 100 AS BIGINT))", "count(*)"))}
                    AS avg_price_usd
           FROM staged GROUP BY ALL)
SELECT s.origin, s.destination, s.run_date, s.searches, coalesce(o.priced_searches, 0)
         AS priced_searches, coalesce(o.offers, 0) AS offers, o.min_price_usd, o.max_price_usd,
       o.avg_price_usd
FROM stored s LEFT JOIN offers o USING (origin, destination, run_date)
"""

QUALITY_REPORT_SQL = f"""
WITH staged AS ({STAGED_OFFERS_SQL}),
ranked AS ({CHEAPEST_ROUTES_SQL}),
trends AS ({PRICE_TRENDS_SQL})
SELECT 'flight_searches' AS relation, c AS "column", 'not_null' AS "check", n AS failures,
       n = 0 AS passed
FROM (SELECT unnest(['search_id', 'origin', 'destination', 'departure_date', 'run_date',
                     'raw_payload']) AS c,
             unnest([count(*) FILTER (WHERE search_id IS NULL),
                     count(*) FILTER (WHERE origin IS NULL),
                     count(*) FILTER (WHERE destination IS NULL),
                     count(*) FILTER (WHERE departure_date IS NULL),
                     count(*) FILTER (WHERE run_date IS NULL),
                     count(*) FILTER (WHERE raw_payload IS NULL)]) AS n FROM flight_searches)
UNION ALL
SELECT 'flight_searches', 'search_id', 'unique', count(*), count(*) = 0
FROM (SELECT search_id FROM flight_searches WHERE search_id IS NOT NULL GROUP BY search_id
      HAVING count(*) > 1)
UNION ALL
SELECT 'stg_flights', c, 'not_null', n, n = 0
FROM (SELECT unnest(['search_id', 'origin', 'destination', 'departure_date', 'airline',
                     'price_usd']) AS c,
             unnest([count(*) FILTER (WHERE search_id IS NULL),
                     count(*) FILTER (WHERE origin IS NULL),
                     count(*) FILTER (WHERE destination IS NULL),
                     count(*) FILTER (WHERE departure_date IS NULL),
                     count(*) FILTER (WHERE airline IS NULL),
                     count(*) FILTER (WHERE price_usd IS NULL)]) AS n FROM staged)
UNION ALL
SELECT 'cheapest_routes', c, 'not_null', n, n = 0
FROM (SELECT unnest(['origin', 'destination', 'departure_date', 'price_usd', 'price_rank']) AS c,
             unnest([count(*) FILTER (WHERE origin IS NULL),
                     count(*) FILTER (WHERE destination IS NULL),
                     count(*) FILTER (WHERE departure_date IS NULL),
                     count(*) FILTER (WHERE price_usd IS NULL),
                     count(*) FILTER (WHERE price_rank IS NULL)]) AS n FROM ranked)
UNION ALL
SELECT 'price_trends', c, 'not_null', n, n = 0
FROM (SELECT unnest(['origin', 'destination', 'departure_date', 'run_date', 'avg_price_usd']) AS c,
             unnest([count(*) FILTER (WHERE origin IS NULL),
                     count(*) FILTER (WHERE destination IS NULL),
                     count(*) FILTER (WHERE departure_date IS NULL),
                     count(*) FILTER (WHERE run_date IS NULL),
                     count(*) FILTER (WHERE avg_price_usd IS NULL)]) AS n FROM trends)
"""

ROUTE_PRICE_SERIES_SQL = f"""
WITH trends AS ({PRICE_TRENDS_SQL})
SELECT departure_date, run_date, avg_price_usd FROM trends
WHERE origin = 'QHX'
  AND destination = (SELECT min(destination) FROM trends WHERE origin = 'QHX')
ORDER BY run_date, departure_date
"""
