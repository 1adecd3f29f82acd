"""The airport network, in SQL."""

ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT origin, destination FROM flight_searches
  UNION
  SELECT origin, destination FROM routes
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND length(origin) <= 10
    AND length(destination) <= 10
), nodes AS (
  SELECT origin AS airport FROM pairs UNION SELECT destination FROM pairs
), links AS (
  SELECT origin AS a, destination AS b FROM pairs WHERE origin <> destination
  UNION SELECT destination, origin FROM pairs WHERE origin <> destination
), reach(airport, other) AS (
  SELECT airport, airport FROM nodes
  UNION
  SELECT r.airport, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT airport, min(other) AS component, count(*) AS size FROM reach GROUP BY airport
"""
