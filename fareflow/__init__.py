"""fareflow: a PySpark engine for airfare search data.

It plans and fetches flight searches, stores each search response once, flattens the
JSON responses into typed, deduplicated offers, ranks offers within a search, tracks
how prices move across run dates, and runs data-quality checks and reports. Every step
is a DataFrame function on the public Spark API, so the same code runs on a laptop and
on a cluster.
"""

__version__ = "0.1.0"
