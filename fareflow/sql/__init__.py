"""Plain SQL statements of what the jobs compute, for checking them with another engine.

Each constant is a single DuckDB query over views named after the project's tables
(``flight_searches``, ``api_responses``, ``routes``, ``lookaheads``). Money is handled in
integer cents with an integer division that rounds half away from zero, as in the jobs.
"""
