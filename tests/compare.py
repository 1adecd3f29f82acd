"""Order-insensitive comparison of Spark results with DuckDB or plain-Python results."""

import datetime
from decimal import Decimal


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=_key)


# Columns stamped with the time a job ran; they cannot equal another engine's run.
RUN_TIME_COLUMNS = {"_loaded_at", "pulled_at"}


def spark_rows(df, columns=None, skip=("_loaded_at",)):
    columns = columns or [c for c in df.columns if c not in skip]
    return rows_of([r.asDict() for r in df.collect()], columns), columns


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    return rows_of([dict(zip(names, t)) for t in rel.fetchall()], columns)


def duck(data_dir):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("flight_searches", "api_responses", "routes", "lookaheads"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
