"""The warehouse: raw, staging and mart layers as Parquet folders.

The raw search table is append-only and partitioned by run date, so loads and the
pending-request probe read only the run dates they touch. Staging and marts are
rebuilt in full on every run, each time into new folders. The ``versions`` table says
which folders are current, so readers need no catalog that outlasts the run.

Whole run dates of the raw table can be written anew, to tidy or mend them. Such a rewrite
is a folder of its own, which hides what older folders hold of its run dates; it counts from
the moment it is published, and later loads append to it.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import schemas
from fareflow.functions.keys import valid_code
from fareflow.schemas import SEARCH_KEY

LAYERS = ("raw", "staging", "mart")

RAW_DDL = """CREATE TABLE IF NOT EXISTS {db}.flight_searches (
  id BIGINT, search_id STRING, origin STRING, destination STRING, departure_date DATE,
  raw_payload STRING, pulled_at TIMESTAMP, run_date DATE)
USING parquet PARTITIONED BY (run_date) LOCATION '{path}'"""


def layer_path(warehouse: str, layer: str, table: str) -> str:
    return f"{warehouse}/{layer}/{table}"


def create_layers(spark: SparkSession, warehouse: str, prefix: str = "", store=None) -> None:
    """Create the raw, staging and mart databases and the raw table if absent.

    Databases are named ``{prefix}raw`` and so on and live in folders of the warehouse. The raw table
    shows the folder that loads append to. Given a ``store`` with rewrites, it moves to theirs; only
    its name is dropped for that, since files of a table with a location stay.
    """
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` "
                  f"LOCATION '{warehouse}/{layer}'")
    path = layer_path(warehouse, "raw", "flight_searches")
    if store is not None and store.rewrites:
        path = store.append_path
        spark.sql(f"DROP TABLE IF EXISTS `{prefix}raw`.flight_searches")
    spark.sql(RAW_DDL.format(db=f"`{prefix}raw`", path=path))


VERSIONS = "version long, table string, paths array<string>"
# The name under which the record lists the rewrites of the raw search table, oldest first.
REWRITES = "flight_searches_rewrites"


def publish(spark: SparkSession, warehouse: str, paths: dict) -> None:
    """Make the given folders the current content of their tables ({table: [path, ...]}).

    All of them change together, since one file is added to the record; until then readers
    see the earlier folders. One writer at a time may publish.
    """
    earlier = _versions(spark, warehouse)
    last = 0 if earlier is None else earlier.agg(F.max("version")).first()[0] or 0
    rows = spark.createDataFrame([(table, list(p)) for table, p in paths.items()],
                                 "table string, paths array<string>")
    (rows.select(F.lit(last + 1).cast("long").alias("version"), "table", "paths")
     .coalesce(1).write.mode("append").parquet(f"{warehouse}/versions"))


def _versions(spark: SparkSession, warehouse: str):
    return read_if_exists(spark, f"{warehouse}/versions", VERSIONS)


def _current_paths(spark: SparkSession, warehouse: str) -> dict:
    """The folders of every published table, all read from the record at one moment."""
    record = _versions(spark, warehouse)
    if record is None:
        return {}
    return {r.table: r.paths for r in
            record.groupBy("table").agg(F.max_by("paths", "version").alias("paths")).collect()}


def published(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The current rows of a warehouse table, from any session.

    ``flight_searches`` holds the earlier exports that the runs started from and every
    appended search. A table that no run has published raises ``LookupError``.
    """
    current = _current_paths(spark, warehouse)
    if table not in current:
        raise LookupError(f"{warehouse} has no published table {table}")
    if table == "flight_searches":
        return SearchStore(spark, layer_path(warehouse, "raw", table), current[table],
                           current.get(REWRITES, [])).read()
    return spark.read.parquet(*current[table])


def open_store(spark: SparkSession, warehouse: str, seed_paths=()) -> "SearchStore":
    """The raw search table of a warehouse, for reading and for loads. ``seed_paths`` are earlier
    exports that belong to it; without them it has those of its last run. Run dates that were written
    anew come from there, whatever an export says of them."""
    current = _current_paths(spark, warehouse)
    return SearchStore(spark, layer_path(warehouse, "raw", "flight_searches"),
                       seed_paths or current.get("flight_searches", []), current.get(REWRITES, []))


class SearchStore:
    """The raw search table: earlier exports (read-only), the folder that loads append to, and
    rewrites of whole run dates.

    Loads never update rows. Appends are insert-if-absent by search key; this holds for
    one writer at a time.
    """

    def __init__(self, spark: SparkSession, append_path: str, seed_paths=(), rewrites=()):
        self.spark = spark
        self.seed_paths = list(seed_paths)
        self.rewrites = list(rewrites)
        self.folders = [append_path, *(f"{r}/rows" for r in self.rewrites)]
        self.append_path = self.folders[-1]

    def read(self) -> DataFrame:
        """All stored searches. A seed must exist; only folders that loads append to may still
        be missing."""
        frames = self.parts()
        if not frames:
            return self.spark.createDataFrame([], schemas.FLIGHT_SEARCHES)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def parts(self) -> list:
        """The current rows of every folder, oldest first. Run dates that a later rewrite holds are
        left out by a filter on the partition column, so their old files are not read."""
        hidden, frames = set(), []
        for i, folder in reversed(list(enumerate(self.folders))):
            rows = read_if_exists(self.spark, folder, schemas.FLIGHT_SEARCHES)
            if rows is not None:
                frames.append(_without(rows, hidden))
            if i:
                hidden |= run_dates_in(self.spark.read.parquet(f"{self.rewrites[i - 1]}/run_dates"))
        frames += [_without(self.spark.read.schema(schemas.FLIGHT_SEARCHES).parquet(p), hidden)
                   for p in reversed(self.seed_paths)]
        return frames[::-1]

    def append(self, rows: DataFrame) -> None:
        """Append rows (flight_searches columns) partitioned by run date. Small run dates are
        written by one task each, large ones by as many as their size needs."""
        (rows.select(*[f.name for f in schemas.FLIGHT_SEARCHES.fields])
         .hint("rebalance", "run_date")
         .write.mode("append").partitionBy("run_date").parquet(self.append_path))


def run_dates_in(rows: DataFrame) -> set:
    """The distinct run dates of some rows: at most one for each day of the calendar."""
    return {r.run_date for r in rows.select("run_date").distinct().collect()}


def _without(rows: DataFrame, run_dates: set) -> DataFrame:
    return rows.where(~F.col("run_date").isin(sorted(run_dates))) if run_dates else rows


def rewrite_run_dates(spark: SparkSession, warehouse: str, run_dates: set, change=None) -> SearchStore:
    """Write all searches of the run dates anew, as ``change`` returns them, and return the new table.

    Readers see the old rows until the last step, which publishes the new folder. A run that stops
    before leaves the table as it was, and the old files stay for those who still read them.
    """
    store = open_store(spark, warehouse)
    if not run_dates:
        return store
    folder = layer_path(warehouse, "raw", f"rewrites/{uuid.uuid4().hex[:12]}")
    rows = store.read().where(F.col("run_date").isin(sorted(run_dates)))
    SearchStore(spark, f"{folder}/rows").append(change(rows) if change else rows)
    spark.createDataFrame([(d,) for d in sorted(run_dates)], "run_date date").coalesce(1).write.parquet(
        f"{folder}/run_dates")
    publish(spark, warehouse, {"flight_searches": store.seed_paths, REWRITES: [*store.rewrites, folder]})
    return open_store(spark, warehouse)


def first_per_key(rows: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the first by ``order_cols`` (first write wins within a batch)."""
    best = F.min_by(F.struct(*rows.columns), F.struct(*order_cols))
    return rows.groupBy(*keys).agg(best.alias("_r")).select("_r.*")


def constraint_violations(rows: DataFrame) -> DataFrame:
    """Rows the raw table refuses: a NULL required field or an over-long code or key."""
    required = ["search_id", "origin", "destination", "departure_date", "run_date",
                "raw_payload"]
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    bad = bad | ~F.coalesce(valid_code("origin") & valid_code("destination"), F.lit(False))
    bad = bad | (F.length("search_id") > 32)
    return rows.where(bad)


def insert_if_absent(store: SearchStore, batch: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose search key is not stored yet (the rows to append)."""
    dates = batch.select("run_date").distinct()
    stored = store.read().select(*SEARCH_KEY).join(F.broadcast(dates), "run_date", "left_semi")
    return batch.join(stored, SEARCH_KEY, "left_anti")


def append_absent(store: SearchStore, batch: DataFrame, path: str) -> DataFrame:
    """Append the rows of ``batch`` whose search key is not stored yet, numbered after the stored
    ones. They are written to the new folder ``path`` first and returned from there."""
    last = store.read().agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    (insert_if_absent(store, batch).withColumn("id", last + 1 + F.monotonically_increasing_id())
     .write.parquet(path))
    rows = store.spark.read.parquet(path)
    store.append(rows)
    return rows


def read_if_exists(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None when the folder does not exist yet. Any other
    failure to read it is raised."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back, so
    that several passes over it (model fitting, repeated joins) do not recompute it."""
    from fareflow.session import new_work_dir
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
