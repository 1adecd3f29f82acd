"""Tables, and columns computed from whole texts in Arrow batches."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maps A-Z to a-z and leaves every other byte, so UTF-8 sequences stay whole.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def quoted(name: str):
    """The column called exactly so, whatever characters its name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names) -> list:
    """Columns of ``df`` except those called like one of ``names``, in any case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def append_columns(df: DataFrame, text: str, fields: str, setup) -> DataFrame:
    """``df`` with columns computed from its text column, one scan and no shuffle.

    ``fields`` is a DDL string of the new columns; input columns of the same names are
    replaced. ``setup()`` runs once in each task and returns a function from an Arrow array
    of texts to one list or array per new column. The text column itself is kept.
    """
    new = StructType.fromDDL(fields)
    return _computed(df, text, new, setup, without(df, new.names))


def score_columns(df: DataFrame, text: str, fields: str, setup) -> DataFrame:
    """As ``append_columns``, without the text column in the result."""
    new = StructType.fromDDL(fields)
    return _computed(df, text, new, setup, without(df, [*new.names, text]))


def map_batches(df: DataFrame, function, schema: StructType) -> DataFrame:
    """As ``mapInArrow``, which fails on column names with dots: ``function`` gets the columns of
    ``df`` in their order, under other names."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(function, schema)


def _computed(df, text, new, setup, kept):
    source = df.select(*map(quoted, kept), *([] if text in kept else [quoted(text).alias("text")]))
    at = kept.index(text) if text in kept else len(kept)
    return map_batches(source, _appender(at, kept, new, setup),
                       StructType([df.schema[c] for c in kept] + new.fields))


def _appender(text_at, kept, new, setup):
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in new.fields]
        compute = setup()
        for batch in batches:
            made = compute(batch.column(text_at))
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(kept)]
                + [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)],
                names=[*kept, *new.names])
    return run


class Cache(dict):
    """Results of a function of one argument; too many of them are forgotten and made anew."""

    def __init__(self, function, size: int):
        self.function, self.size = function, size

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.size:
            self.clear()
        self[key] = value
        return value


def as_bytes(texts) -> list:
    """UTF-8 bytes of every text of an Arrow array; null counts as empty."""
    import pyarrow as pa
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [t or b"" for t in texts.cast(kind).to_pylist()]


def fold(doc_id, folds: int):
    """Column: crc32 of the id as text, modulo ``folds`` (null id: as the empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def checksum_fold(doc_id: int, folds: int) -> int:
    """The same fold in plain Python."""
    return zlib.crc32(str(doc_id).encode()) % folds
