"""Document quality scores: ridge regression on random Fourier features, calibrated.

A text is reduced to a few statistics (length, word length, character classes, repetition).
Random Fourier features of the standardised statistics approximate a Gaussian kernel, so a
linear fit on them is a kernel ridge regression. Each partition adds up its part of the normal
equations, only those sums reach the driver, and isotonic regression on rows that the fit has
not seen turns raw scores into probabilities.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import append_columns, as_bytes, fold, free_name, quoted, read, score_columns

FEATURES = 256
RIDGE = 1e-3
SEED = 17
BINS = 500
KEEP = 0.7

# Labels of this fold (of four) are never learned from; another fold calibrates the scores.
FOLDS, HELD_OUT, CALIBRATION = 4, 2, 3

CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'-\"()",
    "mark": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t",
    "break": b"\r\n",
}


def statistics(text: bytes, classes) -> list[float]:
    """Shape of a text; an empty text has all statistics zero."""
    import numpy as np
    if not text:
        return [0.0] * (len(CLASSES) + 8)
    words = text.split()
    distinct = len(set(words))
    lines = text.split(b"\n")
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = counts @ classes / len(text)
    return [*np.sqrt(shares), float(np.sqrt(counts[128:].sum() / len(text))),
            float(np.log1p(len(text))), float(np.log1p(len(words))),
            (len(text) - len(words)) / (len(words) + 1) / 10,
            distinct / (len(words) + 1), len(set(lines)) / len(lines),
            float(np.log1p(len(words) / len(lines))),
            max(map(len, words), default=0) ** 0.5 / 10]


def _statistics_setup():
    import numpy as np
    classes = np.zeros((256, len(CLASSES)))
    for i, members in enumerate(CLASSES.values()):
        classes[list(members), i] = 1
    return lambda texts: [[statistics(t, classes) for t in as_bytes(texts)]]


class QualityModel:
    """Standardisation, random features, ridge weights and calibration; a few kilobytes."""

    def __init__(self, mean, deviation, seed: int = SEED, features: int = FEATURES):
        import numpy as np
        random = np.random.default_rng(seed)
        self.mean, self.deviation = np.array(mean), np.array(deviation)
        self.directions = random.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics):
        import numpy as np
        x = np.clip((np.asarray(statistics, float) - self.mean) / self.deviation, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, statistics):
        return self.features(statistics) @ self.weights

    def score(self, statistics):
        import numpy as np
        return np.clip(np.interp(self.raw(statistics), *self.steps), 0.0, 1.0)


def pool_adjacent(values, weights) -> list[float]:
    """Isotonic regression: the closest non-decreasing sequence under the weights."""
    blocks = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return [v for v, _, n in blocks for _ in range(n)]


def _rows(column):
    import numpy as np
    return np.array(column.to_pylist(), float)


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text") -> QualityModel:
    """Fit on the labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); several labels of one id are
    averaged, null labels and labels without a document are ignored. Without labels every
    document scores 0.5.
    """
    import numpy as np
    truth = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.avg("quality").alias("y")))
    measured = score_columns(docs.select("doc_id", text), text, "x array<double>",
                             _statistics_setup)
    known = (measured.join(truth, "doc_id").withColumn("fold", fold(F.col("doc_id"), FOLDS))
             .where(F.col("fold") != HELD_OUT).select("x", "y", "fold"))
    from fareflow.session import new_work_dir
    path = new_work_dir(docs.sparkSession, "quality-statistics")
    known.write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    width = len(CLASSES) + 8
    moments = known.agg(*(F.avg(F.col("x")[i]) for i in range(width)),
                        *(F.stddev_pop(F.col("x")[i]) for i in range(width))).first()
    if moments[0] is None:
        model = QualityModel([0.0] * width, [1.0] * width)
        model.weights[-1] = 0.5
        return model
    model = QualityModel(moments[:width], [d or 1.0 for d in moments[width:]])

    def equations(batches):
        import pyarrow as pa
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_rows(batch.column(0)))
                total += z.T @ np.column_stack([z, _rows(batch.column(1))])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                          pa.array(total.tolist())], names=["row", "sums"])
    sums = (known.where(F.col("fold") != CALIBRATION).select("x", "y")
            .mapInArrow(equations, "row int, sums array<double>")
            .select("row", F.posexplode("sums").alias("column", "v"))
            .groupBy("row", "column").agg(F.sum("v").alias("v"))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("column", "v"))).alias("s"))
            .select("row", "s.v").collect())
    system = np.array([v for _, v in sorted(sums)])
    if len(system):
        gram, target = system[:, :-1], system[:, -1]
        ridge = RIDGE * max(1.0, gram[-1, -1]) / FEATURES
        model.weights = np.linalg.solve(gram + ridge * np.eye(len(gram)), target)

    def binned(batches):
        import pyarrow as pa
        for batch in batches:
            raw = np.clip(model.raw(_rows(batch.column(0))), -1, 2) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.floor(np.asarray(raw, float) * BINS).astype("int32")),
                 batch.column(1)], names=["bin", "y"])
    seen = sorted(known.where(F.col("fold") == CALIBRATION).select("x", "y")
                  .mapInArrow(binned, "bin int, y double")
                  .groupBy("bin").agg(F.avg("y"), F.count("y")).collect())
    if seen:
        places, values, weights = zip(*seen)
        model.steps = ((np.array(places) + 0.5) / BINS, np.array(pool_adjacent(values, weights)))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep_text: bool = True, score: str = "score") -> DataFrame:
    """``docs`` with a column named by ``score``: 0 to 1, higher where good quality is likelier.

    Null texts score like empty ones. Rows are scored one by one from their text alone, so
    repeated rows get equal scores; an input column of that name is replaced.
    """
    def setup():
        measure = _statistics_setup()
        return lambda texts: [model.score(measure(texts)[0]) if len(texts) else []]
    add = append_columns if keep_text else score_columns
    return add(docs, text, f"{score} double", setup)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = KEEP) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    score = free_name(docs, "_score")
    scored = score_quality(docs, fit_quality_model(docs, labels), score=score)
    return scored.where(F.col(score) >= threshold).select(*map(quoted, docs.columns))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model, keep_text=False).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"))
