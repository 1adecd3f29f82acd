"""Language-model scores of texts by context-tree weighting.

Every byte is eight binary decisions, each with Krichevsky-Trofimov estimates of its own in the
contexts of zero to ``DEPTH`` preceding bytes. Context-tree weighting mixes the depths: a context
weighs its own estimate against those of its longer contexts by how well either codes the
training texts. Training needs only counts of short byte sequences, and every context that was
seen takes part, so the model grows with its training texts.

The counts and the scores that follow from them are tables. Contexts that share their nearest two
bytes are weighed together in one task; only the estimates above them, a fixed number, are held in
one place. Scores of frequent sequences go to every task that reads texts, rarer ones are joined.

Beside this score stands a plain unigram score of the text's words. Counts of frequent words,
again a bounded number, go to every task; rarer words are joined with the full table of counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import LOWER, as_bytes, fold, quoted, read, score_columns, without
from fareflow.llm.components import stored

FOLDS, HELD_OUT = 7, 2
DEPTH = 5
# A word is frequent if it makes up at least one in this many training tokens.
MAX_FREQUENT = 1 << 21
# Bits of the place that a frequent sequence takes in the table held by every task.
PLACE_BITS = 22
# Counts held in a task before they are passed on.
HELD_COUNTS = 300_000
# Bytes of text whose sequences are counted together.
HELD_BYTES = 2_000_000

TEXT_END = b"\xff"  # no UTF-8 text holds this byte
WORD_END = b""      # the token that ends every text


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


def _padded(text: bytes):
    """Bytes of a lower-case text and its end, after as many zeros as a context has bytes."""
    import numpy as np
    return np.frombuffer(b"\0" * DEPTH + text.translate(LOWER) + TEXT_END, np.uint8)


def _sequences(text: bytes):
    """For each byte, one number of the bytes before it (nearest first) and the byte itself."""
    import numpy as np
    padded = _padded(text).astype(np.uint64)
    code = padded[DEPTH - 1:-1]
    for back in range(2, DEPTH + 1):
        code = code << np.uint64(8) | padded[DEPTH - back:-back]
    return code << np.uint64(8) | padded[DEPTH:]


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(word, sequence, n): counts of words (with one end per text) or of a byte and those
    before it. Rows of one key come from several tasks and still have to be added up."""
    def count(batches):
        from collections import Counter

        import numpy as np
        import pyarrow as pa

        def rows(words, sequences, counts):
            none = pa.nulls(len(counts), pa.int64() if sequences is None else pa.binary())
            columns = [pa.array(words, pa.binary()), none] if sequences is None else [none, sequences]
            for at in range(0, len(counts), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [c.slice(at, 50_000) for c in (*columns, pa.array(counts, pa.int64()))],
                    names=["word", "sequence", "n"])

        def added(parts):
            keys, counts = map(np.concatenate, zip(*parts))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            return keys[first], np.add.reduceat(counts[order], first)

        words, raw, waiting, parts = Counter(), [], 0, []
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                words.update(words_of(text))
                words[WORD_END] += 1
                raw.append(_sequences(text))
                waiting += len(raw[-1])
                if waiting > HELD_BYTES:
                    parts.append(np.unique(np.concatenate(raw), return_counts=True))
                    raw, waiting = [], 0
                    if sum(len(keys) for keys, _ in parts) > 4 * HELD_COUNTS:
                        keys, counts = added(parts)
                        yield from rows(None, pa.array(keys.astype(np.int64)), counts)
                        parts = []
                if len(words) > HELD_COUNTS:
                    yield from rows(list(words), None, list(words.values()))
                    words.clear()
        if raw:
            parts.append(np.unique(np.concatenate(raw), return_counts=True))
        if parts:
            keys, counts = added(parts)
            yield from rows(None, pa.array(keys.astype(np.int64)), counts)
        yield from rows(list(words), None, list(words.values()))
    return texts.mapInArrow(count, "word binary, sequence long, n long")


def _log_gamma(x):
    """Logarithm of the gamma function for arrays of numbers from 0.5 on."""
    import numpy as np
    product = np.ones_like(x)
    for i in range(7):
        product = product * (x + i)
    y = x + 7
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi)
            + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
            - np.log(product))


def _coded(zeros, ones):
    """Log probability of so many zeros and ones under the Krichevsky-Trofimov estimate."""
    import numpy as np
    seen = np.flatnonzero(zeros + ones)
    zeros, ones, out = zeros[seen], ones[seen], np.zeros(len(zeros))
    alone = (zeros + ones) == 1
    out[seen[alone]] = -np.log(2)
    seen, zeros, ones = seen[~alone], zeros[~alone], ones[~alone]
    out[seen] = (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
                 - _log_gamma(zeros + ones + 1) - np.log(np.pi))
    return out


def _weighed(zeros, ones, split):
    """Estimates of a one, their weights against longer contexts, and mixed log probabilities.
    ``split`` is the log probability under the longer contexts."""
    import numpy as np
    block = _coded(zeros, ones)
    return ((ones + 0.5) / (zeros + ones + 1),
            1 / (1 + np.exp(np.clip(split - block, -700, 700))),
            np.logaddexp(block, split) - np.log(2))


def _shorter(keys):
    """Keys (context and decision) without the farthest byte of their contexts."""
    return keys >> 16 << 8 | keys & 255


class Decisions:
    """One of the eight decisions of each sequence, in its contexts of ``DEPTH`` to two bytes.

    Sequences are sorted and hold all that were seen after the same two bytes.
    """

    def __init__(self, sequences, counts, bit: int):
        import numpy as np
        byte = sequences & 255
        keys = sequences >> 8 << 8 | 1 << bit | byte >> 8 - bit
        first = np.r_[True, keys[1:] != keys[:-1]]
        self.one = (byte >> 7 - bit & 1).astype(bool)
        self.place = np.cumsum(first) - 1
        keys = keys[first]
        zeros = np.bincount(self.place, counts * ~self.one, len(keys))
        ones = np.bincount(self.place, counts * self.one, len(keys))
        self.longest = (ones + 0.5) / (zeros + ones + 1)
        coded = _coded(zeros, ones)
        self.levels = []
        for _ in range(2, DEPTH):
            keys, above = np.unique(_shorter(keys), return_inverse=True)
            zeros, ones, split = (np.bincount(above, x, len(keys)) for x in (zeros, ones, coded))
            one, own, coded = _weighed(zeros, ones, split)
            self.levels.append((above, one, own))
        self.above, self.sums = _shorter(keys), (zeros, ones, coded)

    def scores(self, mixed, left):
        """Log10 probability of each sequence's decision, given the mixture of shorter contexts
        and the weight they leave."""
        import numpy as np
        mixed, left = mixed[self.above], left[self.above]
        for above, one, own in reversed(self.levels):
            mixed, left = (mixed + left * own * one)[above], (left * (1 - own))[above]
        one = (mixed + left * self.longest)[self.place]
        return np.log10(np.where(self.one, one, 1 - one))


def _by_context(sequences: DataFrame) -> DataFrame:
    return (sequences.select("sequence", "n")
            .repartition(F.shiftrightunsigned("sequence", 8 * (DEPTH - 1)))
            .sortWithinPartitions("sequence"))


def _whole_contexts(batches):
    """Sorted sequences and counts in parts that keep those after the same two bytes together."""
    import numpy as np
    parts, waiting, enough = [], 0, HELD_COUNTS
    for batch in batches:
        parts.append([c.to_numpy() for c in batch.columns])
        waiting += batch.num_rows
        if waiting > enough:
            sequences, counts = map(np.concatenate, zip(*parts))
            shared = 8 * (DEPTH - 1)
            cut = np.searchsorted(sequences, sequences[-1] >> shared << shared)
            if cut:
                yield sequences[:cut], counts[:cut]
            parts, waiting = [[sequences[cut:], counts[cut:]]], len(sequences) - cut
            enough = HELD_COUNTS + 2 * waiting
    if waiting:
        yield tuple(map(np.concatenate, zip(*parts)))


def train_context_tree(sequences: DataFrame) -> tuple:
    """Fit on counts (sequence, n), each sequence once: for each decision after each byte, the
    mixture of the contexts of no and one byte, and the weight left to longer ones."""
    import numpy as np

    def add_up(batches):
        import pyarrow as pa
        sums = np.zeros((3, 1 << 16))
        for codes, counts in _whole_contexts(batches):
            for bit in range(8):
                decisions = Decisions(codes, counts, bit)
                for total, part in zip(sums, decisions.sums):
                    total += np.bincount(decisions.above, part, len(total))
        keys = np.flatnonzero(sums[0] + sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(x[keys]) for x in sums)],
                                         names=["key", "zeros", "ones", "coded"])

    found = (_by_context(sequences).mapInArrow(
                add_up, "key long, zeros double, ones double, coded double")
             .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "coded"))).toArrow())
    sums = np.zeros((3, 1 << 16))
    for total, name in zip(sums, ("zeros", "ones", "coded")):
        total[found.column("key").to_numpy()] = found.column(name).to_numpy()
    one, own, coded = (x.reshape(256, 256) for x in _weighed(*sums))
    zeros, ones, _ = sums.reshape(3, 256, 256).sum(axis=1)
    first, weight, _ = _weighed(zeros, ones, coded.sum(axis=0))
    return ((weight * first + (1 - weight) * own * one).ravel(),
            ((1 - weight) * (1 - own)).ravel())


def sequence_scores(sequences: DataFrame, tree: tuple) -> DataFrame:
    """(sequence, n, score): log10 probability of each sequence's last byte after the others.

    ``sequences`` holds all counts that ``tree`` was fitted on; sequences that were never seen
    may be added with a count of zero.
    """
    def score(batches):
        import pyarrow as pa
        for codes, counts in _whole_contexts(batches):
            scores = sum(Decisions(codes, counts, bit).scores(*tree) for bit in range(8))
            for at in range(0, len(codes), 50_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[at:at + 50_000]) for x in (codes, counts, scores)],
                    names=["sequence", "n", "score"])
    return _by_context(sequences).mapInArrow(score, "sequence long, n long, score double")


class FrequentScores:
    """Scores of frequent sequences, each at a place computed from the sequence. Where several
    would take the same place the most frequent has it.

    A sequence is permuted first, so that its place and 26 more bits say which one it is.
    """

    def __init__(self, scores: DataFrame):
        total = scores.agg(F.sum("n")).first()[0] or 0
        often = scores.where(F.col("n") * MAX_FREQUENT >= total).toArrow().sort_by("n")
        self.fill(often.column("sequence").to_numpy(), often.column("score").to_numpy())

    def fill(self, sequences, scores):
        """Hold these scores; they come in ascending order of frequency."""
        import numpy as np
        self.rest = np.full(1 << PLACE_BITS, np.iinfo(np.uint32).max, np.uint32)
        self.scores = np.zeros(1 << PLACE_BITS)
        places, rest = self._places(sequences.astype(np.uint64))
        self.rest[places] = rest
        won = self.rest[places] == rest
        self.scores[places[won]] = scores[won]

    @staticmethod
    def _places(sequences):
        """Place and remaining bits: an odd factor permutes the numbers of ``DEPTH + 1`` bytes."""
        import numpy as np
        bits = 8 * (DEPTH + 1)
        mixed = sequences * np.uint64(0x9E3779B97F4A7C15) & np.uint64((1 << bits) - 1)
        rest = bits - PLACE_BITS
        return ((mixed >> np.uint64(rest)).astype(np.int64),
                (mixed & np.uint64((1 << rest) - 1)).astype(np.uint32))

    def score(self, text: bytes) -> tuple:
        """Sum of the scores held here, and the sequences of all other bytes."""
        import numpy as np
        sequences = _sequences(text)
        places, rest = self._places(sequences)
        held = self.rest[places] == rest
        return float(self.scores[places[held]].sum()), sequences[~held].astype(np.int64)


def word_logs(words: list, logs: dict) -> tuple:
    """Of a text's words: how many have a logarithm in ``logs``, the sum of these, and counts of all
    other words. No logarithm in ``logs`` is zero."""
    from collections import Counter
    from itertools import compress, repeat
    from operator import not_
    found = list(map(logs.get, words, repeat(0.0)))
    rare = Counter(compress(words, map(not_, found)))
    return len(words) - rare.total(), float(sum(found)), rare


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text column, with ``score`` (log10 probability under the context
    tree), ``bits_per_byte``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``
    (log10 probability under smoothed word counts).

    Both models learn from the texts of ``training``; without any, the context tree gives every
    byte the same probability and the base score is zero. Null texts are
    empty, and an empty text still has its end as one token. Repeated rows count repeatedly in
    training and each get their scores. Input columns called like the new ones are replaced.
    """
    # Under other names, no column meets one that is needed on the way.
    kept = without(docs, [text, "score", "bits_per_byte", "n_tokens", "n_known", "train_tokens", "base_score"])
    docs = docs.select(*(quoted(c).alias(f"column_{i}") for i, c in enumerate(kept)), quoted(text).alias("text"))
    counted = stored(corpus_counts(training.select(quoted(text))), "corpus-counts")
    sequences = stored(counted.where("sequence is not null").groupBy("sequence")
                       .agg(F.sum("n").alias("n")), "sequence-counts")
    tree = train_context_tree(sequences)
    scores = stored(sequence_scores(sequences, tree), "sequence-scores")
    held = FrequentScores(scores)
    words = stored(counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")),
                   "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    often = words.where(F.col("n") * MAX_FREQUENT >= tokens).toArrow()
    frequent = dict(zip(often.column("word").to_pylist(), often.column("n").to_pylist()))

    def setup():
        import math
        logs = {w: math.log10(n + 1) for w, n in frequent.items()}

        def compute(texts):
            out = []
            for t in as_bytes(texts):
                own = words_of(t)
                own.append(WORD_END)
                value, others = held.score(t)
                known, log, rare = word_logs(own, logs)
                out.append((value, len(t) + 1, len(own), known, log, others, list(rare), list(rare.values())))
            return list(zip(*out)) or [[]] * 8
        return compute

    partial = stored(score_columns(
        docs, "text", "score double, bits_per_byte double, n_tokens long, n_known long, "
                    "base_score double, _sequences array<long>, _words array<binary>, "
                    "_counts array<long>", setup)
        .withColumn("_row", F.monotonically_increasing_id()), "partial-scores")
    rare = (partial.select("_row", F.explode(F.arrays_zip("_words", "_counts")).alias("r"))
            .select("_row", F.col("r._words").alias("word"), F.col("r._counts").alias("times"))
            .join(words, "word")
            .groupBy("_row").agg(F.sum("times").alias("_known"),
                                 F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_log")))
    # Sequences never seen in training are weighed once it is known which ones occur.
    joined = stored(partial.select("_row", F.explode("_sequences").alias("sequence"))
                    .join(scores.select("sequence", F.col("score").alias("s")), "sequence", "left")
                    .groupBy("_row").agg(F.sum("s").alias("_seen"), F.collect_list(
                        F.when(F.col("s").isNull(), F.col("sequence"))).alias("_new")),
                    "joined-scores")
    new = joined.select("_row", F.explode("_new").alias("sequence"))
    new_scores = sequence_scores(sequences.unionByName(
        new.select("sequence", F.lit(0).cast("long").alias("n")).distinct()), tree).where("n = 0")
    unseen = (new.join(new_scores, "sequence").groupBy("_row").agg(F.sum("score").alias("_unseen")))
    return (partial.drop("_words", "_counts", "_sequences").join(rare, "_row", "left")
            .join(joined.drop("_new"), "_row", "left").join(unseen, "_row", "left")
            .withColumn("score", F.col("score") + F.coalesce("_seen", F.lit(0.0))
                        + F.coalesce("_unseen", F.lit(0.0)))
            # Until here the column holds the number of bytes, with the text's end.
            .withColumn("bits_per_byte", -F.col("score") * F.log2(F.lit(10.0)) / F.col("bits_per_byte"))
            .withColumn("n_known", F.col("n_known") + F.coalesce("_known", F.lit(0)))
            .withColumn("train_tokens", F.lit(tokens).cast("long"))
            .withColumn("base_score", F.col("base_score") + F.coalesce("_log", F.lit(0.0))
                        - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1))))
            .select(*(F.col(f"column_{i}").alias(c) for i, c in enumerate(kept)), "score", "bits_per_byte",
                    "n_tokens", "n_known", "train_tokens", "base_score"))


def context_tree_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by models that never saw the held-out fold."""
    docs = (read(spark, data_dir, "documents")
            .select("doc_id", "text", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")))
    return score_texts(docs, docs.where("not held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
