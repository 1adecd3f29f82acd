"""Find benchmark passages in a corpus with a prefix-filtered join.

A document holds a benchmark window (ten consecutive words of an item, or a whole shorter item)
only if it holds the window's rarest word. So words are ordered by their count in the corpus,
each window is indexed under its rarest word alone, and a document word found in that index
proposes an alignment. Alignments whose window would start before the document or end after it
are dropped, and the others are verified word by word.

The index of one block of items is sent to every task. Blocks have a fixed size, so a larger
benchmark means more blocks in the same scan, never a larger index.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import append_columns, as_bytes, quoted, read, without
from fareflow.llm.license_scan import ONLY_WORDS

WINDOW = 10
BLOCK_BYTES = 4 << 20

SPANS = "array<struct<start: long, end: long>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: digits, a-z and all characters beyond ASCII."""
    return text.translate(ONLY_WORDS).split()


class PassageIndex:
    """Windows of one block of items, each under its rarest word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], counts: dict[bytes, int],
                 window: int):
        self.items = items
        self.window = window
        self.rarest: dict[bytes, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(items):
            size = min(window, len(words))
            places = {min(range(i, i + size), key=lambda j: (counts.get(words[j], 0), words[j], j))
                      for i in range(len(words) - size + 1)} if words else set()
            for place in places:
                self.rarest.setdefault(words[place], []).append((k, place))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Disjoint spans covered by windows, and the ids of the items they come from."""
        spans, ids = [], set()
        rarest = self.rarest
        for at in [i for i, w in enumerate(words) if w in rarest]:
            for k, place in rarest[words[at]]:
                name, item = self.items[k]
                size = min(self.window, len(item))
                room_left = min(at, place, size - 1)
                room_right = min(len(words) - at, len(item) - place, size)
                if room_left + room_right < size:
                    continue
                left = 0
                while left < room_left and words[at - left - 1] == item[place - left - 1]:
                    left += 1
                right = 1
                while right < room_right and words[at + right] == item[place + right]:
                    right += 1
                if left + right >= size:
                    spans.append((at - left, at + right))
                    ids.add(name)
        return merged(spans), ids


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def corpus_counts(texts: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all texts (one row per word and task moves)."""
    def count(batches):
        from collections import Counter

        import pyarrow as pa
        total = Counter()
        for batch in batches:
            for t in as_bytes(batch.column(0)):
                total.update(filter(wanted.__contains__, words_of(t)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
            names=["word", "n"])
    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(w): n for w, n in counted.collect()}


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word ranges covered by benchmark windows) and
    ``hit_items`` (ids, as sorted text, of the items they come from).

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts have no words and match
    nothing, on either side; repeated items count once per id, repeated documents each get
    their result, and an empty benchmark leaves every document clean. Input columns called
    like the new ones are replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = docs.select(*map(quoted, without(docs, ["hit_spans", "hit_items", "n_words"])),
                      F.expr(f"cast(array() as {SPANS})").alias("hit_spans"),
                      F.expr("cast(array() as array<string>)").alias("hit_items"))
    for block in range(blocks):
        held = [(r["id"], words_of(r["text"].encode())) for r in
                items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]
        wanted = {w for _, words in held for w in words}
        index = PassageIndex(held, corpus_counts(docs.select(text), wanted), window)
        out = append_columns(out, text, f"n_words long, _spans {SPANS}, _items array<string>",
                             lambda index=index: _finder(index))
        out = (out.withColumn("hit_spans", F.concat("hit_spans", "_spans"))
               .withColumn("hit_items", F.concat("hit_items", "_items")).drop("_spans", "_items"))
    return out.withColumn("hit_items", F.array_sort(F.array_distinct("hit_items")))


def _finder(index):
    def compute(texts):
        sizes, spans, items = [], [], []
        for t in as_bytes(texts):
            words = words_of(t)
            found, ids = index.find(words)
            sizes.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in found])
            items.append(sorted(ids))
        return sizes, spans, items
    return compute


# Words in the union of spans: sorted by start, each adds what lies beyond the furthest end.
COVERED = """aggregate(array_sort(hit_spans), named_struct('n', 0L, 'reached', 0L),
    (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(s.start, a.reached)),
                           'reached', greatest(a.reached, s.end)), a -> a.n)"""


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    # Under other names, no column is replaced by one of the search.
    names = ["text" if c.lower() == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    found = find_passages(docs.toDF(*names), benchmark, window)
    return found.where(F.size("hit_spans") == 0).select(*names).toDF(*docs.columns)


def decontaminate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, verdict."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read(spark, data_dir, "benchmark")).selectExpr(
        "doc_id", "n_words", f"{COVERED} n_hit", "cast(size(hit_items) as long) n_items",
        "sha2(array_join(hit_items, ','), 256) items_sha256", "size(hit_spans) > 0 contaminated")
