"""Remove long passages that earlier documents already hold, with prefix-partitioned suffix trees.

A passage repeats if ``WINDOW`` consecutive words of one document also stand in another. Finding
all such windows takes a suffix tree over all texts, which is built in parts:

1. Every window has an anchor, the run of ``ANCHOR`` words in it with the smallest hash. Equal
   windows have equal anchors, so windows whose anchor occurs in one document only are done. So are
   those inside a passage, where the text around the anchor is the same in all documents that have
   it: the smallest of these documents owns them. What is left lies at the ends of passages.
2. The words of a suffix up to the end of its anchor are its prefix. Suffixes whose prefixes end
   in the same anchor form a group. A group that would outgrow a task is dealt into pieces by the
   words that stand before the anchor, and each piece is grouped by the longer run of words that
   all of its windows share, up to the whole window.
3. Stretches that follow one another in a document form chains, cut where their hashes say so. Equal
   chains are merged before they move, so copies bring their text once. Each group then sorts its suffixes, which
   puts the leaves of its subtree in order. Neighbours that share ``WINDOW`` words or more hang below
   one deep internal node, and the smallest document below such a node owns the passage.
4. Every other document drops the words that the passage covers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import as_bytes, free_name, map_batches, quoted, read, without
from fareflow.llm.components import stored

WINDOW = 50
ANCHOR = 20
# Places that an anchor may have in a window.
PLACES = WINDOW - ANCHOR + 1
# Documents for each piece of an anchor's group. Each may add a stretch of its own with up to 31
# suffixes, on average about 6 KB, so a task holds about 60 MB.
LARGE_GROUP = 10_000

NO_ID = (1 << 63) - 1  # rows without an id come after all others
BASE = 0x9E3779B97F4A7C15


class Layout:
    """Words of a text on one line, and hashes of runs of words."""

    powers = inverse = None

    def __init__(self, text: bytes):
        import numpy as np
        self.words = text.split()
        self.line = b" ".join(self.words)
        raw = np.frombuffer(self.line, np.uint8)
        spaces = np.flatnonzero(raw == 32)
        self.starts = np.r_[0, spaces + 1]
        self.ends = np.r_[spaces, len(raw)]
        if len(self.words) >= WINDOW:
            self._grow(len(raw) + 1)
            values = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
            values ^= values >> np.uint64(32)
            self.sums = np.r_[np.uint64(0), np.cumsum(values * self.powers[:len(raw)])]

    @classmethod
    def _grow(cls, size: int) -> None:
        import numpy as np
        if cls.powers is None or len(cls.powers) < size:
            size = 1 << size.bit_length()
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))

    def hashes(self, first, last):
        """Hashes of the words from ``first`` to ``last`` (arrays, inclusive)."""
        import numpy as np
        start = self.starts[first]
        h = (self.sums[self.ends[last]] - self.sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0x94D049BB133111EB)
        return h ^ h >> np.uint64(29)

    def anchors(self):
        """Stretches of windows that share an anchor: first and last window, the word at which the
        anchor starts, and hashes of the anchor and of the text from first to last word."""
        import numpy as np
        if len(self.words) < WINDOW:
            return [np.zeros(0, np.int64)] * 5
        runs = np.arange(len(self.words) - ANCHOR + 1)
        hashes = self.hashes(runs, runs + ANCHOR - 1)
        view = np.lib.stride_tricks.sliding_window_view(hashes, PLACES)
        places = np.arange(len(view)) + view.argmin(axis=1)
        first = np.flatnonzero(np.r_[True, np.diff(places) > 0])
        last = np.r_[first[1:], len(places)] - 1
        around = self.hashes(first, last + WINDOW - 1).view(np.int64)
        return first, last, places[first], hashes[places[first]].view(np.int64), around

    def stretch(self, first: int, last: int) -> bytes:
        return self.line[self.starts[first]:self.ends[last]]


def _list_anchors(batches):
    import numpy as np
    import pyarrow as pa
    for batch in batches:
        ids, anchors, texts = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            *_, anchor, around = Layout(text).anchors()
            if len(anchor):
                around, at = np.unique(around, return_index=True)
                ids.append(np.full(len(at), doc))
                anchors.append(anchor[at])
                texts.append(around)
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in (anchors, texts, ids)],
                names=["anchor", "around", "id"])


def _pieces(place: int, first: int, last: int, pieces: int):
    """Deal the windows from ``first`` to ``last``, whose anchor starts at word ``place``,
    into at most ``pieces`` by the number of words before the anchor. For each piece: its first
    and last window, and the first and last word that any such window has."""
    width = -(-PLACES // pieces)
    for fewest in range(0, PLACES, width):
        most = min(fewest + width, PLACES) - 1
        low, high = max(first, place - most), min(last, place - fewest)
        if low <= high:
            yield low, high, place - fewest, place - most + WINDOW - 1


CHAINS = ("id long, version long, first int, windows array<int>, "
          "chain array<struct<key: long, stretch: binary, offsets: array<int>>>")
# Stretches in a chain on average.
CHAIN = 8


def _list_chains(batches):
    """For each document: one row with the repeated windows whose owner is known, and chains of the
    text around each other shared anchor, from the first word of the first window that has it to the
    last word of the last one; in several pieces for large groups."""
    import numpy as np
    import pyarrow as pa
    stretch = pa.struct([("key", pa.int64()), ("stretch", pa.binary()), ("offsets", pa.list_(pa.int32()))])
    schema = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("first", pa.int32()),
                        ("windows", pa.list_(pa.int32())), ("chain", pa.list_(stretch))])
    for batch in batches:
        rows = []
        for doc, version, text, shared in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                              as_bytes(batch.column(2)), batch.column(3).to_pylist()):
            layout = Layout(text)
            shared = {s["anchor"]: (s["pieces"], s["owner"]) for s in shared}
            found, known = [], []
            for first, last, place, anchor, _ in zip(*(c.tolist() for c in layout.anchors())):
                pieces, owner = shared.get(anchor, (None, None))
                if owner is not None:
                    if owner < doc:
                        known += range(first, last + 1)
                elif pieces:
                    found += _pieces(place, first, last, pieces)
            if known:
                rows.append((doc, version, None, known, None))
            if found:
                low, high, start, stop = np.array(found).T
                keys = layout.hashes(start, stop).view(np.int64).tolist()
                texts = layout.hashes(low, high + WINDOW - 1).tolist()
                seen, cut = {}, True
                for key, text, i, j in zip(keys, texts, low.tolist(), high.tolist()):
                    if text not in seen:  # words that go round in circles have few different stretches
                        if cut:
                            begin, chain = i, []
                            rows.append((doc, version, begin, None, chain))
                        seen[text] = begin, []
                        chain.append({"key": key, "stretch": layout.stretch(i, j + WINDOW - 1),
                                      "offsets": seen[text][1]})
                        cut = key % CHAIN == 0
                    seen[text][1].append(i - seen[text][0])
        for at in range(0, len(rows), 5_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 5_000]), schema)], schema=schema)


def owners_by_window(stretches: dict[bytes, tuple[int, int]]) -> list[tuple[bytes, list[int]]]:
    """The subtree of one group: for each stretch that shares a window with another document, the
    smallest document that holds each of its windows.

    ``stretches`` maps distinct stretches to the smallest and largest document they occur in.
    """
    if len(stretches) == 1 and all(low == high for low, high in stretches.values()):
        return []
    leaves, own = [], []
    for stretch, (low, _) in stretches.items():
        words, start = stretch.split(), 0
        end = len(b" ".join(words[:WINDOW]))
        own.append((stretch, [0] * (len(words) - WINDOW + 1)))
        for i in range(len(words) - WINDOW + 1):
            if i:
                start += len(words[i - 1]) + 1
                end += len(words[i + WINDOW - 1]) + 1
            leaves.append((stretch[start:], end - start, low, len(own) - 1, i))
    leaves.sort()
    node, top, owner = [], None, None

    def close():
        for _, _, _, of, window in node:
            own[of][1][window] = owner

    for leaf in leaves:
        suffix, deep, low = leaf[:3]
        if suffix[:deep] != top:  # below another deep node
            close()
            node, top, owner = [], suffix[:deep], low
        node.append(leaf)
        owner = min(owner, low)
    close()
    return own


def _grow_subtrees(batches):
    """Groups arrive one after another; each is held alone."""
    import pyarrow as pa

    def groups():
        held, current = {}, None
        for batch in batches:
            for key, stretch, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    if held:
                        yield current, held
                    held, current = {}, key
                old = held.get(stretch)
                held[stretch] = (min(low, old[0]), max(high, old[1])) if old else (low, high)
        if held:
            yield current, held

    def made(rows):
        key, stretch, owners = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(key, pa.int64()), pa.array(stretch, pa.binary()),
             pa.array(owners, pa.list_(pa.int64()))], names=["key", "stretch", "owners"])

    rows = []
    for key, held in groups():
        rows += [(key, stretch, owners) for stretch, owners in owners_by_window(held)]
        if len(rows) > 10_000:
            yield made(rows)
            rows = []
    if rows:
        yield made(rows)


def repeated_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """(id, version, windows): first words of the windows that a document of smaller id holds too.

    ``id`` is doc_id or, for null, a number above all ids; ``version`` is a hash of the text.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                        F.xxhash64(quoted(text)).alias("version"), quoted(text).alias("text"))
    anchors = stored(keyed.select("id", "text").mapInArrow(_list_anchors,
                                                           "anchor long, around long, id long"), "anchors")
    pieces = F.least(F.lit(PLACES), F.ceil(F.col("n") / LARGE_GROUP)).cast("int")
    shared = (anchors.groupBy("anchor")
              .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("id").alias("n"),
                   (F.min("around") == F.max("around")).alias("alike"))
              .where("low < high")
              .select("anchor", pieces.alias("pieces"), F.when(F.col("alike"), F.col("low")).alias("owner")))
    by_doc = (anchors.join(shared, "anchor").groupBy("id")
              .agg(F.collect_set(F.struct("anchor", "pieces", "owner")).alias("shared")))
    chains = stored(
        keyed.join(by_doc, "id").select("id", "version", "text", "shared")
        .mapInArrow(_list_chains, CHAINS).withColumn("same", F.xxhash64("chain")), "chains")
    ends = chains.where("chain is not null")
    stretches = stored(
        ends.groupBy("same").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.first("chain").alias("chain"))
        .select("same", "low", "high", F.inline("chain")).withColumn("content", F.xxhash64("stretch")), "stretches")
    owners = (stretches.groupBy("key", "stretch").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .repartition("key").sortWithinPartitions("key")
              .mapInArrow(_grow_subtrees, "key long, stretch binary, owners array<long>")
              .select("key", F.xxhash64("stretch").alias("content"), "owners"))
    told = (stretches.select("same", "key", "content", "offsets").join(owners, ["key", "content"])
            .groupBy("same").agg(F.collect_list(F.struct("offsets", "owners")).alias("told")))
    found = (ends.select("same", "id", "version", "first").join(told, "same")
             .select("id", "version", F.expr(
                 "flatten(transform(told, t -> flatten(transform(t.offsets, at -> filter(transform("
                 "t.owners, (o, i) -> if(o < id, first + at + i, null)), i -> i is not null)))))")
                 .alias("windows"))
             .where(F.size("windows") > 0))
    return (found.unionByName(chains.where("chain is null").select("id", "version", "windows"))
            .groupBy("id", "version").agg(F.flatten(F.collect_list("windows")).alias("windows")))


def _trim(docs: DataFrame, text: str, fields: str, result) -> DataFrame:
    """``docs`` with columns made by ``result(text, words, kept words)`` in place of the text."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType
    new = StructType.fromDDL(fields)
    kept = without(docs, [*new.names, text])
    own_text, own_id, version, windows = (free_name(docs, n) for n in ("_text", "_id", "_version", "_windows"))
    found = stored(repeated_windows(docs, text), "repeated-windows").select(
        F.col("id").alias(own_id), F.col("version").alias(version), F.col("windows").alias(windows))
    source = (docs.select(*map(quoted, kept), quoted(text).alias(own_text),
                          F.coalesce("doc_id", F.lit(NO_ID)).alias(own_id),
                          F.xxhash64(quoted(text)).alias(version))
              .join(found, [own_id, version], "left").select(*map(quoted, [*kept, own_text, windows])))
    types = [to_arrow_type(f.dataType) for f in new.fields]

    def trim(batches):
        import numpy as np
        for batch in batches:
            rows = []
            for t, gone in zip(as_bytes(batch.column(len(kept))), batch.column(len(kept) + 1)):
                words = left = t.split()
                if gone.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(gone.values.to_numpy())
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + WINDOW, -1)
                    left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append(result(t, words, left))
            made = zip(*rows) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *(pa.array(x, k) for x, k in zip(made, types))],
                names=[*kept, *new.names])
    return map_batches(source, trim, StructType([docs.schema[c] for c in kept] + new.fields))


def drop_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` whose texts lack the passages that documents of smaller id hold.

    A text that loses words keeps the others with one space between them; other texts stay as
    they are, and a null text becomes empty. Documents that share an id never remove each
    other's passages; rows without an id count as larger than all others.
    """
    return _trim(docs, text, f"`{text}` string",
                 lambda t, words, left: ((t if len(left) == len(words) else b" ".join(left)).decode(),)
                 ).select(*map(quoted, docs.columns))


def repeat_digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """As ``drop_repeats``, with word counts and the digest of the kept words instead of texts; input
    columns called like the new ones are replaced."""
    from hashlib import sha256
    return _trim(docs, text, "n_words long, n_removed long, kept_sha256 string",
                 lambda t, words, left: (len(words), len(words) - len(left),
                                         sha256(b" ".join(left)).hexdigest()))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses to passages of earlier documents."""
    return repeat_digests(read(spark, data_dir, "documents").select("doc_id", "text"))
