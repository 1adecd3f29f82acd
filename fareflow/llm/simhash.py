"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

Two 64-bit fingerprints that differ in at most four bits are cut into segments of 23, 23 and 18
bits. Leaving out the segment with most differences leaves two with at most two together. The
binary Golay code covers all 23-bit words within distance three, so two words at most two bits
apart always have a codeword within four bits of both (their midpoint's nearest one). Each
segment is therefore decoded to the indices of all codewords within four bits, about five, and
the pairs of indices of two segments are the keys under which a fingerprint is filed. Linked
fingerprints meet under some key, where their distance is checked.

Equal fingerprints are merged first, so copies cost nothing. Within a key, large groups are
searched from one member to the next and give a spanning tree instead of all their pairs.
"""

from itertools import combinations, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.columns import LOWER, as_bytes, free_name, quoted, read, score_columns
from fareflow.llm.components import connected_components, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
GENERATOR = 0b110001110101  # of the cyclic binary Golay code (23, 12)
DECODING_DISTANCE = 4

# About as many filed keys as one task sorts in memory, and the mean number per fingerprint.
KEYS_PER_TASK = 2_000_000
KEYS_PER_FINGERPRINT = 85

# Groups up to this size are compared pair by pair, all groups of a task at once.
SMALL_GROUP = 48


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; no words: zero."""
    import numpy as np
    from xxhash import xxh64_intdigest
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(line)][size - 1:]
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, 1 << 16):  # long texts: a part of the hashes at a time
        part = [line[a:b] for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])]
        hashes = np.fromiter(map(xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def _remainder(words):
    """Remainder of 23-bit words divided by the generator: zero for codewords."""
    import numpy as np
    words = np.array(words, np.int64)
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << bit - 11, 0)
    return words


def nearby_patterns():
    """For each remainder, the bit patterns (padded with -1) that turn a word with this remainder
    into a codeword within the decoding distance."""
    import numpy as np
    patterns = np.array([sum(1 << b for b in bits) for n in range(DECODING_DISTANCE + 1)
                         for bits in combinations(range(23), n)])
    remainders = _remainder(patterns)
    order = np.argsort(remainders, kind="stable")
    first = np.searchsorted(remainders[order], np.arange(2048))
    place = np.arange(len(order)) - first[remainders[order]]
    table = np.full((2048, place.max() + 1), -1, np.int64)
    table[remainders[order], place] = patterns[order]
    return table


def fuzzy_keys(fingerprints, patterns):
    """Keys of an array of unsigned fingerprints: (index into the array, key)."""
    import numpy as np
    indices = []
    for first, width in SEGMENTS:
        word = (fingerprints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        near = patterns[_remainder(word)]
        indices.append(np.where(near < 0, -1, (word[:, None] ^ near) >> 11))
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        a, b = indices[i][:, :, None], indices[j][:, None, :]
        row, x, y = np.nonzero((a >= 0) & (b >= 0))
        rows.append(row)
        keys.append(pair << 24 | indices[i][row, x] << 12 | indices[j][row, y])
    return np.concatenate(rows), np.concatenate(keys)


def links_within(keys, fingerprints, distance: int):
    """Links that connect all fingerprints of equal key within the distance of one another."""
    import numpy as np
    order = np.lexsort((fingerprints, keys))
    keys, fps = keys[order], fingerprints[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(keys)])
    found = [np.zeros((0, 2), np.uint64)]
    last = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    for step in range(1, SMALL_GROUP):
        at = at[at + step < last[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= distance]
        found.append(np.column_stack([fps[near], fps[near + step]]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        unseen, reached = fps[start:start + size], []
        while len(unseen):
            if reached:
                member = reached.pop()
            else:
                member, unseen = unseen[0], unseen[1:]
            near = np.bitwise_count(unseen ^ member) <= distance
            if near.any():
                new = unseen[near]
                found.append(np.column_stack([np.full(len(new), member), new]))
                reached.extend(new)
                unseen = unseen[~near]
    return np.unique(np.concatenate(found), axis=0)


def linked_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst): links that connect the same fingerprints as all pairs within the distance.

    ``distinct`` has one column ``fingerprint`` (long), each value once.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"the segments find differences of up to {MAX_DISTANCE} bits")

    def file(batches):
        import numpy as np
        import pyarrow as pa
        patterns = nearby_patterns()
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, keys = fuzzy_keys(values.view(np.uint64), patterns)
            for i in range(0, len(rows), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:i + 100_000].astype(np.int32)),
                     pa.array(values[rows[i:i + 100_000]])], names=["key", "fingerprint"])

    def meet(batches):
        import numpy as np
        import pyarrow as pa
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            keys, values = map(np.concatenate, zip(*parts))
            links = links_within(keys, values.view(np.uint64), distance).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()),
                                              pa.array(links[:, 1].copy())], names=["src", "dst"])

    tasks = 1 + distinct.count() * KEYS_PER_FINGERPRINT // KEYS_PER_TASK
    spread = max(tasks, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (distinct.mapInArrow(file, "key int, fingerprint long").repartition(spread, "key")
            .mapInArrow(meet, "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    The component id is the smallest doc_id that links lead to, the document's own included.
    Null texts and texts without words have fingerprint zero and are linked like others.
    Repeated rows are copies of one another; a null doc_id is never the smallest, so a group of
    such rows alone has a null component id. Other columns are ignored.
    """
    printed = stored(score_columns(
        docs.select("doc_id", text), text, "fingerprint long",
        lambda: lambda texts: [[(f ^ 1 << 63) - (1 << 63) for f in
                                (fingerprint(t, shingle_words) for t in as_bytes(texts))]]),
        "fingerprints")
    smallest = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                      "distinct-fingerprints")
    roots = stored(connected_components(
        linked_fingerprints(smallest.select("fingerprint"), distance)), "fingerprint-components")
    rooted = smallest.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return printed.join(rooted.join(least, "root").select("fingerprint", "component_id"),
                        "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``: the one with the smallest id.

    Rows without an id come last, and of rows with equal ids any one stays. So a table that was
    loaded twice keeps one copy of each text.
    """
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"),
                                   shingle_words, distance)
    ids = numbered.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
             .groupBy("component_id")
             .agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"))
             .select(F.col("first.row").alias(row)))
    return numbered.join(first, row, "left_semi").select(*map(quoted, docs.columns))


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")
