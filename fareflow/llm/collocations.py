"""Phrases that occur more often than their parts would make them, found with exact counts.

Counts come from counting quotient filters, phrase length by phrase length:

1. Texts become blocks of word codes. Buckets of words add up their counts and tell the blocks which
   words reach the least count. All others are breaks, since no phrase that counts can hold one.
2. A phrase is packed as two numbers: that of its words without the last and that of its words
   without the first. Both parts must be frequent themselves. An invertible permutation of this key
   spreads the phrases evenly. Its leading bits, the quotient, name a bucket; the remainder is kept
   whole, so different phrases never share a counter.
3. Each block sends each bucket its sorted remainders with their counts. A bucket merges them, numbers
   the phrases that reach the least count, and tells the blocks which of theirs these are. From these
   numbers the blocks pack the phrases that are one word longer.
4. Undoing the permutation gives a frequent phrase its parts back, and with them its words and the
   counts of all its parts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.columns import as_bytes, read
from fareflow.llm.components import stored

# Words of a block, and how many blocks one task holds at once.
BLOCK_WORDS = 1 << 20
TASK_BLOCKS = 8
# Bytes of text that are split at once.
SLICE_BYTES = 1 << 22
# Counters of a bucket on average, at most: at least that many words stand behind them.
BUCKET_WORDS = 1 << 20

BREAK = b","
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _kind(bits: int) -> str:
    """Numpy type of unsigned numbers of so many bits."""
    return "<u4" if bits <= 32 else "<u8"


def _byte_table() -> bytes:
    """A-Z in lower case, tabs as spaces, and each character that ends a piece as ``BREAK``."""
    table = bytearray(range(256))
    for b in range(65, 91):
        table[b] = b + 32
    table[9] = 32
    for b in b".,;:!?\n\x0b\x0c\r":
        table[b] = BREAK[0]
    return bytes(table)


def _encode_blocks(batches):
    """Word codes of the texts of each language, with a break (0) between pieces and texts."""
    from collections import defaultdict

    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext
    table, number = _byte_table(), TaskContext.get().partitionId() << 32
    held, size = {}, 0

    def codes_of_language():
        codes = defaultdict()
        codes.default_factory = codes.__len__
        codes[BREAK]
        return codes, []

    def blocks():
        nonlocal number
        for lang, (codes, parts) in held.items():
            joined = np.concatenate(parts)
            counts = np.bincount(joined, minlength=len(codes))[1:]
            number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([lang], pa.string()),
                 pa.array([joined.tobytes()], pa.binary()),
                 pa.array([[w.decode() for w in codes][1:]], pa.list_(pa.string())),
                 pa.array([counts], pa.list_(pa.int64()))],
                names=["block", "lang", "codes", "words", "counts"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            text = text.translate(table)
            at = 0
            while at < len(text):
                end = text.find(b" ", at + SLICE_BYTES)
                end = len(text) if end < 0 else end
                words = text[at:end].replace(BREAK, b" , ").split()
                if lang not in held:
                    held[lang] = codes_of_language()
                codes, parts = held[lang]
                parts.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                size += len(words)
                at = end
            if lang in held:
                held[lang][1].append(np.zeros(1, np.int32))
            if size >= BLOCK_WORDS:
                yield from blocks()
                held, size = {}, 0
    yield from blocks()


def _permute(before, after, half: int):
    """Two numbers of ``half`` bits each, mixed so that ``_restore`` gives them back."""
    high = before ^ _mix(after, half, 0)
    return high, after ^ _mix(high, half, 1)


def _restore(high, low, half: int):
    after = low ^ _mix(high, half, 1)
    return high ^ _mix(after, half, 0), after


def _mix(x, half: int, step: int):
    import numpy as np
    x = (x + np.uint64(1)) * np.uint64(FACTORS[step])
    x ^= x >> np.uint64(29)
    return (x * np.uint64(FACTORS[1 - step])) >> np.uint64(64 - half)


class _Filter:
    """The counting quotient filter of one block: its distinct phrases, sorted by permuted key.

    ``numbers`` has the number of the frequent phrase that starts at each place, or 0. ``places``
    are the starts of phrases one word longer, grouped by phrase; group ``i`` begins at ``first[i]``.
    """

    def __init__(self, numbers, half: int, quotient_bits: int):
        import numpy as np
        places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        high, low = _permute(*(numbers[p].astype(np.uint64) for p in (places, places + 1)), half)
        if 2 * half <= 64:
            order = np.argsort(high << np.uint64(half) | low)
        else:
            order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(order), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        self.places, self.first = places[order], np.flatnonzero(new)
        self.counts = np.diff(np.r_[self.first, len(order)])
        high, low = high[self.first], low[self.first]
        rest = np.uint64(half - quotient_bits)
        self.quotients = (high >> rest).astype(np.int64)
        self.remainders = (high & np.uint64((1 << int(rest)) - 1)) << np.uint64(half) | low


def _count(half: int, quotient_bits: int):
    """Each block's filter, one row for each quotient it has."""
    kind = _kind(2 * half - quotient_bits)

    def run(batches):
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = _Filter(np.frombuffer(numbers.as_buffer(), _kind(half)), half, quotient_bits)
                if not len(found.first):
                    continue
                cuts = np.flatnonzero(np.diff(found.quotients)) + 1
                starts, ends = np.r_[0, cuts], np.r_[cuts, len(found.first)]
                remainders, counts = found.remainders.astype(kind), found.counts.astype("<u4")
                spans = list(zip(starts.tolist(), ends.tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.quotients[starts]), pa.array(np.full(len(starts), block)),
                     pa.array([remainders[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())],
                    names=["quotient", "block", "remainders", "counts"])
    return run


def _answers(blocks, sizes, entries, numbers):
    """For each block: those of its entries that got a number. Entries stand block after block."""
    import numpy as np
    ends = np.cumsum(sizes)
    for block, start, end in zip(blocks.tolist(), (ends - sizes).tolist(), ends.tolist()):
        told = start + np.flatnonzero(numbers[start:end])
        if len(told):
            yield {"block": block, "entries": entries[told].astype("<u4").tobytes(),
                   "numbers": numbers[told].tobytes()}


DEALT_WORDS = "quotient long, block long, codes binary, words array<string>, counts binary"
MERGED_WORDS = "block long, entries binary, numbers binary, words array<string>, counts binary, largest long"


def _deal_words(quotient_bits: int):
    """Each block's distinct words, with their language, one row for each bucket of words."""
    def run(batches):
        from zlib import crc32

        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for block, lang, words, counts in zip(*(batch.column(i) for i in range(4))):
                if not len(words):
                    continue
                words = np.array([f"{lang}\t{w}" for w in words.values.to_pylist()], object)
                buckets = np.fromiter((crc32(w.encode()) for w in words), np.int64, len(words)) \
                    & (1 << quotient_bits) - 1
                order = np.argsort(buckets, kind="stable")
                counts = counts.values.to_numpy()[order].astype("<u4")
                found, starts = np.unique(buckets[order], return_index=True)
                spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(order)]))
                codes = (order + 1).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), block.as_py())),
                     pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([words[order[a:b]] for a, b in spans], pa.list_(pa.string())),
                     pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())],
                    names=["quotient", "block", "codes", "words", "counts"])
    return run


def _merge_words(quotient_bits: int, least: int):
    """Add up a bucket's words. The row without a block lists the frequent ones; each other row tells
    a block which of its codes they are."""
    def run(table):
        import numpy as np
        import pyarrow as pa
        schema = pa.schema([("block", pa.int64()), ("entries", pa.binary()), ("numbers", pa.binary()),
                            ("words", pa.list_(pa.string())), ("counts", pa.binary()), ("largest", pa.int64())])
        quotient = table["quotient"][0].as_py()
        codes = [np.frombuffer(c.as_buffer(), "<u4") for c in table["codes"]]
        counts = np.concatenate([np.frombuffer(c.as_buffer(), "<u4") for c in table["counts"]])
        words = pa.concat_arrays([c.flatten() for c in table["words"].chunks]).dictionary_encode()
        place = words.indices.to_numpy()
        order = np.argsort(place, kind="stable")
        first = np.searchsorted(place[order], np.arange(len(words.dictionary)))
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        frequent = np.flatnonzero(totals >= least)
        if not len(frequent):
            return schema.empty_table()
        numbers = np.zeros(len(totals), np.uint64)
        numbers[frequent] = (np.arange(len(frequent), dtype=np.uint64) << np.uint64(quotient_bits)) \
            + np.uint64(quotient + 1)
        rows = list(_answers(table["block"].to_numpy(), np.array([len(c) for c in codes]),
                             np.concatenate(codes), numbers[place]))
        rows.append({"numbers": numbers[frequent].tobytes(), "counts": totals[frequent].tobytes(),
                     "words": words.dictionary.take(pa.array(frequent)).to_pylist(),
                     "largest": int(numbers.max())})
        return pa.Table.from_pylist(rows, schema=schema)
    return run


def _list_words(batches):
    import numpy as np
    import pyarrow as pa
    for batch in batches:
        for words, numbers, counts in zip(*(batch.column(i) for i in range(3))):
            yield pa.RecordBatch.from_arrays(
                [words.values, *(pa.array(np.frombuffer(c.as_buffer(), "<i8")) for c in (numbers, counts))],
                names=["word", "number", "a"])


MERGED = ("quotient long, block long, entries binary, numbers binary, before binary, after binary, "
          "counts binary, largest long")


def _merge(half: int, quotient_bits: int, least: int):
    """Merge the filters of one quotient. The row without a block lists the frequent phrases; each
    other row tells a block which entries of its filter they are."""
    kind = _kind(2 * half - quotient_bits)

    def run(table):
        import numpy as np
        import pyarrow as pa
        schema = pa.schema([(c, pa.int64() if t == "long" else pa.binary()) for c, t in
                            (f.split() for f in MERGED.split(", "))])
        quotient = table["quotient"][0].as_py()
        parts = [np.frombuffer(r.as_buffer(), kind) for r in table["remainders"]]
        blocks = table["block"].to_numpy()
        remainders = np.concatenate(parts).astype(np.uint64)
        counts = np.concatenate([np.frombuffer(c.as_buffer(), "<u4") for c in table["counts"]])
        sizes = np.array([len(p) for p in parts])
        owner = np.repeat(np.arange(len(parts)), sizes)
        entry = np.arange(len(remainders)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.argsort(remainders, kind="stable")
        ordered = remainders[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        frequent = totals >= least
        if not frequent.any():
            return schema.empty_table()
        numbers = np.zeros(len(first), np.uint64)
        numbers[frequent] = (np.arange(frequent.sum(), dtype=np.uint64) << np.uint64(quotient_bits)) \
            + np.uint64(quotient + 1)
        each = np.zeros(len(order), np.uint64)
        each[order] = np.repeat(numbers, np.diff(np.r_[first, len(order)]))
        rows = [{"quotient": quotient, **row} for row in _answers(blocks, sizes, entry, each)]
        kept = ordered[first][frequent]
        high = np.uint64(quotient << (half - quotient_bits)) | kept >> np.uint64(half)
        before, after = _restore(high, kept & np.uint64((1 << half) - 1), half)
        rows.append({"quotient": quotient, "numbers": numbers[frequent].tobytes(),
                     "before": before.tobytes(), "after": after.tobytes(),
                     "counts": totals[frequent].tobytes(), "largest": int(numbers.max())})
        return pa.Table.from_pylist(rows, schema=schema)
    return run


def _lengthen(half: int, quotient_bits: int, next_half: int):
    """Number the frequent phrases of each block that are one word longer than before."""
    def run(batches):
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for block, numbers, told in zip(*(batch.column(i) for i in range(3))):
                numbers = np.frombuffer(numbers.as_buffer(), _kind(half))
                found = _Filter(numbers, half, quotient_bits)
                named = np.zeros(len(found.first), np.uint64)
                for bucket in told:
                    start = np.searchsorted(found.quotients, bucket["quotient"].as_py())
                    named[start + np.frombuffer(bucket["entries"].as_buffer(), "<u4")] = \
                        np.frombuffer(bucket["numbers"].as_buffer(), "<u8")
                longer = np.zeros(len(numbers), _kind(next_half))
                longer[found.places] = np.repeat(named, found.counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), pa.array([_squeeze(longer).tobytes()], pa.binary())],
                    names=["block", "numbers"])
    return run


def _squeeze(numbers):
    """``numbers`` with one zero for each run of zeros."""
    import numpy as np
    return numbers[np.r_[True, (numbers[1:] > 0) | (numbers[:-1] > 0)]] if len(numbers) else numbers


def _number_words(half: int):
    """Numbers of frequent words in place of a block's own codes."""
    def run(batches):
        import numpy as np
        import pyarrow as pa
        for batch in batches:
            for block, codes, known in zip(*(batch.column(i) for i in range(3))):
                codes = np.frombuffer(codes.as_buffer(), np.int32)
                names = np.zeros(int(codes.max()) + 1, _kind(half))
                for bucket in known:
                    names[np.frombuffer(bucket["entries"].as_buffer(), "<u4")] = \
                        np.frombuffer(bucket["numbers"].as_buffer(), "<u8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), pa.array([_squeeze(names[codes]).tobytes()], pa.binary())],
                    names=["block", "numbers"])
    return run


def _list_phrases(batches):
    import numpy as np
    import pyarrow as pa
    names = ["number", "before", "after", "a"]
    for batch in batches:
        columns = [np.concatenate([np.frombuffer(v.as_buffer(), "<i8") for v in c] or [np.zeros(0, "<i8")])
                   for c in batch.columns]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _stored_blocks(df: DataFrame, name: str) -> DataFrame:
    """As ``stored``, for rows of some MB each: few at a time go to Python and back."""
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, TASK_BLOCKS)
    try:
        return stored(df, name)
    finally:
        conf.set(setting, before)


def frequent_phrases(docs: DataFrame, least: int, longest: int, text: str = "text"):
    """Two tables: every phrase of 2 to ``longest`` words that occurs at least ``least`` times in its
    language, and the number of words of each language (lang, n).

    A phrase row has lang, phrase (words joined by a space), length, number, the numbers of its
    ``before`` and ``after`` parts (all words but the last, or but the first), its count ``a``, and
    the counts of its first 1, 2, ... words (``firsts``) and of the rest behind them (``rests``).
    """
    blocks = stored(
        docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
        .mapInArrow(_encode_blocks, "block long, lang string, codes binary, words array<string>, "
                                    "counts array<long>"), "word-blocks")
    sizes = blocks.groupBy("lang").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c)).alias("n"))
    sizes = stored(sizes.where("n > 0"), "language-sizes")
    quotient_bits = max(0, ((sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS).bit_length())

    merged = _stored_blocks(
        blocks.select("block", "lang", "words", "counts").mapInArrow(_deal_words(quotient_bits), DEALT_WORDS)
        .groupBy("quotient").applyInArrow(_merge_words(quotient_bits, least), MERGED_WORDS), "word-counts")
    words = merged.where("block is null").select("words", "numbers", "counts") \
        .mapInArrow(_list_words, "word string, number long, a long") \
        .select(F.regexp_extract("word", "(?s)^(.*)\t", 1).alias("lang"),
                F.substring_index("word", "\t", -1).alias("phrase"), "number", "a")
    known = merged.where("block is not null").groupBy("block").agg(
        F.collect_list(F.struct("entries", "numbers")).alias("known"))
    largest, levels = merged.agg(F.max("largest")).first()[0], []
    half = max(int(largest or 0).bit_length(), quotient_bits)
    tasks = 1 + blocks.count() // TASK_BLOCKS
    state = _stored_blocks(blocks.select("block", "codes").repartition(tasks, "block").join(known, "block")
                           .mapInArrow(_number_words(half), "block long, numbers binary"), "phrase-blocks")
    none = F.array().cast("array<long>")
    parts = words.select("lang", "phrase", "number", "a", none.alias("firsts"), none.alias("rests"))
    for length in range(2, longest + 1):
        if largest is None:
            break
        merged = _stored_blocks(
            state.mapInArrow(_count(half, quotient_bits),
                             "quotient long, block long, remainders binary, counts binary")
            .groupBy("quotient").applyInArrow(_merge(half, quotient_bits, least), MERGED), "filters")
        found = merged.where("block is null").select("numbers", "before", "after", "counts") \
            .mapInArrow(_list_phrases, "number long, before long, after long, a long")
        start = parts.select(F.col("number").alias("before"), "lang", F.col("phrase").alias("start"),
                             F.col("a").alias("start_a"), "firsts")
        end = parts.select(F.col("number").alias("after"), F.col("phrase").alias("end"),
                           F.col("a").alias("end_a"), "rests")
        parts = stored(found.join(start, "before").join(end, "after").select(
            "lang", F.concat_ws(" ", "start", F.substring_index("end", " ", -1)).alias("phrase"),
            F.lit(length).alias("length"), "number", "before", "after", "a",
            F.concat("firsts", F.array("start_a")).alias("firsts"),
            F.concat(F.array("end_a"), "rests").alias("rests")), "phrases")
        levels.append(parts)
        largest = merged.agg(F.max("largest")).first()[0]
        if length < longest and largest is not None:
            next_half = max(int(largest).bit_length(), quotient_bits)
            told = merged.where("block is not null").groupBy("block").agg(
                F.collect_list(F.struct("quotient", "entries", "numbers")).alias("told"))
            state = _stored_blocks(
                state.repartition(tasks, "block").join(told, "block").select("block", "numbers", "told")
                .mapInArrow(_lengthen(half, quotient_bits, next_half), "block long, numbers binary"),
                "phrase-blocks")
            half = next_half
    phrases = levels[0] if levels else docs.sparkSession.createDataFrame(
        [], "lang string, phrase string, length int, number long, before long, after long, a long, "
            "firsts array<long>, rests array<long>")
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, sizes


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 absorbed: int = 100, text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than chance would
    have it: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends, and split at spaces
    and tabs. A phrase of 2 to ``longest`` words lies within a piece and occurs ``a`` >= ``least``
    times, overlaps included. Cut in two, its parts occur ``l`` and ``r`` times; of ``n`` words in all,
    the score is floor(1000 * a * n / (l * r)), and the cut with the lowest score counts (the first of
    them, if several). Phrases are left out where a longer one that holds them occurs at least
    ``absorbed`` percent as often. Ties rank by higher ``a``, then by phrase.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows count each
    time. Only the columns lang and text are read. No phrases give an empty table.
    """
    phrases, sizes = frequent_phrases(docs, least, longest, text)
    longer = phrases.where("length > 2").select(
        (F.col("length") - 1).alias("length"), F.explode(F.array_distinct(F.array("before", "after")))
        .alias("number"), "a").groupBy("length", "number").agg(F.max("a").alias("longer_a"))
    whole = "cast({} as decimal(38, 0))"
    score = f"{whole.format('a')} * n * 1000 div ({whole.format('c.firsts')} * c.rests)"
    best = F.expr(f"array_min(transform(arrays_zip(firsts, rests), (c, k) -> "
                  f"struct({score} as score, k as k, c.firsts as l, c.rests as r)))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.join(longer, ["length", "number"], "left")
            .where(F.col("longer_a").isNull() | (100 * F.col("longer_a") < absorbed * F.col("a")))
            .join(sizes, "lang").withColumn("best", best)
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read(spark, data_dir, "documents"))
