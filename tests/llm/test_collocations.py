"""Collocations against plain Python counts. Texts are made up."""

import random
import re
from collections import Counter

import pytest

from fareflow.llm import collocations as module


def brute(docs, least, longest, top, absorbed):
    counts = {}
    for lang, text in docs:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                of.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = [p for p, c in f.items() if len(p) > 1 and c >= least]
        rows = []
        for p in found:
            if any(len(q) > len(p) and 100 * f[q] >= absorbed * f[p]
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q in found):
                continue
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, bucket, absorbed", [(1 << 21, 1 << 20, 100), (300, 16, 100), (50, 4, 70)])
def test_equal_to_brute_force(spark, monkeypatch, block, bucket, absorbed):
    monkeypatch.setattr(module, "BLOCK_WORDS", block)
    monkeypatch.setattr(module, "BUCKET_WORDS", bucket)
    monkeypatch.setattr(module, "SLICE_BYTES", block // 4)
    random.seed(block)
    fixed = ["new york city", "The The the", "é 漢字 a\x1cb", "x\xa0y Z", "very often said here now then"]
    docs = []
    for _ in range(250):
        text = "".join(random.choice([random.choice(fixed), random.choice("abcdeABC")])
                       + random.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "!? "]) for _ in range(30))
        docs.append((random.choice(["en", "en", "en", "fr", None]), text))
    docs += [("en", None), ("de", ""), ("nl", " , . "), ("en", "a b " * 3000), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "lang string, text string, n int, `a.b` string").repartition(4)
    got = module.collocations(frame, 12, 5, 40, absorbed).collect()
    want = brute(docs, 12, 5, 40, absorbed)
    assert len(want) > 50 and sorted(tuple(r) for r in got) == want


def test_scores_beyond_64_bits(spark, monkeypatch):
    phrases = spark.createDataFrame(
        [("en", "a b", 2, 1, 1, 2, 4_000_000_000, [5_000_000_000], [6_000_000_001])],
        "lang string, phrase string, length int, number long, before long, after long, a long, "
        "firsts array<long>, rests array<long>")
    sizes = spark.createDataFrame([("en", 20_000_000_000_000)], "lang string, n long")
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: (phrases, sizes))
    row = module.collocations(phrases).first()
    assert row.score == 1000 * 4_000_000_000 * 20_000_000_000_000 // (5_000_000_000 * 6_000_000_001)


@pytest.mark.parametrize("half", [5, 31, 44])
def test_permutation_can_be_undone(half):
    import numpy as np
    numbers = np.random.default_rng(half).integers(0, 1 << half, (2, 1000)).astype(np.uint64)
    mixed = module._permute(*numbers, half)
    assert max(m.max() for m in mixed) < 1 << half
    assert np.array_equal(np.array(module._restore(*mixed, half)), numbers)


def test_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert module.collocations(none).count() == 0
    assert module.collocations(spark.createDataFrame([("en", "one two")], none.schema)).count() == 0
