"""Removed passages against a search of all windows. Texts are made up."""

import hashlib
import random
import re

import pytest

from fareflow.llm import repeats


def brute(docs):
    """{(id, text): (words, kept words)} by comparing every window with all documents."""
    split = [(i, t, re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in docs]
    first = {}
    order = lambda i: repeats.NO_ID if i is None else i
    for i, _, words in split:
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            first[window] = min(first.get(window, order(i)), order(i))
    out = {}
    for i, t, words in split:
        gone = {at + k for at in range(len(words) - 49) for k in range(50)
                if first[tuple(words[at:at + 50])] < order(i)}
        out[i, t or ""] = words, [w for k, w in enumerate(words) if k not in gone]
    return out


@pytest.mark.parametrize("large", [1_000, 4, 1])
def test_equal_to_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large)
    random.seed(large)
    words = [f"w{i}" for i in range(60)] + ["é", "漢字", "A", "a\x1c", "x y"]
    passages = [random.choices(words, k=random.choice([49, 50, 51, 70, 200])) for _ in range(8)]
    passages += [["same"] * 120, ["to", "and", "fro"] * 40]
    docs = []
    for i in random.sample(range(500), 60):
        text = []
        for _ in range(random.randint(0, 4)):
            text += random.choice(passages) if random.random() < .6 else random.choices(words, k=40)
        docs.append((i, random.choice([" ", "\n", " \t "]).join(text)))
    docs += [docs[0], (docs[1][0], docs[2][1]), (None, docs[3][1]), (None, docs[4][1]), (501, None),
             (502, ""), (503, docs[5][1])]
    frame = spark.createDataFrame([(*d, 1, "x", "y", 2.0) for d in docs],
                                  "doc_id long, text string, n_words int, id string, _id string, "
                                  "`a.b` double").repartition(5)
    want = brute(docs)
    kept = repeats.drop_repeats(frame)
    assert kept.columns == frame.columns
    left = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect())
    assert left == sorted((i is None, i or 0, (t or "") if len(want[i, t or ""][0]) == len(
        want[i, t or ""][1]) else " ".join(want[i, t or ""][1])) for i, t in docs)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.kept_sha256)
                 for r in repeats.repeat_digests(frame).collect())
    assert got == sorted((i is None, i or 0, len(w), len(w) - len(k),
                          hashlib.sha256(" ".join(k).encode()).hexdigest())
                         for i, t in docs for w, k in [want[i, t or ""]])
    assert any(r[3] for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.drop_repeats(none).count() == 0
