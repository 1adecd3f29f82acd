"""Operators that read each text on its own, against plain Python and the tokenizer libraries.

All texts, labels and benchmark items here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re

import pytest

from fareflow.llm import byte_bpe, decontaminate, license_scan, token_counts

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ODD = [None, "", " ", "\n\n  a \n b  ", "naïve É ΣΑΣ İ 漢字 ½ ¾", "it's we'll they're 'r 'S don'",
       "<|endoftext|>a<|startoftext|> b", "x\x1c\x1dy\x85z q", "a" * 5000, "?!" * 900, "\x00\x7f"]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + ["GNU General Public License, Version 3. gnu general public LICENSE",
                   "cc-by 4.0 and CC BY; the MIT License", "Apache License", "Apache License"]
    rows = [(i, t, "kept", 7) for i, t in enumerate(texts)] + [(3, texts[3], None, 7),
                                                             (None, "cc by", "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int") \
        .repartition(3)


def test_byte_bpe_equals_tiktoken(docs):
    import struct

    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.encode_texts(docs, path).collect()}
    digests = {r.doc_id: r for r in byte_bpe.token_digests(docs, path).collect()}
    for row in docs.collect():
        ids = library.encode_ordinary(row.text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(got[row.doc_id].ids) == packed
        assert bytes(got[row.doc_id].decoded) == (row.text or "").encode()
        assert digests[row.doc_id].n_tokens == len(ids)
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(packed).hexdigest()
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_pieces_cut_at_spaces_equal_whole_texts():
    import tiktoken
    tokens = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    bpe = byte_bpe.ByteBpe(tokens)
    random.seed(5)
    for _ in range(3000):
        text = "".join(random.choices(" \n\tab1!é'st \x1c", k=random.randint(0, 14)))
        assert memoryview(bpe.encode(text)).cast("I").tolist() == library.encode_ordinary(text)


def test_token_counts_equal_the_library_at_every_prefix(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path, 5).join(docs.select("doc_id", "text"),
                                                             "doc_id").collect():
        text = row.text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 5)
    with open(path, encoding="utf-8") as lines:
        counter = token_counts.PrefixCounter(lines.read())
    for text in ("they're here, we'll see 'r ok", "naïve straße 漢字 12 !!?"):
        counts = counter.prefix_counts(text)
        assert counts == [len(library.encode(text[:i], add_special_tokens=False).ids)
                          for i in range(len(text) + 1)]
        for budget in range(12):
            fits = max(i for i, c in enumerate(counts) if c <= budget)
            assert counter.measure(text, budget) == (counts[-1], fits)


def test_token_counts_of_a_long_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as lines:
        counter = token_counts.PrefixCounter(lines.read())
    random.seed(1)
    word = "".join(random.choices("acgt", k=200_000))  # a made-up DNA sequence
    total, fits = counter.measure(f"some {word} more", 1000)
    assert counter.measure(f"some {word[:fits - 5]}", 1000) == (1000, fits)
    assert counter.measure(f"some {word[:fits - 4]}", 1 << 30)[0] > 1000 and total > 50_000


def test_base_phrases_and_suppression(docs):
    found = {r.doc_id: r for r in license_scan.detect_licenses(docs).collect()}
    for row in docs.collect():
        words = WORD.findall(lowered(row.text))
        want = sorted((i, label) for phrase, label in license_scan.BASE_PHRASES.items()
                      for i in range(len(words))
                      if words[i:i + len(phrase.split())] == phrase.split())
        got = found[row.doc_id]
        assert got.n_words == len(words)
        assert sorted((d.start, d.label) for d in got.detections if d.base) == want
    labels = [[d.label for d in found[i].detections if not d.base] for i in (11, 12)]
    assert labels == [["gpl-3.0"], ["cc-by-4.0", "mit"]]


def test_contained_detection_is_suppressed():
    _, found = license_scan.LicenseScanner().scan(
        b"Released under the terms of the Apache License, Version 2.0. SPDX-License-Identifier: MIT")
    assert [(d[0], d[1], d[2]) for d in found if not d[4]] == [("apache-2.0", 0, 11), ("mit", 11, 15)]
    assert len(license_scan.signature_rules()) > 200


def example(parsed, rng):
    """A random text that a parsed regular expression matches."""
    out = ""
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(value)
        elif kind == "NOT_LITERAL":
            out += "x"
        elif kind == "IN":
            of, what = rng.choice(value)
            negated = str(value[0][0]) == "NEGATE"
            out += "x" if negated else chr(what) if str(of) == "LITERAL" else "1"
        elif kind == "BRANCH":
            out += example(rng.choice(value[1]), rng)
        elif kind == "SUBPATTERN":
            out += example(value[-1], rng)
        elif kind == "MAX_REPEAT":
            out += "".join(example(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], 3))))
        else:
            assert kind == "ASSERT_NOT", kind
    return out


def test_every_licence_rule_runs_on_all_it_matches():
    rng, scanner = random.Random(3), license_scan.LicenseScanner()
    for label, keywords, pattern, *_ in license_scan.signature_rules():
        for _ in range(30):
            text = example(re._parser.parse(pattern), rng)
            assert any(k in text for k in keywords.split("|")), (label, text)
            assert scanner.scan(text.encode())[1], (label, text)


@pytest.mark.parametrize("text, label", [
    ("licensed under GPL v2", "gpl-2.0"), ("GPL-3.0", "gpl-3.0"), ("It is GPLv3.", "gpl-3.0"),
    ("LGPLv2.1", "lgpl-2.1"), ("the AGPLv3", "agpl-3.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without "
     "restriction, including", "mit"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written "
     "permission.", "bsd-3-clause")])
def test_licences_without_their_full_title(text, label):
    assert [d[0] for d in license_scan.LicenseScanner().scan(text.encode())[1]] == [label]


@pytest.mark.parametrize("text, labels", [
    ("released under the GPL", ["gpl"]), ("It is distributed under the LGPL.", ["lgpl"]),
    ("under the BSD license", ["bsd"]), ("Mozilla Public License", ["mpl"]),
    ("BSD-3-Clause", ["bsd-3-clause"]), ("licensed under Apache 2.0", ["apache-2.0"]),
    ("the Affero General Public License", ["agpl"]), ("licensed under the Open Software License", ["osl"]),
    ("published under a Creative Commons licence", ["cc"]), ("under CC BY-SA 4.0", ["cc-by-sa-4.0"]),
    ("given away under the GPL v2", ["gpl-2.0"]), ("under the GNU General Public License, version 3", ["gpl-3.0"]),
    ("an open software license agreement", []), ("Apache 2.0 serves the pages", []),
    ("the academic free license of a student", []), ("he studied at MIT and wrote the GPL", []),
    ("under Apache attack", []), ("under MIT supervision", []), ("under the MIT licence", ["mit"])])
def test_names_without_a_version(text, labels):
    found = license_scan.LicenseScanner().scan(text.encode())[1]
    assert sorted({d[0] for d in found if not d[4]}) == labels


def brute_hits(text, items, window):
    words, hit, ids = WORD.findall(lowered(text)), set(), set()
    for name, item in items:
        item = WORD.findall(lowered(item))
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[i:i + size]:
                    hit.update(range(at, at + size))
                    ids.add(str(name))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_equal_brute_force(spark, block_bytes):
    random.seed(block_bytes)
    def some(n):
        return " ".join(random.choices(["a", "b", "C", "é", "dd"], [5, 3, 1, 1, 1], k=n))
    items = [(1, some(9)), (2, some(3)), (3, some(1)), (4, some(12)), (4, some(6)), (5, ""),
             (6, None), (None, "zz top")]
    docs = [(i, some(random.randint(0, 40)), i) for i in range(60)] + [(60, None, 1), (60, "", 1),
                                                                    (7, "Zz, TOP!", 0)]
    got = decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string, hit_items int"),
        spark.createDataFrame(items, "item_id long, text string"), 5, block_bytes=block_bytes)
    named = [("" if k is None else k, t or "") for k, t in items]
    rows = got.selectExpr("text", "n_words", f"{decontaminate.COVERED} n", "hit_items").collect()
    assert len(rows) == len(docs) and any(r.n for r in rows) and not all(r.n for r in rows)
    for row in rows:
        assert (row.n_words, row.n, row.hit_items) == brute_hits(row.text, named, 5)
    clean = decontaminate.drop_contaminated(got, spark.createDataFrame([], "item_id long, text string"))
    assert clean.count() == len(docs)


def test_clean_documents_keep_all_their_columns(spark):
    docs = spark.createDataFrame([(1, "some text", 5, "a", "b", "c")],
                                 "doc_id long, text string, n_words int, hit_spans string, "
                                 "hit_items string, _spans string")
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, "other")],
                                                                        "item_id long, text string"))
    assert clean.schema == docs.schema and clean.collect() == docs.collect()
