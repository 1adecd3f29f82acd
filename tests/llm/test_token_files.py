"""Token files against the tokenizer library, read back document by document. Texts are made up."""

import os
import random
import struct

import pytest

from fareflow.llm import token_files

ODD = ["", None, " ", "\n\n a \n b ", "naïve É ΣΑΣ İ 漢字 ½ ¾ ß Ǆ", "it's WE'LL they're 'r 'S don'",
       "<|endoftext|>a<|startoftext|> b<|endof", "x\x1c\x1dy\x85z q r", "é ́a", "a" * 30_000,
       "?!" * 900, "\x00\x7f\xad", "word " * 50_000, "same text", "same text"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_all_documents_in_order(spark, path, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    docs = [(i * 7 % 101 - 20, t) for i, t in enumerate(ODD * 2)] + [(None, "no id"), (3, "b"), (3, "a")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs],
                                  "doc_id long, text string, ids string, `a.b` int").repartition(4)
    folder = str(tmp_path / "corpus")
    manifest = token_files.write_token_files(frame, folder, path, 2)
    got = sorted(token_files.read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    assert len(got) == len(docs)
    start = 0
    want = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or ""))
    for row, (doc, text) in zip(got, want):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start) == (doc, start)
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)
    parts = manifest.orderBy("part").collect()
    assert sum(p.n_tokens for p in parts) == start
    stored = b"".join((tmp_path / "corpus" / f"{p.name}.ids").read_bytes() for p in parts)
    assert len(stored) == 2 * start


def test_pieces_equal_whole_texts(path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as lines:
        encoder = token_files.WordEncoder(lines.read())
    random.seed(3)
    for _ in range(3000):
        text = "".join(random.choices(" \n\tabSét'l1!éÀß<|>\x1cΣσı́漢", k=random.randint(0, 16)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}H", *ids), text


def test_empty_table(spark, path, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(none, str(tmp_path / "none"), path, 2)
    assert manifest.count() == 0
    assert token_files.read_token_files(manifest, str(tmp_path / "none")).count() == 0


def test_wide_vocabularies_take_four_bytes():
    assert token_files.id_type(1 << 16) == "<u2" and token_files.id_type((1 << 16) + 1) == "<u4"
