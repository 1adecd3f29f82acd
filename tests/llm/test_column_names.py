"""Operators keep input columns of any name. All rows are made up."""

import os

import pytest

from fareflow.llm import (byte_bpe, context_tree, decontaminate, license_scan, quality, repeats, simhash,
                          token_counts)

NAMES = ["a.b", "_text", "_id", "_version", "_windows", "_source_text", "_known", "_log", "_seen", "_row",
         "_unseen", "_score", "_spans", "_items", "_sequences", "_words", "_counts", "column_0", "c0",
         "text_", "row", "id", "n", "x`y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text number {i} " + "word " * (i % 7), *range(i, i + len(NAMES))) for i in range(12)]
    columns = ", ".join(f"`{n.replace('`', '``')}` int" for n in NAMES)
    return spark.createDataFrame(rows, f"doc_id long, text string, {columns}").repartition(3)


def applied(name, spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    if name == "quality":
        return quality.keep_good(docs, spark.createDataFrame([(i, i % 2) for i in range(12)],
                                                             "doc_id long, quality int"), threshold=0.0)
    if name == "near duplicates":
        return simhash.keep_first_of_groups(docs)
    if name == "benchmark":
        return decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, "other")],
                                                                           "item_id long, text string"))
    if name == "repeats":
        return repeats.drop_repeats(docs)
    if name == "scores":
        return context_tree.score_texts(docs, docs)
    if name == "licences":
        return license_scan.detect_licenses(docs)
    if name == "token counts":
        return token_counts.count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"), 5)
    return byte_bpe.encode_texts(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("name", ["quality", "near duplicates", "benchmark", "repeats", "scores", "licences",
                                  "token counts", "encoding"])
def test_all_columns_stay(spark, docs, name):
    out = applied(name, spark, docs)
    at = [out.columns.index(c) for c in ("doc_id", *NAMES)]
    rows = [tuple(r[i] for i in at) for r in out.collect()]
    assert rows and all(r == (r[0], *range(r[0], r[0] + len(NAMES))) for r in rows)
