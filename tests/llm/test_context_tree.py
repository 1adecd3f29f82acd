"""Context-tree scores against a direct mixture over all prunings, and word scores against
plain counts. Texts are made up."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fareflow.llm import context_tree


def test_log_gamma():
    x = np.array([0.5, 1, 2.5, 40, 1e6 + 0.5])
    assert np.allclose(context_tree._log_gamma(x), [math.lgamma(v) for v in x], atol=1e-9)


def counts_of(texts):
    total = Counter()
    for t in texts:
        total.update(context_tree._sequences(t).tolist())
    return total


def predictions(spark, texts, contexts):
    """Log10 probabilities of all bytes after each context."""
    rows = counts_of(texts)
    counts = spark.createDataFrame(list(rows.items()), "sequence long, n long")
    asked = {int.from_bytes(bytes(c), "big") << 8 | b for c in contexts for b in range(256)}
    new = spark.createDataFrame([(s, 0) for s in asked - set(rows)], "sequence long, n long")
    tree = context_tree.train_context_tree(counts)
    scored = context_tree.sequence_scores(counts.unionByName(new), tree)
    found = {r.sequence: r.score for r in scored.collect()}
    return {c: np.array([found[int.from_bytes(bytes(c), "big") << 8 | b] for b in range(256)])
            for c in contexts}


def test_prediction_is_the_ratio_of_block_probabilities(spark):
    """The weighted probability of training texts plus one more decision, divided by that of the
    training texts alone, is what the table must hold for that decision."""
    texts = [b"abab", b"abba", b"b"]

    def weighted(counts, context=()):
        """Log probability of the first decision of all bytes, by direct recursion."""
        here = {c: n for c, n in counts.items() if c[0][:len(context)] == context}
        zeros = sum(n for (_, bit), n in here.items() if not bit)
        ones = sum(n for (_, bit), n in here.items() if bit)
        own = (math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)
               - math.log(math.pi))
        if len(context) == context_tree.DEPTH:
            return own
        nearer = {c[0][len(context)] for c in here}
        split = sum(weighted(here, (*context, b)) for b in nearer)
        return np.logaddexp(own, split) - math.log(2)

    counts = Counter()
    for code, n in counts_of(texts).items():
        counts[(tuple((code >> 8).to_bytes(context_tree.DEPTH, "big")), code >> 7 & 1)] += n
    table = predictions(spark, texts, {c for c, _ in counts} | {tuple(b"zzzzz"), tuple(b"bzzzz")})
    for context in table:
        more = counts + Counter({(context, 1): 1})
        want = math.exp(weighted(more) - weighted(counts))
        assert math.isclose((10.0 ** table[context][128:]).sum(), want, rel_tol=1e-4)
    assert np.allclose([(10.0 ** row).sum() for row in table.values()], 1, atol=1e-4)


def test_rare_contexts_count_however_much_text_there_is(spark):
    """A five-byte context seen a few times among a million bytes still predicts its next byte."""
    texts = [b"ab" * 500_000] + [b"wxyzvq"] * 9
    context = tuple(b"vzyxw")
    assert 10 ** predictions(spark, texts, [context])[context][ord("q")] > 0.5


def test_joined_sequences_score_as_held_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words here"), (2, "some other words"), (3, "new: xyz")],
                                 "doc_id long, text string")
    def scores():
        return [r.score for r in context_tree.score_texts(docs, docs.where("doc_id < 3"))
                .orderBy("doc_id").collect()]
    held = scores()
    monkeypatch.setattr(context_tree, "MAX_FREQUENT", 1)
    assert np.allclose(scores(), held, rtol=1e-5)


def test_scores_of_words_and_texts(spark):
    texts = ["The cat sat", "the CAT ran\x0baway", None, "", "the cat sat on the mat " * 50,
             "zq xv jk", "the cat sat", "é ü"]
    docs = spark.createDataFrame([(i, t, i in (5, 6), "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, held boolean, score string")
    train = docs.where("not held")
    rows = {r.doc_id: r for r in context_tree.score_texts(docs.repartition(3), train).collect()}
    tokens = {i: [*(t or "").lower().encode().split(), b""] for i, t in enumerate(texts)}
    seen = Counter(w for i, ws in tokens.items() if i not in (5, 6) for w in ws)
    total = sum(seen.values())
    for i, words in tokens.items():
        want = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert math.isclose(rows[i].base_score, want, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words), total)
        assert rows[i].n_known == sum(w in seen for w in words)
    assert rows[2].score == rows[3].score < 0
    assert rows[6].bits_per_byte < rows[5].bits_per_byte / 2
    untrained = context_tree.score_texts(docs, train.limit(0))
    assert all(math.isclose(r.bits_per_byte, 8, rel_tol=1e-5) for r in untrained.collect())
    assert context_tree.score_texts(docs.limit(0), train).count() == 0


def test_rare_words_are_joined(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "MAX_FREQUENT", 3)
    docs = spark.createDataFrame([(1, "a a a b"), (2, "a b c")], "doc_id long, text string")
    total, distinct = 9, 4
    for row in context_tree.score_texts(docs, docs).collect():
        seen = {"a": 4, "b": 2, "c": 1}
        words = {1: "aaab", 2: "abc"}[row.doc_id]
        want = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(row.base_score, want + math.log10(3 / (total + distinct + 1)))
        assert row.n_known == row.n_tokens


def test_held_out_texts_code_better_than_words_alone(spark, data_root):
    scored = context_tree.context_tree_scores_job(spark, f"{data_root}/sf0.1")
    held, base = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held > base
