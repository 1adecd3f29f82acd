"""Graph search against brute force, on the embeddings table and on made-up odd vectors."""

import numpy as np

from fareflow.llm import neighbours


def brute(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    x /= np.sqrt((x ** 2).sum(axis=1))[:, None]
    out = {}
    for q in queries:
        scores = x @ x[np.flatnonzero(ids == q)[0]]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def test_recall(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in
            spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want = brute(rows, [i for i, _ in rows if i % 50 == 0], 5)
    got = {}
    for r in neighbours.nearest_neighbours_job(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score, r["rank"]))
    assert set(got) == set(want) and all([r for *_, r in g] == [1, 2, 3, 4, 5] for g in got.values())
    shared = [len({i for i, *_ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert np.mean(shared) / 5 > 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(100, 120)] + [
        (0, [1.0, 2.0]), (1, [2.0, -1.0]), (2, [1.0, 1.9]), (3, None), (4, [0.0, 0.0]),
        (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (None, [1.0, 2.0]), (1, [2.0, -1.0]),
        (8, [1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows],
                                    "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(vectors, vectors.where("vec_id < 100")).orderBy("query_id", "rank").collect()
    found = {q: [r.vec_id for r in got if r.query_id == q] for q in {r.query_id for r in got}}
    assert found == {0: [100, 101, 102, 103, 104], 1: found[1], 2: [0, 100, 101, 102, 103]}
    assert len(found[1]) == 5
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_queries_are_searched_in_blocks_of_bounded_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 4)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sizes, search = [], neighbours._search
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 200)
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    monkeypatch.setattr(neighbours, "_search",
                        lambda block, k: sizes.append(block.num_rows) or search(block, k))
    got = neighbours.nearest(vectors, vectors).orderBy("query_id", "rank").collect()
    assert len(sizes) == 6 and sum(sizes) == 300 and max(sizes) < 100
    want = brute(rows, range(300), 5)
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q in want for i, _ in want[q]]
