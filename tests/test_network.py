"""Graph jobs against plain-Python searches on small made-up networks."""

import heapq
import random

import numpy as np
import pytest

from fareflow.operators import graph


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def brute_paths(edges, source):
    best = {source: (0, 0)}
    heap = [(0, 0, source)]
    while heap:
        cost, hops, v = heapq.heappop(heap)
        if best.get(v) != (cost, hops):
            continue
        for a, b, w in edges:
            if a == v and (b not in best or (cost + w, hops + 1) < best[b]):
                best[b] = (cost + w, hops + 1)
                heapq.heappush(heap, (cost + w, hops + 1, b))
    return best


def brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for a, b in set(edges):
        out.setdefault(a, []).append(b)
    for a, targets in out.items():
        for b in targets:
            m[idx[b], idx[a]] += 1.0 / len(targets)
    for a in nodes:
        if a not in out:
            m[:, idx[a]] += 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


def random_graph(seed, n=12, m=18):
    rnd = random.Random(seed)
    nodes = [f"N{i:02d}" for i in range(n)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(m)]
    return nodes, edges


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    nodes, edges = random_graph(seed)
    v = spark.createDataFrame([(x,) for x in nodes], "vertex string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: (r.component, r.size) for r in graph.connected_components(v, e).collect()}
    assert got == brute_components(nodes, edges)


def test_cheapest_paths_prefer_fewer_hops_on_ties(spark):
    edges = [("H", "A", 100), ("A", "B", 50), ("H", "B", 150), ("B", "C", 10), ("H", "C", 200),
             ("C", "H", 1), ("D", "E", 5)]
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.vertex: (r.cost, r.hops) for r in graph.cheapest_paths(e, "H").collect()}
    assert got == brute_paths(edges, "H")
    assert got["B"] == (150, 1) and got["C"] == (160, 2) and "D" not in got


def test_pagerank_fixed_point(spark):
    nodes, edges = random_graph(3, n=8, m=10)
    edges = [(a, b) for a, b in edges if a != b]
    v = spark.createDataFrame([(x,) for x in nodes], "vertex string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.rank for r in graph.pagerank(v, e, tolerance=1e-11).collect()}
    expected = brute_pagerank(nodes, edges)
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_unfinished_rounds_raise(spark):
    edges = spark.createDataFrame([(f"N{i}", f"N{i + 1}", 1) for i in range(6)],
                                  "src string, dst string, weight long")
    vertices = spark.createDataFrame([(f"N{i}",) for i in range(7)], "vertex string")
    with pytest.raises(RuntimeError, match="did not settle"):
        graph.connected_components(vertices, edges, max_rounds=2)
    with pytest.raises(RuntimeError, match="did not settle"):
        graph.cheapest_paths(edges, "N0", max_rounds=2)
    with pytest.raises(RuntimeError, match="did not settle"):
        graph.pagerank(vertices, edges, rounds_per_check=2, max_rounds=2)
