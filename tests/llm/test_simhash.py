"""SimHash groups against a brute-force comparison of all pairs. Texts are made up."""

import random

import numpy as np
import xxhash

from fareflow.llm import components, simhash


def groups(ids, linked):
    """Smallest member reachable from each of ``ids`` over the pairs in ``linked``."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return root


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_near_pair_shares_a_key():
    random.seed(11)
    patterns = simhash.nearby_patterns()
    assert (patterns >= 0).sum(axis=1).max() <= 6
    for _ in range(400):
        a = random.getrandbits(64)
        b = a
        for bit in random.sample(range(64), 4):
            b ^= 1 << bit
        rows, keys = simhash.fuzzy_keys(np.array([a, b], np.uint64), patterns)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_groups_equal_brute_force(spark):
    random.seed(2)
    words = [f"w{i}é" for i in range(300)]
    texts = []
    for _ in range(25):
        base = random.choices(words, k=random.choice([1, 3, 4, 60, 400]))
        for _ in range(random.randint(1, 8)):
            near = list(base)
            for _ in range(random.randint(0, 3)):
                near[random.randrange(len(near))] = random.choice(words).upper()
            texts.append(" ".join(near))
    texts += [None, "", " \n", texts[0], texts[0]]
    ids = random.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)],
                                 "doc_id long, text string, component_id string")
    prints = {i: brute_fingerprint(t) for i, t in zip(ids, texts)}
    near = [(a, b) for a in ids for b in ids
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(ids, near)
    rows = simhash.near_duplicate_groups(docs.repartition(4)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == want
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_groups_connect_like_small_ones():
    random.seed(4)
    centre = random.getrandbits(64)
    near = {centre ^ sum(1 << b for b in random.sample(range(64), k)) for k in (1, 2, 3, 4, 5, 6)
            for _ in range(40)}
    fps = np.array(sorted(near | {random.getrandbits(64) for _ in range(20)}), np.uint64)
    links = simhash.links_within(np.zeros(len(fps), np.int64), fps, 4).tolist()
    pairs = [(int(a), int(b)) for a in fps for b in fps
             if a < b and (int(a) ^ int(b)).bit_count() <= 4]
    assert len(fps) > simhash.SMALL_GROUP and len(links) < len(fps) < len(pairs)
    assert groups(fps.tolist(), links) == groups(fps.tolist(), pairs)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201)]
    frame = spark.createDataFrame(edges + edges[:5], "src long, dst long")
    rows = components.connected_components(frame).collect()
    got = {}
    for r in rows:
        got.setdefault(r.root, set()).add(r.vertex)
    assert sorted(map(min, got.values())) == [0, 100, 200] and len(rows) == 41 + 60 + 2
    assert components.connected_components(frame.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: a table loaded twice, and copies without an id."""
    other = "an entirely different text on bees and their honey"
    rows = [(1, "the same words here", "x"), (2, "the same words here", "y"), (None, other, "z")] * 2 \
        + [(7, other, "w"), (None, "nothing like the rest of it at all, this one", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(3)
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r._row) for r in kept.collect()) == [(0, "v"), (1, "x"), (7, "w")]
