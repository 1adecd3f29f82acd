"""The trie of openings against plain Python. Conversations are made up for the test."""

import hashlib
import random
import re

import pytest

from fareflow.llm.conversation_trie import conversation_trie
from fareflow.llm.numbering import numbered


def brute(rows, ids):
    """{(smallest conversation, depth): figures} from all openings."""
    told = {i: [] for i in ids}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv, _, role, text in sorted((r for r in rows if r[0] is not None), key=order):
        told.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        saved = sum((len(members[m]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", m[-1][1]))
                    for m in below if m)
        leaves = sum(not any(len(k) == len(m) + 1 and k[:-1] == m for k in below) for m in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(node))
        out[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs),
                                      len(children), leaves, saved,
                                      hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block, short", [(1 << 14, 1 << 14), (8, 4)])
def test_equal_to_brute_force(spark, block, short):
    random.seed(block)
    rows = []
    for conv in random.sample(range(-20, 400), 90):
        for turn in range(random.randint(1, 5)):
            text = random.choice(["a", "b  c\n", "", None, "é\x1cd e"] if turn else ["a", "a", "a", "q r"])
            rows.append((conv, turn if turn != 1 else None, random.choice(["user", "user", None]), text))
    rows += rows[:3] + [(None, 1, "user", "a"), (500, 0, "user", "long " * 20_000)]
    rows += [(600, t, "user", "a") for t in range(70)]
    ids = [r[0] for r in rows if r[0] is not None] + [700, -50]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, node int, `a.b` string")
    every = spark.createDataFrame([(i,) for i in ids] + [(None,)], "conv_id long")
    got = conversation_trie(turns.repartition(5), every, block, short).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == brute(rows, ids)
    assert len(got) == len(brute(rows, ids))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(none).count() == 0


def test_numbers_follow_the_order(spark):
    table = spark.range(1000).selectExpr("id * 7919 % 1000 a", "id b").repartition(6)
    assert [r[0] for r in numbered(table, ["a"], "n").where("a = n").select("n").orderBy("n").collect()] \
        == list(range(1000))
