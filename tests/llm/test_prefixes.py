import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from staykit.llm.prefixes import prefix_trie, subtree_totals

TURNS = "conv_id long, turn int, role string, text string, depth string"


def trie_by_hand(rows, ids=()):
    """The trie from all prefixes of all conversations."""
    talks = {i: [] for i in [*ids, *(r[0] for r in rows)] if i is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in talks.items()}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(conv)
    out = {}
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in under),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in under) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


def trie(spark, rows, ids=None):
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = prefix_trie(spark.createDataFrame([(*r, "own") for r in rows], TURNS).repartition(3), listed).collect()
    out = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got}
    assert len(out) == len(got)
    return out


@pytest.mark.parametrize("shape", ["random", "chain", "star", "copies"])
def test_trie_equals_all_prefixes_compared(spark, shape):
    rng = random.Random(shape)
    rows = []
    for conv in range(60):
        if shape == "random":
            turns = [(t, rng.choice(["user", "assistant"]), rng.choice("ab") * t) for t in range(rng.randrange(9))]
        elif shape == "chain":
            turns = [(5000 * t, "user", "é😀") for t in range(0 if conv < 55 else 90 + conv)]
        elif shape == "star":
            turns = [(0, "user", "hello"), (1, "user", str(conv))]
        else:
            turns = [(t, "user", "same") for t in range(7)]
        rows += [(conv * 1000 - 7000, *turn) for turn in turns]
    ids = [-7000, 3, 4]
    assert trie(spark, rows, ids) == trie_by_hand(rows, ids)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, -5, "user", "first"), (2, 7, "", ""), (3, 0, "us", "erfirst"),
            (4, 1, "user", "x"), (4, 1, "user", "x"), (5, 1, "user", "x"), (5, 2, "user", "x"), (None, 0, "user", "x"),
            (6, 0, "user", "long " * 20000), (7, 3, "user", "long " * 20000)]
    assert trie(spark, rows) == trie_by_hand(rows)
    assert trie(spark, []) == {} and trie(spark, [(None, 1, "user", "x")]) == {}
    assert list(trie(spark, [], [8, 8, None])) == [(8, 0)]


def test_subtree_totals_of_random_forests():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 50, 400, 3000):
        for reach in (1, 2, n):
            parent = np.array([-1 if i == 0 or rng.random() < 0.02 else rng.integers(max(0, i - reach), i) for i in range(n)])
            values = rng.integers(-9, 9, (n, 2))
            weight, want = np.ones(n, np.int64), values.copy()
            for i in range(n - 1, -1, -1):
                if parent[i] >= 0:
                    weight[parent[i]] += weight[i]
                    want[parent[i]] += want[i]
            shuffled = rng.permutation(n)
            place = np.argsort(shuffled)
            moved = np.where(parent[shuffled] < 0, -1, place[parent[shuffled]])
            assert (subtree_totals(moved, weight[shuffled], values[shuffled]) == want[shuffled]).all()
