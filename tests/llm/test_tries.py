"""The prefix tree of conversations against one built with dictionaries; all turns are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest

from fleetpulse.llm import tries

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def expected(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        parts = [below[c] for c in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *below[n])
                  for n in members)


def nodes(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING, depth STRING")
    found, members = tries.prefix_tree(turns, ids)
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in found.collect()), members


@pytest.mark.parametrize("shard", [7, 10_000])
def test_nodes_equal_those_of_a_plain_tree(spark, shard):
    rng = random.Random(3)
    made = {k: [(rng.choice("ab"), " ".join("ok" * rng.randrange(1, 3) for _ in range(rng.randrange(3))))
                for _ in range(rng.randrange(1, 7))] for k in range(400)}
    made[400] = [("a", f"turn {k}") for k in range(300)]  # a long one, of which another is the start
    made[401] = made[400][:200]
    rows = [(k, n, role, text, "mine") for k, turns in made.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.range(403).select("id").withColumnRenamed("id", "conv_id")
    made[402] = []
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        found, members = nodes(spark, rows, ids)
        assert found == expected(made)
        assert members.count() == 403 and members.select("ending").distinct().count() == len(set(map(tuple, made.values())))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_missing_values_and_order(spark):
    rows = [(1, 5, "a", "later", ""), (1, None, None, None, ""), (2, 1, "", "", ""), (2, 1, "", "", ""), (3, None, "", "", "")]
    assert nodes(spark, rows)[0] == expected({1: [("", ""), ("a", "later")], 2: [("", ""), ("", "")], 3: [("", "")]})


def test_no_conversations(spark):
    assert nodes(spark, [])[0] == []


def test_double_array_leads_along_every_sequence():
    rng = np.random.default_rng(4)
    sequences = [rng.integers(1, 3000, rng.integers(0, 6)).tolist() for _ in range(3000)]
    flat = np.array([s for one in sequences for s in one])
    trie, states = tries.DoubleArray.pack(flat, np.concatenate([[0], np.cumsum([len(s) for s in sequences])]))
    at, reached = 0, {}
    for one in sequences:
        state = 0
        for k, symbol in enumerate(one):
            state = trie.child(state, symbol)
            assert state == states[at] and reached.setdefault(state, one[:k + 1]) == one[:k + 1]
            at += 1
    assert trie.child(0, 3001) == -1 and len(reached) == (trie.check >= 0).sum()
