"""The prefix tree of conversations against one built node by node, with shards
so small that most nodes are shared between them."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from riskfeat.llm import prefix_trie
from riskfeat.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, ids string, n int, shard int"


def turns_table(spark, rows):
    return spark.createDataFrame([(*r, "elsewhere", 1, 2) for r in rows], SCHEMA).repartition(3)


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Made up for the tests: many share openings, some are equal or empty, one is long."""
    r = random.Random(5)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "🙂 x"), ("user", "hello")]
    found = {i: [r.choice(said) for _ in range(r.choice([0, 1, 2, 3, 5, 18, 35]))] for i in range(60)}
    found |= {i: found[3] for i in range(100, 130)}
    found[200] = found[5] + [r.choice(said) for _ in range(300)]
    return found


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(of) - 1) * len(node[-1][1]) if node else 0
    rows = set()
    for node, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(of), len(node), above, len(of), children[node], leaves[node], saved[node], digest))
    return rows


@pytest.mark.parametrize("turns_in_shard", [60, 200_000])
def test_equals_a_tree_built_by_hand(spark, monkeypatch, turns_in_shard):
    monkeypatch.setattr(prefix_trie, "TURNS_IN_SHARD", turns_in_shard)
    conversations = made_up_conversations()
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in build_trie(turns_table(spark, rows), everyone).collect()]
    expected = trie_by_hand(conversations)
    assert len(found) == len(expected)
    assert set(found) == expected


def test_missing_numbers_come_first_and_rows_without_id_are_ignored(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 7, "user", "a"), (None, 1, "user", "c"), (2, 8, "user", "b"), (2, 8, "user", "b")]
    found = build_trie(turns_table(spark, rows)).select("conv_id", "depth", "n_convs").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)]


def test_no_conversations(spark):
    assert build_trie(turns_table(spark, [])).collect() == []
