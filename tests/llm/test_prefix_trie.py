"""The prefix trie against one built in plain Python.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from basketlens.llm.prefix_trie import NodeTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, high int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def found(spark, rows: list[tuple], without_turns: list[int] = ()) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)
    others = spark.createDataFrame([(c,) for c in without_turns], "conv_id long") if without_turns else None
    return sorted(map(tuple, prefix_trie(turns, others).collect()), key=str)


def test_shared_prefixes_and_a_conversation_with_most_of_the_turns(spark):
    draw = random.Random(5)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "yes", "no  thanks\n", "é x"])) for _ in range(draw.randrange(6))] for c in range(-20, 60)}
    # Longer than all others together, so that it lies in several slices; its copy shares all nodes.
    conversations[7] = conversations[3] + [("u", f"part {i % 50}") for i in range(400)]
    conversations[90] = conversations[7][:300] + [("a", "other end")]
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    assert found(spark, rows, [c for c, turns in conversations.items() if not turns]) == plain_trie(conversations)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "u", "first"), (None, 0, "u", "nobody's")]
    assert found(spark, rows) == plain_trie({1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first")]})


def test_turns_with_one_number_have_the_same_order_everywhere(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 0, "u", "b"), (2, 0, "u", "a")]
    assert [r[:4] for r in found(spark, rows) if r[1] == 2] == [(1, 2, 1, 2)]


def test_no_conversations(spark):
    assert found(spark, []) == []


def test_node_table_gives_every_digest_its_own_slot():
    draw = np.random.default_rng(1)
    high, low = draw.integers(0, 40, (2, 3000), dtype=np.uint64)
    table = NodeTable(high, low)
    pairs = set(zip(high.tolist(), low.tolist()))
    slots = table.slots(high, low)
    assert len(table) == len(pairs) and set(slots.tolist()) == set(range(len(pairs)))
    assert all((table.high[s], table.low[s]) == pair for s, pair in zip(slots, zip(high, low)))
    assert (table.slots(high + np.uint64(40), low) == -1).all()
