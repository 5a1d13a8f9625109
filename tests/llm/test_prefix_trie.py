"""The conversation trie against plain dictionaries, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from limitwise.llm.digests import ids_sha256
from limitwise.llm.prefix_trie import fattest, prefix_trie


def brute_force(conversations):
    """{(smallest member, depth): (parent's, members, children, leaves, saved, ends)} from {id: turns}."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return {
        (min(found), len(node)): (
            min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
            sorted(c for c in found if len(conversations[c]) == len(node)),
        )
        for node, found in members.items()
    }


def test_fattest():
    for high in range(1, 70):
        for low in range(high):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


@pytest.mark.parametrize("batch_turns", [1, 40, 200_000])
def test_trie_equals_brute_force(spark, batch_turns):
    rng = random.Random(batch_turns)
    said = [("user", "hé"), ("user", ""), ("", "user"), ("bot", "\U0001f600 yes"), (None, None)]
    conversations = {i * 3: [rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.randrange(9))] for i in range(150)}
    conversations[7] = [said[0]] * 90
    conversations[8] = [said[0]] * 70 + [said[1]] * 9
    conversations |= {1000 + i: [said[3], said[0]] for i in range(40)}
    # A null order comes first.
    rows = [(c, i if i else None, *turn, 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 1)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv long, at int, role string, text string, node int").repartition(6)
    every = spark.createDataFrame([(c,) for c in conversations], "conv long")
    nodes, ends = prefix_trie(turns, "conv", "at", "role", "text", every, batch_turns)
    ended = defaultdict(list)
    for row in ends.collect():
        ended[bytes(row.node)].append(row.conversation)
    got = {
        (r.conversation, r.depth): (
            r.parent_conversation, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(ended[bytes(r.node)])
        )
        for r in nodes.collect()
    }
    assert got == brute_force({c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()})


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv long, at int, role string, text string")
    nodes, ends = prefix_trie(empty, "conv", "at", "role", "text")
    assert nodes.collect() == ends.collect() == []


def test_digest_of_ids(spark):
    rng = random.Random(1)
    groups = {"many": rng.sample(range(-9000, 30000), 5000), "one": [7], "twice": [12, 3, 12, 100]}
    rows = [(group, i) for group, ids in groups.items() for i in ids] + [(None, 5), ("one", None)]
    rng.shuffle(rows)
    got = ids_sha256(spark.createDataFrame(rows, "name string, id long"), "name", "id").collect()
    expected = {g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for g, ids in groups.items()}
    assert {row["group"]: row["ids_sha256"] for row in got} == expected
