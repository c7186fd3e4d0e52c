"""The trie of conversations against one built turn by turn. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from podium.llm import prefix_trie as module
from podium.llm.prefix_trie import prefix_trie
from tests.llm.helpers import rows

TURNS = "conv_id long, turn long, role string, text string"


def by_hand(conversations):
    """The nodes' rows, from a dictionary of each conversation's list of (role, text)."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1].encode().split()) if node else 0
    for node, of in members.items():
        ends = ",".join(str(c) for c in of if len(conversations[c]) == len(node))
        yield (of[0], len(node), members[node[:-1]][0] if node else None, len(of), children[node], leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


def check(spark, conversations):
    turns = [(c, i, *t) for c, each in conversations.items() for i, t in enumerate(each)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(turns, TURNS), ids)
    assert rows(found) == sorted(by_hand(conversations), key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("block", [1, 2, 4])
def test_random_tries(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    draw = random.Random(block)
    some = {c: [(draw.choice(["user", "bot"]), draw.choice(["a b", "c  d e"]))] * draw.randrange(2) for c in range(10)}
    for c in range(10, 90):
        opening = some[draw.randrange(c)]
        some[c] = opening[: draw.randrange(len(opening) + 1)] + [("user", " ".join("x" * draw.randrange(1, 4)))] * draw.randrange(7)
    # Long equal conversations, and one that goes on alone.
    some |= {c: [("user", f"turn {i}") for i in range(60)] for c in (100, 101, 102)} | {103: [("user", f"turn {i}") for i in range(200)]}
    check(spark, some)


def test_conversations_without_turns(spark):
    check(spark, {3: [], 1: [], 12: []})
    check(spark, {3: [], 1: [("user", "hello")]})


def test_odd_turns(spark):
    turns = spark.createDataFrame(
        [(1, None, "user", "first"), (1, 5, None, None), (1, 5, None, None), (None, 1, "user", "lost"), (2, 0, "user", "first"), (2, 9, "", "")], TURNS
    ).selectExpr("*", "1 as id", "2 as depth")
    found = rows(prefix_trie(turns).select("depth", "conv_id", "n_convs", "n_children"))
    assert found == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 1, 1, 0)]
    assert prefix_trie(turns.where("false")).count() == 0
