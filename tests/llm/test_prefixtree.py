"""Conversation prefix trees against a plain-Python tree. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from obslake.llm.prefixtree import NODE_COLUMNS, prefix_tree

TURNS = "conv_id long, turn int, role string, text string, words string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(c) for c in children[node]]
        return own + sum(p[0] for p in parts), sum(p[1] for p in parts) or 1

    found = set()
    for node, convs in members.items():
        saved, leaves = below(node)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, digest))
    return found


def built(spark, conversations):
    rows = [(c, i, *t, "x", "y") for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = prefix_tree(spark.createDataFrame(rows, TURNS), members)
    assert tuple(tree.columns) == NODE_COLUMNS
    rows = [tuple(r) for r in tree.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_tree(spark, seed):
    rng = random.Random(seed)
    texts = ["yes", "no, thanks a lot", "", "tell me more\nplease", "yes"]
    conversations = {
        c * 700: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for c in range(-3, 300)
    }
    assert built(spark, conversations) == plain_tree(conversations)


def test_copies_in_several_pieces_and_a_long_conversation(spark):
    copied = {c: [("user", "hello there"), ("assistant", "hi")] for c in range(0, 30_000, 3)}
    long = {1: [("user", "hello there")] + [("assistant", f"part {i}") for i in range(400)]}
    prefix = {2: [("user", "hello there")], 4: []}
    conversations = copied | long | prefix
    rows = built(spark, conversations)
    assert len(rows) == 1 + 1 + 1 + 400
    by_depth = {(r[0], r[1]): r for r in rows}
    assert by_depth[0, 0][2:7] == (None, len(conversations), 1, 2, (len(copied) + 1) * 2 + len(copied) - 1)
    ends = hashlib.sha256(",".join(map(str, copied)).encode()).hexdigest()
    assert by_depth[0, 2][3:] == (len(copied), 0, 1, len(copied) - 1, ends)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 1, "", ""), (2, 2, "user", "a b")]
    tree = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in tree.collect()}
    assert got == {(1, 0, 2, 1, 2), (1, 1, 2, 1, 2), (1, 2, 2, 1, 2), (1, 3, 1, 1, 0)}


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
