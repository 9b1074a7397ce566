"""The tree of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pagepulse.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def tree(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for key in sorted(talks):
        for d in range(len(talks[key]) + 1):
            members[tuple(talks[key][:d])].append(key)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        ends = ",".join(str(i) for i in ids if len(talks[i]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), leaves,
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("width", [1, 3, 8])
def test_all_nodes_of_random_conversations(spark, width):
    draw = random.Random(width)
    talks = {i * 977 - 3000: [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "bé", "ab😀"])) for _ in range(draw.randrange(8))] for i in range(60)}
    talks |= {i: [("user", "hot"), ("assistant", "turn")] * 4 for i in range(100_000, 100_300)}
    rows = [(c, t, r, x, "clash", 1) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids, width).collect()
    assert {tuple(r) for r in found} == tree(talks)
    assert len(found) == len(tree(talks))


def test_nulls_repeated_rows_and_no_conversations(spark):
    rows = [(1, None, None, "first", "", 0), (1, 0, "user", None, "", 0), (1, 0, "user", None, "", 0), (2, None, "", "first", "", 0), (None, 0, "user", "lost", "", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    assert {tuple(r) for r in prefix_trie(turns).collect()} == tree({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    talks = {c: [("user", f"{i % 7}")for i in range(500 + c)] for c in range(3)}
    rows = [(c, t, r, x, "", 0) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert found.count() == 503
    top = found.where("depth = 0").first()
    assert (top.n_leaves, top.saved_tokens) == (1, 2 * 500 + 1)
