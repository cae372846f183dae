"""The tree of shared beginnings against brute force."""

import random

import pytest

from promiselens.llm.conversation_prefixes import gather_turns, prefix_tree


def by_brute_force(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        children = [x for x in members if len(x) == len(node) + 1 and x[:-1] == node]
        leaves[node] = sum(leaves[x] for x in children) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in children)
        parent = min(members[node[:-1]]) if node else None
        found.add((len(node), min(members[node]), parent, len(members[node]), len(children), leaves[node], saved[node]))
    return found


@pytest.mark.parametrize("group_turns", [5, 20_000])
def test_tree_equals_brute_force(spark, group_turns):
    # Made-up chat turns: few different ones, so that conversations share beginnings.
    rng = random.Random(5)
    turns = {i: [(rng.choice("ua"), rng.choice(["yes", "nö", ""])) for _ in range(rng.choice([1, 2, 3, 9]))] for i in range(80)}
    turns |= {i: [("u", "hello"), ("a", "hi"), ("u", "bye")] for i in range(100, 140)}  # copies
    rows = [(c, t, *turn) for c, own in turns.items() for t, turn in enumerate(own)]
    rows += [(200, None, None, "first"), (200, 0, "u", None), (200, 0, "u", None), (None, 0, "u", "lost")]
    turns[200] = [("", "first"), ("u", ""), ("u", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, depth string")
    nodes, ends = prefix_tree(gather_turns(table), group_turns)
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    found = nodes.select(columns).collect()
    expected = by_brute_force(turns)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    ended = ends.join(nodes.select("node", "depth"), "node").collect()
    assert {r.conv_id: r.depth for r in ended} == {c: len(own) for c, own in turns.items()}


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([(3, []), (4, [])], "conv_id long, turns array<struct<role string, text string>>")
    nodes, ends = prefix_tree(empty)
    assert [(r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in nodes.collect()] == [(0, 3, 2, 1)]
    assert ends.count() == 2
    assert [x.count() for x in prefix_tree(empty.limit(0))] == [0, 0]
