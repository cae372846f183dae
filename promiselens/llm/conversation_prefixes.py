"""The tree of all beginnings that conversations share, built by peeling off last turns.

A node is a distinct beginning of some number of turns. Starting with the longest conversations, those that end at a
depth are merged with the nodes that are left from below, which completes the nodes of that depth; then the last turn
is stripped and the rest is grouped again. Each node is found and summed up in that one pass.

Levels with very large subtrees are peeled by one shuffle each. Everything below them is split into bounded groups of
whole subtrees, and each group is peeled in one task, so the depth of the longest conversation doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

GROUP_TURNS = 20_000  # turns peeled in one task at once
_KEY_BYTES = 16
_NODE = "depth int, node binary, parent binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def gather_turns(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of (role, text) by turn, null first; ties by role and text.

    Null roles and texts become empty; rows with a null conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    found = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", role, text).alias("own"))
    rows = found.groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("rows"))
    return rows.select("conv_id", F.transform("rows", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A key of each beginning of a conversation, and the UTF-8 bytes of each turn's text."""
    for batch in batches:
        keys, sizes = [], []
        for turns in batch["turns"]:
            state, own, lengths = hashlib.sha256(), [], []
            for turn in turns:
                role, text = turn["role"].encode(), turn["text"].encode()
                state.update(b"%d:%d:" % (len(role), len(text)) + role + text)
                own.append(state.digest()[:_KEY_BYTES])
                lengths.append(len(text))
            keys.append(own)
            sizes.append(lengths)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "keys": keys, "sizes": sizes})


def _peel_below(top: int):
    """Peel a group of whole subtrees down to the nodes of depth ``top`` + 1."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        paths = list(zip(rows["keys"], rows["sizes"]))
        ended = defaultdict(list)
        for i, (conv_id, count) in enumerate(zip(rows["conv_id"], rows["n_convs"])):
            ended[len(paths[i][0])].append((i, conv_id, count, 0, 0, 0))
        left, out = [], []
        for depth in range(max(ended), top, -1):
            nodes = {}
            for i, *own in [*ended[depth], *left]:
                node = nodes.setdefault(paths[i][0][depth - 1], [i, own[0], 0, 0, 0, 0])
                node[1] = min(node[1], own[0])
                for k in range(1, 5):
                    node[k + 1] += own[k]
            left = []
            for key, (i, conv_id, n_convs, n_children, n_leaves, saved) in nodes.items():
                n_leaves, saved = max(n_leaves, 1), saved + (n_convs - 1) * int(paths[i][1][depth - 1])
                parent = paths[i][0][depth - 2] if depth > 1 else b""
                out.append((depth, key, parent, conv_id, n_convs, n_children, n_leaves, saved, paths[i][0][:top], paths[i][1][:top]))
                left.append((i, conv_id, n_convs, 1, n_leaves, saved))
        kept = [x[:8] + ((x[8], x[9]) if x[0] == top + 1 else (None, None)) for x in out]
        return pd.DataFrame(kept, columns=[c.split()[0] for c in _NODE.split(", ")] + ["keys", "sizes"])

    return run


def _peel_level(ended: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """The nodes of one depth, from the conversations that end there and the nodes one level below."""
    nothing = {c: F.lit(0).cast("long") for c in ("n_children", "n_leaves", "saved_bytes")}
    columns = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "keys", "sizes"]
    rows = ended.where(F.size("keys") == depth).withColumns(nothing).select(columns)
    rows = rows.union(below.withColumn("n_children", F.lit(1).cast("long")).select(columns))

    def key(at: int) -> Column:
        return F.element_at("keys", at) if at else F.lit(b"")

    nodes = rows.groupBy(key(depth).alias("node")).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in columns[1:5]),
        *(F.any_value(c).alias(c) for c in columns[5:]),
    )
    last_bytes = F.element_at("sizes", depth) if depth else F.lit(0)
    return nodes.select(
        F.lit(depth).alias("depth"),
        "node",
        (key(depth - 1) if depth else F.lit(None).cast("binary")).alias("parent"),
        "conv_id",
        "n_convs",
        "n_children",
        F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        (F.col("saved_bytes") + (F.col("n_convs") - 1) * last_bytes).alias("saved_bytes"),
        "keys",
        "sizes",
    )


def _large_levels(paths: DataFrame, group_turns: int) -> tuple[int, int]:
    """The deepest level with a subtree too large for one task (0 if none), and the number of turns below it."""
    turns = paths.select(F.size("keys").alias("length"), F.posexplode("keys").alias("above", "node"))
    under = turns.groupBy("node").agg(
        (F.max("above") + 1).alias("depth"), F.sum(F.col("length") - F.col("above")).alias("turns"), F.count("*").alias("paths")
    )
    top = under.where((F.col("paths") > 1) & (F.col("turns") > group_turns)).agg(F.max("depth")).first()[0] or 0
    return top, turns.where(F.col("above") >= top).count()


def prefix_tree(conversations: DataFrame, group_turns: int = GROUP_TURNS) -> tuple[DataFrame, DataFrame]:
    """The tree of shared beginnings, and the node at which each conversation ends.

    ``conversations`` has a unique conv_id and ``turns`` as from ``gather_turns``; one without turns ends at the root.
    The first table has one row per node: depth, node (a key), parent (null for the root), conv_id (the smallest
    that begins so), parent_conv_id, n_convs, n_children, n_leaves and saved_bytes. The latter two cover the whole
    subtree; saved_bytes is the text that needn't be processed again if every node is processed once. The second
    table has conv_id and node. Without conversations both are empty. Subtrees of more than ``group_turns`` turns are
    peeled by shuffles, smaller ones inside tasks; the result is the same. Other columns are ignored.
    """
    spark = conversations.sparkSession
    folder = run_dir(spark, "conversation-prefixes")
    found = conversations.select("conv_id", "turns").mapInPandas(_paths, "conv_id long, keys array<binary>, sizes array<int>")
    paths = write_table(found, f"{folder}/paths")
    end = F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(b"")).alias("node")
    ends = paths.select("conv_id", end)
    same = paths.groupBy(end).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("keys").alias("keys"), F.any_value("sizes").alias("sizes")
    )
    same = write_table(same.drop("node"), f"{folder}/distinct")

    top, turns_below = _large_levels(same, group_turns)
    group = F.pmod(F.xxhash64(F.element_at("keys", top + 1)), F.lit(-(-turns_below // group_turns) or 1))
    deep = same.where(F.size("keys") > top).groupBy(group.alias("group"))
    levels = [write_table(deep.applyInPandas(_peel_below(top), f"{_NODE}, keys array<binary>, sizes array<int>"), f"{folder}/below")]
    for depth in range(top, -1, -1):
        below = levels[-1].where(F.col("depth") == depth + 1)
        levels.append(write_table(_peel_level(same, below, depth), f"{folder}/{depth}"))

    nodes = reduce(DataFrame.union, levels).drop("keys", "sizes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left"), ends
