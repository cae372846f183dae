"""Near-duplicate documents by chosen paths over minwise tokens, confirmed on full shingle sets.

Every document's set of word shingles is embedded as minwise tokens: a coordinate of two sets agrees with a
probability equal to their Jaccard similarity. Several independent trees branch the documents by selected tokens;
nodes that are still large are branched again, small ones are compared exhaustively by their tokens. What looks
similar there forms loose clusters, and inside these the links are found on the full sets. Documents with equal
sets are handled as one, so a group of copies costs one row, whatever its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.llm.components import connected_components
from promiselens.llm.quality import binomial_cdf
from promiselens.llm.words import LOWER_ASCII, mix, shingle_hashes, texts, word_hashes
from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

TOKENS = 64  # minwise tokens of a document, 16 bits each
FIRST_DEPTH = 3  # tokens that name a node of the first level
BRANCHES = 2  # tokens chosen for each further level
MAX_DEPTH = 9
NODE_LIMIT = 4096  # documents of a node that is compared exhaustively
BLOCK_SHINGLES = 4_000_000  # shingles that one confirming task holds of a cluster, twice


def _shingles(data: np.ndarray | None, size: int) -> np.ndarray:
    """Distinct shingles; a shorter text counts as one shingle; none without words."""
    words = word_hashes(LOWER_ASCII[data]) if data is not None else np.zeros(0, np.uint64)
    if 0 < words.size < size:
        return shingle_hashes(words, words.size)
    return np.unique(shingle_hashes(words, size))


def _tokens(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The 16 low bits of the mixed minimum of every coordinate."""
    least = np.full(seeds.size, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, shingles.size, 4096):
        part = shingles[i : i + 4096]
        np.minimum(least, (part[:, None] * seeds).min(0), out=least)
    return mix(least).astype(np.uint16)


def _coordinates(tree: int, depth: int, branch: int, count: int) -> np.ndarray:
    rng = np.random.default_rng([tree, depth, branch])
    return rng.choice(TOKENS, count, replace=False)


def _node(path: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    for column in tokens.T:
        path = mix(path * np.uint64(3) + column.astype(np.uint64) + np.uint64(1))
    return path


def trees_for(threshold: float, recall: float) -> int:
    """Independent trees that bring two sets at the threshold together in one at least, with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**FIRST_DEPTH))


def least_alike(threshold: float, recall: float) -> int:
    """The most tokens that may be asked for, so that two sets at the threshold have them with this probability."""
    return next(k for k in range(TOKENS, -1, -1) if k == 0 or binomial_cdf(k - 1, TOKENS, threshold) <= 1 - recall)


def sketch(docs: DataFrame, shingle_words: int, trees: int) -> DataFrame:
    """doc_id, number of shingles, a 128-bit key of the set, its tokens, and its first node in every tree.

    No two trees share a token at their first level, so that they miss a pair independently.
    """
    kind = T.StructType(
        [
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_key", T.BinaryType()),
            T.StructField("tokens", T.BinaryType()),
            T.StructField("nodes", T.BinaryType()),
        ]
    )

    @F.arrow_udf(kind)
    def of_text(column: pa.Array) -> pa.Array:
        chosen = np.arange(trees * FIRST_DEPTH).reshape(trees, FIRST_DEPTH)
        seeds = mix(np.arange(1, max(TOKENS, chosen.size) + 1, dtype=np.uint64)) | np.uint64(1)
        roots = np.arange(trees, dtype=np.uint64)
        sizes, keys, tokens, nodes = [], [], [], []
        for data in texts(column):
            found = _shingles(data, shingle_words)
            sizes.append(found.size)
            if not found.size:
                keys.append(None), tokens.append(None), nodes.append(None)
                continue
            keys.append(np.array([found.sum(), mix(found).sum()], np.uint64).tobytes())
            own = _tokens(found, seeds)
            tokens.append(own[:TOKENS].tobytes())
            nodes.append(_node(roots, own[chosen]).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (keys, tokens, nodes))], kind.names
        )

    return docs.select("doc_id", of_text("text").alias("s")).select("doc_id", "s.*")


def _longs(column: pa.Array) -> pa.Array:
    """Binary values holding 64-bit numbers, as lists."""
    return pa.array([np.frombuffer(x, np.int64) for x in column.to_pylist()], pa.list_(pa.int64()))


def _first_nodes(sets: DataFrame) -> DataFrame:
    as_longs = F.arrow_udf(_longs, T.ArrayType(T.LongType()))
    return sets.select("doc_id", F.posexplode(as_longs("nodes")).alias("tree", "node"))


def _branched(large: DataFrame, sets: DataFrame, depth: int) -> DataFrame:
    """The children of large nodes: each document follows several further tokens."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def children(tree: pa.Array, node: pa.Array, tokens: pa.Array) -> pa.Array:
        out = []
        for t, n, own in zip(tree.to_pylist(), node.to_numpy().view(np.uint64), tokens.to_pylist()):
            own = np.frombuffer(own, np.uint16)
            chosen = np.array([_coordinates(t, depth, b, 1) for b in range(BRANCHES)])
            out.append(_node(mix(n + np.arange(BRANCHES, dtype=np.uint64)), own[chosen]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return large.join(sets.select("doc_id", "tokens"), "doc_id").select(
        "doc_id", "tree", F.explode(children("tree", "node", "tokens")).alias("node")
    )


def _alike(tokens: np.ndarray, one: np.ndarray, least: int) -> np.ndarray:
    return np.count_nonzero(tokens == one, axis=-1) >= least


def _node_links(ids: np.ndarray, tokens: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Links that join everything alike in one node: from each document reached to all that aren't yet."""
    rest = np.arange(ids.size)
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            at = reached.pop()
            same = _alike(tokens[rest], tokens[at], least)
            for i in rest[same]:
                yield ids[at], ids[i]
            reached.extend(rest[same])
            rest = rest[~same]


def _compare_nodes(least: int):
    """Map sorted rows (node, doc_id, tokens) to loose links; a node may span several batches."""

    def links(ids: np.ndarray, nodes: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if nodes.size else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, nodes.size])
        pivot = np.repeat(starts, sizes)
        same = _alike(tokens, tokens[pivot], least)
        joined = same & (pivot != np.arange(nodes.size))
        found = [np.c_[ids[pivot[joined]], ids[joined]]]
        for start, size, alike in zip(starts, sizes, np.add.reduceat(same, starts) if starts.size else []):
            if size > 2 and alike < size:
                rows = slice(start, start + size)
                found.append(np.array(list(_node_links(ids[rows], tokens[rows], least)), np.int64).reshape(-1, 2))
        pairs = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TOKENS), np.uint16))
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
            new = (batch.column("doc_id").to_numpy(), batch.column("node").to_numpy(), tokens)
            ids, nodes, tokens = (np.concatenate(x) for x in zip(kept, new))
            last = int(np.searchsorted(nodes, nodes[-1])) if nodes.size else 0
            yield links(ids[:last], nodes[:last], tokens[:last])
            kept = (ids[last:], nodes[last:], tokens[last:])
        yield links(*kept)

    return run


def _in_blocks(large: DataFrame, node_limit: int) -> DataFrame:
    """Large nodes as pairs of blocks, which together have about ``node_limit`` documents."""
    blocks = F.ceil(2 * F.col("size") / node_limit)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    other = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: x != F.col("own"))).alias("other")
    paired = large.select("node", "doc_id", "size", own.alias("own")).select("node", "doc_id", "own", other)
    return paired.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id")


def loose_links(sets: DataFrame, least: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links between sets that share a node and at least so many tokens."""
    nodes, small, depth = _first_nodes(sets), [], FIRST_DEPTH
    while True:
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = write_table(nodes.join(sizes, "node"), run_dir(sets.sparkSession, "nodes"))
        large = sized.where(F.col("size") > node_limit)
        depth += 1
        small.append(sized.where(F.col("size") <= node_limit).select("node", "doc_id"))
        if large.isEmpty():
            break
        if depth > MAX_DEPTH:  # many documents with a common template: all of them are compared
            small.append(_in_blocks(large, node_limit))
            break
        nodes = _branched(large, sets, depth)
    members = reduce(DataFrame.union, small)
    return (
        members.join(sets.select("doc_id", "tokens"), "doc_id")
        .select("node", "doc_id", "tokens")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
        .mapInArrow(_compare_nodes(least), "a long, b long")
        .distinct()
    )


def _confirm(percent: int):
    """Links of one cluster (or of two of its blocks) whose full sets are similar enough."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        ids, sets = group["doc_id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([x.size for x in sets], np.int64)
        values, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)]
        rest, found, present = np.arange(ids.size), [], np.zeros(values.size, bool)
        while rest.size > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and rest.size:
                at = reached.pop()
                own = flat[starts[at] : starts[at + 1]]
                near = rest[100 * np.minimum(sizes[rest], own.size) >= percent * np.maximum(sizes[rest], own.size)]
                present[own] = True
                shared = np.array([np.count_nonzero(present[flat[starts[i] : starts[i + 1]]]) for i in near], np.int64)
                present[own] = False
                linked = near[100 * shared >= percent * (sizes[near] + own.size - shared)]
                found += [(ids[at], ids[i]) for i in linked]
                reached.extend(linked)
                rest = rest[~np.isin(rest, linked)]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    return links


def confirmed_links(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Exact links inside loose clusters (node, component, n_shingles), enough to join what belongs together.

    A cluster with more shingles than a task should hold is split into blocks, and each two blocks are compared.
    """

    @F.arrow_udf(T.BinaryType())
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([_shingles(x, shingle_words).tobytes() for x in texts(column)], pa.binary())

    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("IF(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> own))")
    placed = clusters.join(blocks, "component").withColumn("own", own).withColumn("other", F.explode(others))
    placed = placed.select(
        F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("b1"), F.greatest("own", "other").alias("b2")
    )
    return (
        docs.select("doc_id", "text")
        .join(placed, "doc_id")
        .select("component", "b1", "b2", "doc_id", shingles("text").alias("shingles"))
        .groupBy("component", "b1", "b2")
        .applyInPandas(_confirm(percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, recall: float = 0.99999, node_limit: int = NODE_LIMIT
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of ``shingle_words``-word shingles (A-Z in lower case) have a Jaccard
    similarity of ``percent`` % or more; a component is what links join, named by its smallest doc_id, and only
    that document is kept. ``recall`` is the least probability that two documents right at the threshold are compared
    in full. Where more than ``node_limit`` documents begin alike, they are branched further, and 0.99998 of such pairs
    are (a pair of 80 % stays together in 94 % of all branched nodes, and one of 18 trees is enough).
    Texts that are null or have no words are linked with nothing. Rows without a doc_id are returned unlinked and
    kept. Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    threshold, each = percent / 100, (1 + recall) / 2  # half of the misses for the trees, half for the tokens
    sketches = write_table(sketch(docs, shingle_words, trees_for(threshold, each)), run_dir(spark, "sketches"))
    named = sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    copies = named.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    one_each = write_table(
        named.join(copies, "set_key").where("doc_id = first_id").dropDuplicates(["doc_id"]), run_dir(spark, "sets")
    )
    clusters = connected_components(loose_links(one_each, least_alike(threshold, each), node_limit))
    clusters = clusters.join(one_each.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    linked = connected_components(confirmed_links(docs, clusters, shingle_words, percent))
    placed = copies.join(linked, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("found")
    )
    component = F.coalesce("found", "doc_id")
    return sketches.join(placed, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 80 % or more of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller doc_id."""
    dropped = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
