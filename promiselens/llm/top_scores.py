"""Exact highest inner products, by reading sorted lists only as far as needed.

Vectors are cut into slices of several dimensions. For a query, each slice gives one list of the candidates by their
partial score. The lists are read from the top, without looking up single candidates. What has been read bounds each
candidate's score from below and above; reading stops when no other candidate can reach the highest ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICES = 4
FIRST_DEPTH = 512
CANDIDATES = 8192  # in a block
QUERIES = 512


def _best(partial: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest sums over the rows of ``partial`` (slices x candidates), ties to smaller ids."""
    lists, size = partial.shape
    floor = partial.min(1)
    depth = min(size, max(FIRST_DEPTH, count))
    while True:
        if depth < size:
            read = np.argpartition(-partial, depth - 1, axis=1)[:, :depth]
            frontier = np.take_along_axis(partial, read, 1).min(1)
        else:
            read, frontier = np.tile(np.arange(size), (lists, 1)), floor
        found, place = np.unique(read, return_inverse=True)
        place = place.reshape(read.shape)
        lower = np.full((lists, found.size), floor[:, None])
        upper = np.full((lists, found.size), frontier[:, None])
        np.put_along_axis(lower, place, np.take_along_axis(partial, read, 1), 1)
        np.put_along_axis(upper, place, np.take_along_axis(partial, read, 1), 1)
        lower, upper = lower.sum(0), upper.sum(0)
        least = np.partition(lower, found.size - count)[found.size - count] if found.size >= count else None
        if depth == size or least is not None and frontier.sum() < least:
            break
        depth = min(size, 4 * depth)
    rows = found[upper >= least] if least is not None else found
    scores = partial[:, rows].sum(0)
    order = np.lexsort((ids[rows], -scores))[:count]
    return ids[rows[order]], scores[order]


def top_of_blocks(count: int):
    """For a block of queries and one of candidates, the highest candidates of each query."""

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            ids = candidates["vec_id"].to_numpy()
            asked, given = (np.stack(x["whole"].to_numpy()).astype(np.float64) for x in (queries, candidates))
            slices = min(SLICES, given.shape[1])
            columns = [x.T.copy() for x in np.array_split(given, slices, axis=1)]
            for query_id, query in zip(queries["vec_id"], asked):
                partial = np.stack([q @ c for q, c in zip(np.array_split(query, slices), columns)])
                best, scores = _best(partial, ids, min(len(ids), count + 1))
                other = best != query_id
                out += [(query_id, i, int(s)) for i, s in zip(best[other][:count], scores[other][:count])]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_scores(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``count`` highest integer inner products of each query.

    ``vectors`` has vec_id and ``whole``, an array of integers. Candidates are all other rows with as many
    dimensions; ties go to the smaller vec_id. Rows with a null id or array take no part; of a repeated vec_id, one
    row does. Queries and candidates meet block by block, and each pair of blocks passes on only its highest scores.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(whole) > 0").dropDuplicates(["vec_id"])
    sizes = usable.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("q")).first()
    c_blocks, q_blocks = -(-max(sizes["n"], 1) // CANDIDATES), -(-max(sizes["q"], 1) // QUERIES)

    def blocks(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.select(
            "vec_id",
            "whole",
            F.size("whole").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other),
        ).groupBy("dims", "qb", "cb")

    queries = blocks(usable.where(is_query), "qb", q_blocks, "cb", c_blocks)
    candidates = blocks(usable, "cb", c_blocks, "qb", q_blocks)
    found = queries.cogroup(candidates).applyInPandas(top_of_blocks(count), "query_id long, vec_id long, score long")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, count)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
    )


def whole_components(vector: Column, steps: int = 256) -> Column:
    """The components in steps of 1/``steps``, rounded down; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def whole_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id and ``whole``, as from ``whole_components``."""
    return embeddings.select("vec_id", whole_components(F.col("embedding"), steps).alias("whole"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest scores among all vectors for each whose id is divisible by 50."""
    return top_scores(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), F.col("vec_id") % 50 == 0)
