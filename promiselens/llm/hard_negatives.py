"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Anchors are clustered by direction. The angle between a row and the centre of a cluster, less the largest angle of a
member, bounds the row's score with every member. Each block of rows is therefore sorted once for a cluster, by that
bound, and all members walk the same list. A member stops when no later row can enter its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

ROWS = 16_384  # in a block
ANCHORS = 8192  # compared with a block in one task
MEMBERS = 256  # that walk a list together
CLUSTERS = 1024  # at most
SAMPLE = 50_000  # anchors from which the centres of clusters are learnt
FIRST_STEP = 1024  # rows of the list read at first; four times as many in all each time after
NONE = -np.inf


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def score_bounds(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, the highest score possible with any member, per unit of the member's length."""
    directions, _ = _units(members)
    centre, _ = _units(directions.mean(0, keepdims=True))
    spread = np.arccos(np.clip((directions @ centre[0]).min(), -1, 1))
    directions, lengths = _units(rows)
    angles = np.arccos(np.clip(directions @ centre[0], -1, 1))
    return lengths * (np.cos(np.maximum(angles - spread - 1e-6, 0)) + 1e-9)


def walk(
    members: np.ndarray,
    rows: np.ndarray,
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    least: np.ndarray,
    most: np.ndarray,
    count: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each member, the places and scores of the rows read until its results were certain.

    A member wants, for each of its ranges from ``least`` to ``most``, the ``count`` highest scores in that range;
    both have one row per member. ``allowed`` tells for some members and some rows which ones may be taken. Everything
    wanted is among the rows returned, ties included, together with other rows.
    """
    bounds = score_bounds(members, rows)
    order, lengths = np.argsort(-bounds, kind="stable"), np.linalg.norm(members, axis=1)
    walking, read, depth = np.arange(len(members)), np.empty((len(members), 0)), 0
    while walking.size:
        step = order[depth : max(FIRST_STEP, 4 * depth)]
        scores = members[walking] @ rows[step].T
        read = np.concatenate([read, np.where(allowed(walking, step), scores, NONE)], axis=1)
        depth += step.size
        done = np.full(walking.size, True)
        if depth < order.size:
            reachable = bounds[order[depth]] * lengths[walking]
            for low, high in zip(least[walking].T, most[walking].T):
                inside = np.where((read >= low[:, None]) & (read <= high[:, None]), read, NONE)
                worst = np.partition(inside, -count, axis=1)[:, -count] if depth >= count else NONE
                done &= reachable < np.maximum(worst, low)
        for at in np.flatnonzero(done):
            hits = np.flatnonzero(read[at] > NONE)
            yield walking[at], order[hits], read[at][hits]
        walking, read = walking[~done], read[~done]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to smaller ids."""
    if scores.size > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


def _clusters(anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Anchors that walk together: members of a cluster, in portions."""
    for _, own in anchors.groupby("cluster"):
        for start in range(0, len(own), MEMBERS):
            yield own.iloc[start : start + MEMBERS]


def _positives_in_block(count: int):
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["whole"])
            for own in _clusters(anchors):
                own_ids, own_labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
                open_range = np.full((len(own), 1), NONE), np.full((len(own), 1), np.inf)

                def allowed(who: np.ndarray, which: np.ndarray) -> np.ndarray:
                    return (own_labels[who, None] == labels[which]) & (own_ids[who, None] != ids[which])

                for at, places, scores in walk(_matrix(own["whole"]), vectors, allowed, *open_range, count):
                    best = _best(ids[places], scores, count)
                    out += [(own_ids[at], i, int(s)) for i, s in zip(ids[places[best]], scores[best])]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"]).astype("int64")

    return run


def _negatives_in_block(count: int, lowest: int, highest: int):
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["whole"])
            for own in _clusters(anchors):
                own_ids, own_labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
                positives = [[(p["positive_id"], p["positive_score"]) for p in x] for x in own["positives"]]
                size = max(map(len, positives))
                least, most = np.full((len(own), size), np.inf), np.full((len(own), size), NONE)
                for i, found in enumerate(positives):
                    for j, (_, score) in enumerate(found):
                        least[i, j], most[i, j] = -(-lowest * score // 100), highest * score // 100

                def allowed(who: np.ndarray, which: np.ndarray) -> np.ndarray:
                    return own_labels[who, None] != labels[which]

                for at, places, scores in walk(_matrix(own["whole"]), vectors, allowed, least, most, count):
                    for (positive_id, score), low, high in zip(positives[at], least[at], most[at]):
                        inside = np.flatnonzero((scores >= low) & (scores <= high))
                        best = inside[_best(ids[places[inside]], scores[inside], count)]
                        out += [(own_ids[at], positive_id, score, i, int(s)) for i, s in zip(ids[places[best]], scores[best])]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]).astype("int64")

    return run


def _cluster_anchors(anchors: DataFrame, size: int, dimensions: int) -> DataFrame:
    """The anchors with ``cluster`` and ``part``, a group of clusters or a part of one with about ANCHORS members."""
    padded = F.slice(F.concat("whole", F.array_repeat(F.lit(0).cast("long"), dimensions)), 1, dimensions)
    length = F.sqrt(F.aggregate(padded, F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    features = array_to_vector(F.transform(padded, lambda x: x / F.greatest(length, F.lit(1.0)))).alias("features")
    count = max(2, min(CLUSTERS, -(-size // MEMBERS)))
    placed = anchors.select("*", features)
    share = min(1.0, SAMPLE / size)
    model = KMeans(k=count, seed=1, maxIter=5, initSteps=1, predictionCol="cluster").fit(placed.sample(share, seed=1) if share < 1 else placed)
    placed = model.transform(placed).drop("features")
    sizes = placed.groupBy("cluster").agg(F.count("*").alias("members"))  # at most CLUSTERS rows
    before = F.sum("members").over(Window.orderBy("cluster")) - F.col("members")
    sizes = F.broadcast(sizes.select("cluster", "members", before.alias("before")))
    spread = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("members"))
    return placed.join(sizes, "cluster").withColumn("part", F.floor(spread / ANCHORS)).drop("before", "members")


def _meet(anchors: DataFrame, rows: DataFrame, parts: int, blocks: int, run: Callable, schema: str) -> DataFrame:
    """Results of ``run`` for every part of the anchors with every block of rows of as many dimensions."""

    def copies(table: DataFrame, name: str, count: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(name)
        return table.select("*", F.size("whole").alias("dims"), every).groupBy("dims", "part", "block")

    return copies(anchors, "block", blocks).cogroup(copies(rows, "part", parts)).applyInPandas(run, schema)


def _first(rows: DataFrame, by: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and ``whole``, an array of integers; a score is an inner product. The positives of an
    anchor are the ``positives`` other rows of its label that score highest. For each, the ``negatives`` rows of other
    labels follow that score highest between ``lowest`` and ``highest`` percent of it; ties go to the smaller vec_id.
    Only rows with as many dimensions are compared. Rows with a null id, label or array, or an empty array, take no
    part; of a repeated vec_id, the row with the lowest label and array does. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard-negatives")
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(whole) > 0")
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("own")).select("vec_id", "own.*")
    usable = write_table(usable.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), f"{folder}/rows")
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("whole")).alias("dims")).first()
    schema = "anchor_id long, positive_id long, positive_score long"
    if not sizes["anchors"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    blocks, parts = -(-sizes["rows"] // ROWS), -(-sizes["anchors"] // ANCHORS)
    rows = usable.select("vec_id", "label", "whole", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    anchors = write_table(_cluster_anchors(usable.where("anchor").drop("anchor"), sizes["anchors"], sizes["dims"]), f"{folder}/anchors")
    near = _meet(anchors, rows, parts, blocks, _positives_in_block(positives), schema)
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id"))
    near = write_table(near.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), f"{folder}/positives")
    in_block = _negatives_in_block(negatives, lowest, highest)
    found = _meet(anchors.join(near, "vec_id"), rows, parts, blocks, in_block, f"{schema}, negative_id long, negative_score long")
    best = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
