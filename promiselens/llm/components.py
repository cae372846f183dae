"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node with a link to another one.

    ``links`` has two columns of one orderable type; direction, repeats, self-links and nulls don't matter. Each
    round moves the larger neighbours of a node to the smallest one, then the node itself, which needs a number of
    rounds that grows with the logarithm of the table. Every round is written to the shared folder, so a lost
    executor costs one round at most. The largest smaller neighbour comes from a plain aggregation, so hubs are
    reduced before the shuffle.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges, before, turn = write_table(edges.distinct(), f"{folder}/0"), None, 0
    while (now := _state(edges)) != before:
        before, turn = now, turn + 1
        edges = write_table(_to_smallest(_larger_to_smallest(edges)), f"{folder}/{turn}")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of the node and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "at")
    moved = edges.join(smallest, F.col("v") == F.col("at"), "left")
    return moved.select("u", F.coalesce("m", "v").alias("v")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "at")
    both = edges.join(smallest, F.col("u") == F.col("at")).select("u", "v", "m")
    smaller = both.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return both.select("u", F.col("m").alias("v")).union(smaller).distinct()
