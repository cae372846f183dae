"""Exact percentiles of large groups, spread over several tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percentiles_of_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str, width: float, **shares: float) -> DataFrame:
    """Per group of ``keys`` the percentiles named in ``shares``, with linear interpolation between neighbours.

    ``counts`` has one row per group and distinct ``value``, with how often it occurs, and should be a stored table,
    as it is read twice. Values are first counted in ranges of ``width``; only the ranges that hold a wanted rank are
    then put in order, each range on its own. So no task needs all values of a group. Null keys form a group.
    """
    f = F.col
    ranges = counts.select(F.struct(*keys).alias("_key"), F.floor(f(value) / width).alias("_range"), f(value).alias("_value"), f(count).alias("_n"))
    by_range = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_key", "_range").agg(F.sum("_n").alias("_size")).select(
        "_key", "_range", "_size", F.coalesce(F.sum("_size").over(by_range), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy("_key")).alias("_total"),
    )

    def place(share: float) -> Column:
        return (f("_total") - 1) * F.lit(float(share))

    def holds(rank: Column, before: str, size: str) -> Column:
        return (rank >= f(before)) & (rank < f(before) + f(size))

    ranks = {(name, end): end(place(share)) for name, share in shares.items() for end in (F.floor, F.ceil)}
    wanted = F.lit(False)
    for rank in ranks.values():
        wanted = wanted | holds(rank, "_before", "_size")
    in_range = Window.partitionBy("_key", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    ordered = ranges.join(sizes.where(wanted), ["_key", "_range"]).withColumn(
        "_first", f("_before") + F.coalesce(F.sum("_n").over(in_range), F.lit(0))
    )
    neighbours = ordered.groupBy("_key", "_total").agg(
        *(F.max(F.when(holds(rank, "_first", "_n"), f("_value"))).alias(f"_{name}_{end.__name__}") for (name, end), rank in ranks.items())
    )

    def between(name: str, share: float) -> Column:
        low, high, part = f(f"_{name}_floor"), f(f"_{name}_ceil"), place(share) - F.floor(place(share))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name)

    return neighbours.select("_key.*", *(between(name, share) for name, share in shares.items()))
