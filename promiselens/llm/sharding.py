"""Shards along a Hilbert curve through several metadata dimensions.

Rows close in language, source and size get close places on the curve. Shards are runs of the curve, so a filter on
any of these columns can skip most shards by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.functions.ordering import number_rows

BITS = 5  # each dimension has 2**BITS cells


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of ``cells`` (rows x dimensions, each under 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            inverted = (x[i] >> level & 1).astype(bool)
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | x[i] >> level & 1
    return index


def _free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to be no column of ``df``."""
    while name in df.columns:
        name = f"_{name}"
    return name


def _with_ordinals(df: DataFrame, dimensions: list[str]) -> tuple[DataFrame, list[str]]:
    """Add a number for each dimension that follows its order; null comes first.

    The distinct values of other than numeric columns are sorted as whole strings and numbered. Spark sends their
    numbers to every task only if they are few.
    """
    names = []
    for dimension in dimensions:
        name = _free_name(df, f"{dimension}_ordinal")
        if isinstance(df.schema[dimension].dataType, T.NumericType):
            df = df.withColumn(name, F.coalesce(F.col(dimension).cast("double"), F.lit(float("-inf"))))
        else:
            text = F.col(dimension).cast("string")
            value = _free_name(df, "value")
            values = df.select(text.alias(value)).where(F.col(value).isNotNull()).distinct()
            df = df.join(number_rows(values, [F.col(value)], name), text == F.col(value), "left").drop(value)
            df = df.withColumn(name, F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
        names.append(name)
    return df, names


def on_curve(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``curve``: every dimension is cut at its quantiles over all rows, then indexed."""
    df, ordinals = _with_ordinals(df.drop("curve"), dimensions)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    # a few cut points for each dimension
    cuts = df.agg(*(F.percentile_approx(o, shares, 10_000).alias(f"q{i}") for i, o in enumerate(ordinals))).first()

    @F.arrow_udf(T.LongType())
    def place(*columns: pa.Array) -> pa.Array:
        cells = [np.searchsorted(q or [0.0], c.to_numpy(zero_copy_only=False), "right") for q, c in zip(cuts, columns)]
        return pa.array(hilbert_index(np.stack(cells, 1), bits))

    return df.withColumn("curve", place(*ordinals)).drop(*ordinals)


def shard_rows(df: DataFrame, dimensions: list[str], ties: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard); shards differ by one row at most.

    ``ties`` orders rows at one place of the curve. Rows that are equal there too may change places. Columns of
    ``df`` called curve, shard or slot are replaced.
    """
    place = _free_name(df, "place")
    placed = number_rows(on_curve(df, dimensions), [F.col(c) for c in ("curve", *ties)], place)
    total = placed.count()
    shard = F.floor((F.col(place) - 1) * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    return placed.withColumn("shard", shard).withColumn("slot", (F.col(place) - 1 - first).cast("long")).drop(place)


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents in the order of their shards and slots, in one folder per shard.

    Columns of ``docs`` called shard or slot are replaced.
    """
    at = placed.select("doc_id", "shard", "slot")
    (
        docs.drop("shard", "slot")
        .join(at, "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 16 shards by language, source and size; copies of a text lie side by side where these agree."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(docs, ["lang", "source", "size"], ["text_crc32", "doc_id"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
