"""Token counts of the documents in flat token files without an index.

The files hold only token ids, one document after the other, each followed by an end id. Blocks are searched for end
ids in parallel. A scan over the blocks' summaries then tells each block where the document that runs into it began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

BLOCK_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _search(end_id: int, dtype: str, block_bytes: int):
    """Map blocks (path, length, block) to the positions of their end ids, counted in tokens from the file's start."""
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                start, total = row["block"] * block_bytes, row["length"] // width
                with store.open_input_file(path) as file:
                    size = min(block_bytes, width * total - start)
                    ids = np.frombuffer(file.read_at(size, start), dtype)
                ends = np.flatnonzero(ids == end_id) + start // width
                if start // width + ids.size == total and ids[-1] != end_id:
                    ends = np.append(ends, total)
                found = {"path": row["path"], "block": row["block"], "ends": ends.tolist()}
                yield pa.RecordBatch.from_pylist(
                    [found], pa.schema([("path", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))])
                )

    return run


def count_tokens(
    spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """path, number (from 0), start and n_tokens (without the end id) of every document in the files of ``folder``.

    ``dtype`` is numpy's name for the ids. ``block_bytes`` must be a multiple of its size. Tokens after the last
    end id are a document too; empty documents count 0; an incomplete id at the end of a file is ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where(F.col("length") >= width)
    whole = F.col("length") - F.col("length") % width
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((whole - 1) / block_bytes))).alias("block"))
    ends = write_table(
        blocks.repartition(max(1, blocks.count())).mapInArrow(
            _search(end_id, dtype, block_bytes), "path string, block long, ends array<long>"
        ),
        run_dir(spark, "ends"),
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = ends.select("path", "block", F.size("ends").alias("count"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    carried = summary.select(
        "path",
        "block",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"),
    )
    starts = F.transform(F.concat(F.array("last"), F.expr("slice(ends, 1, size(ends) - 1)")), lambda e: e + 1)
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    return (
        ends.where(F.size("ends") > 0)
        .join(carried, ["path", "block"])
        .select("path", "documents", F.posexplode(spans).alias("i", "at"))
        .select("path", (F.col("documents") + F.col("i")).alias("number"), "at.start", (F.col("at.end") - F.col("at.start")).alias("n_tokens"))
    )
