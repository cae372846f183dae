"""Streaming sources and restart-safe sinks.

Every job writes through a checkpoint, so a restart resumes from the last
committed micro-batch. Table-shaped results are kept as versioned tables:
micro-batch ``n`` writes its rows to partition ``batch_id=n`` (overwriting that
partition only, so replaying a batch after a failure rewrites the same
files), and the current state of a key is its row in the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promiselens.sources.sinks import is_file, path_exists


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file, on any file system Spark reads).

    ``max_files_per_trigger`` bounds a micro-batch; without it, each takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_version(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store ``batch`` as version ``batch_id`` of the versioned table at ``target``.

    An empty batch leaves an empty file, so the table can always be read.
    """
    batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def merging_writer(target: str, keys: list[str], to_rows, combine):
    """foreachBatch function that merges a micro-batch into the versioned table at ``target``.

    ``to_rows(batch)`` turns the micro-batch into rows keyed by ``keys``;
    ``combine(rows, previous)`` merges them with the previous current rows of
    the same keys and returns the new rows of those keys.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = to_rows(batch)
        if path_exists(spark, target):
            touched = rows.select(*[F.col(k).alias(f"_touched_{k}") for k in keys]).distinct()
            state = current_state(spark, target, keys, before_batch=batch_id)
            # null-safe: a null key (e.g. a missing carrier) is a key like any other
            cond = None
            for k in keys:
                c = state[k].eqNullSafe(touched[f"_touched_{k}"])
                cond = c if cond is None else cond & c
            rows = combine(rows, state.join(touched, cond, "left_semi"))
        write_version(rows, batch_id, target)

    return write


def write_unseen(batch: DataFrame, batch_id: int, target: str, key: str, arrival: str) -> DataFrame:
    """Store the rows whose ``key`` no earlier micro-batch stored at ``target``, once each, and return them.

    Copies of a row share their ``arrival`` time, so only stored rows from the batch's span of arrivals are read.
    However late or out of order a row comes, it is kept. A replayed batch ignores its own earlier attempt and
    stores the same rows again in place of it.
    """
    rows = batch.dropDuplicates([key])
    if path_exists(batch.sparkSession, target):
        span = batch.agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).first()
        before = batch.sparkSession.read.parquet(target).where(F.col("batch_id") < batch_id)
        rows = rows.join(before.where(F.col(arrival).between(span["first"], span["last"])).select(key), key, "left_anti")
    write_version(rows.select(*batch.columns), batch_id, target)
    return batch.sparkSession.read.schema(batch.schema).parquet(f"{target}/batch_id={batch_id}")


def current_state(spark: SparkSession, target: str, keys: list[str], before_batch: int | None = None) -> DataFrame:
    """Latest version of every key of a versioned table (the row of its highest batch).

    ``before_batch`` ignores versions written by that batch or later, so a
    replayed batch sees exactly the state it saw the first time. Columns that the
    caller doesn't use are neither read nor shuffled.
    """
    versions = spark.read.parquet(target)
    if before_batch is not None:
        versions = versions.where(F.col("batch_id") < before_batch)
    cols = [c for c in versions.columns if c not in keys and c != "batch_id"]
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return versions.withColumn("_rank", newest).where("_rank = 1").select(*keys, *cols)
