"""Table and record sinks.

Tables are written as Parquet with overwrite (a rerun replaces the whole
table, so a job restarted after a lost executor or driver writes the same
result). Records are one-row DataFrames written as JSON lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, read back.

    Reading the written files cuts the lineage: later stages start from
    storage instead of recomputing the plan that produced them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # read with the written schema: partition columns keep their type and their place
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_record(df: DataFrame, path: str) -> None:
    """Write each row of ``df`` (normally one) as a JSON line, nested structs kept."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def _on_store(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly distributed) file system."""
    store, hpath = _on_store(spark, path)
    return store.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file and not a folder."""
    store, hpath = _on_store(spark, path)
    return store.exists(hpath) and store.getFileStatus(hpath).isFile()


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, which may be compressed, or null if it is empty. The rest isn't read."""
    jvm = spark.sparkContext._jvm
    store, hpath = _on_store(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(store.getConf()).getCodec(hpath)
    stream = store.open(hpath)
    text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    lines = jvm.java.io.BufferedReader(text)
    try:
        line = lines.readLine()
        return line and line.removeprefix("\ufeff")  # the byte order mark
    finally:
        lines.close()
