"""CSV and JSON Lines files, checked by column name and record.

The columns of a CSV file may come in any order; files are read together with others that have the same order. A null
is a field without quotes and characters, an empty text is a pair of quotes. Values in quotes may hold line breaks, so
a CSV file is read by one task; exports should come in files of moderate size.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.session import run_dir
from promiselens.sources.sinks import first_line, write_table

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_MALFORMED = "_malformed"
_NULL = "\0null\0"  # what a field without quotes and characters is read as, unlike an empty text


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns of its declared schema."""


def require_columns(found: set[str], schema: T.StructType, source: str) -> None:
    missing = [name for name in schema.names if name not in found]
    if missing:
        raise MissingColumnsError(f"{source} is missing required columns: {', '.join(missing)}")


def _parsed(spark: SparkSession, paths: list[str], schema: T.StructType, fmt: str, timestamps: str) -> DataFrame:
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(_MALFORMED, T.StringType())]))
    reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_MALFORMED, timestampFormat=timestamps)
    if fmt == "csv":
        spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        reader = reader.options(header=True, multiLine=True, quote='"', escape='"', nullValue=_NULL, emptyValue="", **spaces)
    return reader.format(fmt).load(paths).withColumn("_file", F.col("_metadata.file_path"))


def _csv_files(spark: SparkSession, path: str, schema: T.StructType, timestamps: str) -> list[DataFrame]:
    files = sorted(unquote(file) for file in spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: first_line(spark, file), files))
    parts = []
    for header in sorted({header for header in headers if header is not None}):
        same = [file for file, found in zip(files, headers) if found == header]
        names = next(csv.reader([header]))
        require_columns(set(names), schema, same[0])
        own = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in names]
        parts.append(_parsed(spark, same, T.StructType(own), "csv", timestamps))
    return parts


def _json_files(spark: SparkSession, path: str, schema: T.StructType, timestamps: str) -> list[DataFrame]:
    keys = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.explode(F.json_object_keys("value")).alias("key"))
    for file, found in keys.groupBy("file").agg(F.collect_set("key")).collect():  # a few names for each file
        require_columns(set(found), schema, file)
    return [_parsed(spark, [path], schema, "json", timestamps)]


def read_text_files(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str, timestamps: str = TIMESTAMPS
) -> tuple[DataFrame, DataFrame]:
    """The well-formed records of all ``fmt`` ("csv" or "json") files of ``path``, and the others.

    The first table has the columns of ``schema``, the second ``file`` and ``record``, the original text. Records
    with too few or too many fields, broken syntax, or a value that isn't of its column's type are malformed. A file
    that lacks a column is refused. Both tables come from one stored pass over the files.
    """
    parts = (_csv_files if fmt == "csv" else _json_files)(spark, path, schema, timestamps)
    columns = [*schema.names, _MALFORMED, "_file"]
    if not parts:
        return spark.createDataFrame([], schema), spark.createDataFrame([], "file string, record string")
    parsed = write_table(reduce(DataFrame.union, (x.select(*columns) for x in parts)), run_dir(spark, "text-files"))
    malformed = parsed.where(F.col(_MALFORMED).isNotNull()).select(F.col("_file").alias("file"), F.col(_MALFORMED).alias("record"))
    return parsed.where(F.col(_MALFORMED).isNull()).select(*schema.names), malformed
