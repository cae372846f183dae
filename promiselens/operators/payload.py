"""Tables of different shapes as one table of numbered JSON records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiselens.functions import number_rows


def json_records(section: str, rows: DataFrame, place: Column | None = None) -> DataFrame:
    """section, place and record: each row as a JSON object with all of its columns, nulls included.

    ``place`` is a number that puts the rows in order; without it, they follow their text.
    """
    record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("record")
    return rows.select(F.lit(section).alias("section"), (F.lit(0) if place is None else place).cast("long").alias("place"), record)


def assemble(sections: list[DataFrame]) -> DataFrame:
    """section, position (from 1 without gaps in each section) and record of all ``sections``."""
    records = number_rows(reduce(DataFrame.union, sections), [F.col("section"), F.col("place"), F.col("record")], "number")
    first = records.groupBy("section").agg(F.min("number").alias("first"))  # one row for each section
    return records.join(F.broadcast(first), "section").select("section", (F.col("number") - F.col("first") + 1).alias("position"), "record")


def count_by(rows: DataFrame, *dimensions: str) -> DataFrame:
    """dimension, value and shipments: how many rows have each value of each dimension."""
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions)))
    return rows.select(values.alias("of")).groupBy("of.dimension", "of.value").agg(F.count("*").alias("shipments"))
