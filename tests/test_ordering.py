"""Gap-free global numbering equals a brute-force sort of the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from promiselens.functions import number_rows


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), rng.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, t string, id int").repartition(7)
    order = [F.col("k").desc(), F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["n"] for r in number_rows(df, order, "n", partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or "", r[2]))
    assert [got[r[2]] for r in expected] == list(range(1, len(rows) + 1))


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k")], "n").count() == 0
