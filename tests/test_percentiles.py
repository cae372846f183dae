"""Percentiles by ranges equal those of Spark's own function."""

from __future__ import annotations

from pyspark.sql import functions as F

from promiselens.functions.percentiles import percentiles_of_counts


def test_percentiles_equal_the_built_in_ones(spark):
    number = F.col("id")
    rows = spark.range(4000).select(
        F.when(number % 7 != 0, number % 3).alias("a"),  # null is a group, too
        F.when(number < 3990, "large").otherwise(number.cast("string")).alias("b"),  # and so is a single row
        (F.pmod(F.xxhash64("id"), F.lit(900)) / 8 - 50).alias("value"),
    )
    shares = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    for width in (0.5, 7.0, 1000.0):
        counts = rows.groupBy("a", "b", "value").agg(F.count(F.lit(1)).alias("n"))
        got = percentiles_of_counts(counts, ["a", "b"], "value", "n", width, **shares)
        want = rows.groupBy("a", "b").agg(*(F.percentile("value", share).alias(name) for name, share in shares.items()))
        key = lambda row: (str(row.a), row.b)
        for one, other in zip(sorted(got.collect(), key=key), sorted(want.collect(), key=key), strict=True):
            assert key(one) == key(other) and all(abs(one[name] - other[name]) < 1e-9 for name in shares)
