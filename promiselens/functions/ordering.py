"""Gap-free numbering of a globally sorted DataFrame without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort keys and sorted inside each
partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, row index in
the lower 33 bits), and a per-partition row count, prefix-summed over the few
partition rows, gives every partition its offset. The positioned rows are
written once, so counts and positions always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.session import run_dir
from promiselens.sources.sinks import write_table

_LOW_BITS = 8589934592  # 2**33: width of the row-index part of monotonically_increasing_id


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order).

    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partition ids and in-partition positions are written once to the shared folder:
    # the counts and the rows then come from the same stored values, even if the range
    # boundaries would be sampled differently on a recomputation.
    ranged = write_table(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        run_dir(spark, "numbering"),
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # one row per partition: the prefix sum runs over at most ``n`` rows
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid", "left").withColumn(
        name,
        (F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_mid") - F.col("_pid").cast("bigint") * _LOW_BITS) + 1).cast(
            "bigint"
        ),
    )
    return out.drop("_pid", "_mid", "_offset")
