"""Attaching a single-row result (a global aggregate) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_single_row_key"


def attach_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of ``single`` to every row of ``df``.

    ``single`` must hold at most one row (a global aggregate, or a lookup of a
    unique key). It is broadcast and joined on a constant key with a left
    join: every row of ``df`` is kept exactly once, with nulls when
    ``single`` is empty. The optimizer folds the constant key and plans a
    broadcast nested-loop join whose build side is that one row, so the work
    stays linear in ``df`` and nothing but the single row is shipped.
    """
    return (
        df.withColumn(_KEY, F.lit(0))
        .join(F.broadcast(single.withColumn(_KEY, F.lit(0))), _KEY, "left")
        .drop(_KEY)
    )
