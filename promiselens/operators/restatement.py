"""Late record versions: the order months they touch, and how they restate published weekly adherence.

The surviving version of every order is stored by order month. A run rewrites only the months that its changed
orders were in or are in now. Each rewritten month also holds one row without an order id, so that a month which all
its orders have left is rewritten, too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.functions import clean_date, pct
from promiselens.operators.cleaning import latest_versions
from promiselens.operators.features import delivery_flags
from promiselens.session import run_dir
from promiselens.sources import LEDGER_SCHEMA
from promiselens.sources.sinks import write_table

MONTH = "order_month"


def order_month(order_date: Column) -> Column:
    """The month such as 2026-02; "none" without a valid order date."""
    return F.coalesce(F.date_format(clean_date(order_date), "yyyy-MM"), F.lit("none"))


def _write_months(rows: DataFrame, target: str) -> None:
    """Replace the months that occur in ``rows``; large months are spread over several tasks and files."""
    spread = rows.hint("rebalance", F.col(MONTH))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(target)


def stored_months(spark: SparkSession, target: str) -> DataFrame:
    """The stored surviving versions, with their month."""
    schema = f"{', '.join(f'{c.name} {c.dataType.simpleString()}' for c in LEDGER_SCHEMA)}, {MONTH} string"
    return spark.read.schema(schema).parquet(target).where("order_id IS NOT NULL")


def load_months(ledger: DataFrame, until: dt.datetime, target: str) -> None:
    """Store the surviving versions of all orders as they stood at ``until``."""
    survivors = latest_versions(ledger.where(F.col("updated_at") < F.lit(until))).select(*LEDGER_SCHEMA.names)
    _write_months(survivors.withColumn(MONTH, order_month(F.col("order_date"))), target)


def changed_orders(ledger: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """order_id, ``before`` and ``after``: the surviving versions of orders that are new or changed between two times.

    ``before`` is null for new orders. A version that arrives after a newer one changes nothing.
    """
    f = F.col
    known = ledger.where(f("updated_at") < F.lit(until))
    arrived = known.where(f("updated_at") >= F.lit(since)).select("order_id").distinct()
    version = F.struct(*LEDGER_SCHEMA.names)
    states = known.join(arrived, "order_id", "left_semi").groupBy("order_id").agg(
        F.max_by(version, F.when(f("updated_at") < F.lit(since), f("ingest_seq"))).alias("before"),
        F.max_by(version, "ingest_seq").alias("after"),
    )
    return states.where(f("before").isNull() | (f("before.ingest_seq") < f("after.ingest_seq")))


def merge_months(changes: DataFrame, target: str) -> None:
    """Bring the table at ``target`` up to date with ``changes``; other months keep their files.

    Merging the same changes again gives the same table.
    """
    spark = changes.sparkSession
    now = changes.select("after.*").withColumn(MONTH, order_month(F.col("order_date")))
    before = changes.where("before IS NOT NULL").select(order_month(F.col("before.order_date")).alias(MONTH))
    months = now.select(MONTH).union(before).distinct()
    # there are only as many months as the calendar has, so their list can go to every task and prune the scan
    touched = stored_months(spark, target).join(F.broadcast(months), MONTH, "left_semi")
    kept = touched.join(changes.select("order_id"), "order_id", "left_anti")
    rows = kept.unionByName(now).unionByName(months, allowMissingColumns=True)
    _write_months(write_table(rows, run_dir(spark, "changed_months")), target)


def restated_weeks(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Per order week: shipments and adherence before and after ``changes``, and how many of its orders changed.

    ``current`` has the changes already. The earlier state follows from it by taking the new versions out again and
    putting the replaced ones back, so no earlier table is needed. An order that moved to another week counts in both.
    """
    f = F.col
    week = lambda order_date: F.date_trunc("week", clean_date(order_date)).cast("date")
    moved = ~week(f("before.order_date")).eqNullSafe(week(f("after.order_date")))

    def entries(rows: DataFrame, version: str, before: int, after: int, changed: Column) -> DataFrame:
        c = lambda name: f(version + name)
        delivered, met = delivery_flags(F.trim(c("current_status")), clean_date(c("delivery_date")), clean_date(c("edd")))
        return rows.select(
            week(c("order_date")).alias("week_start"), delivered.cast("int").alias("delivered"), met.cast("int").alias("met"),
            F.lit(before).alias("before"), F.lit(after).alias("after"), changed.cast("int").alias("changed"),
        )

    rows = (
        entries(current, "", 1, 1, F.lit(0))
        .union(entries(changes, "after.", -1, 0, F.lit(1)))
        .union(entries(changes.where("before IS NOT NULL"), "before.", 1, 0, moved))
    )
    sums = rows.groupBy("week_start").agg(
        F.sum("changed").alias("changed"),
        *(F.sum(f(state)).alias(f"n_{state}") for state in ("before", "after")),
        *(F.sum(f(state) * f(flag)).alias(f"{flag}_{state}") for state in ("before", "after") for flag in ("delivered", "met")),
    )
    return sums.select(
        "week_start",
        f("n_before").alias("shipments_before"),
        f("n_after").alias("shipments_after"),
        pct("met_before", "delivered_before").alias("adherence_before"),
        pct("met_after", "delivered_after").alias("adherence_after"),
        f("changed").alias("changed_shipments"),
    )
