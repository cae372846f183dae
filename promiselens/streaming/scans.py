"""Streaming jobs over the carrier scan feed.

The feed arrives in ``received_ts`` order with at-least-once delivery: an
exact repeat of a scan carries the same scan_id. A scan is late when it
reached the feed more than 48 hours after it happened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promiselens.functions import pct
from promiselens.operators.scans import LATE_HOURS, is_late
from promiselens.settings import FINAL_STATUSES
from promiselens.sources.sinks import path_exists
from promiselens.streaming.feeds import current_state, merging_writer, write_unseen, write_version

DAY = ["day", "carrier"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _store_unseen(batch: DataFrame, batch_id: int, target: str) -> None:
    write_unseen(batch, batch_id, target, "scan_id", "received_ts")


def _unique_merging_writer(target: str, keys: list[str], to_rows, combine):
    """Merge only scans that no earlier micro-batch brought; their ids are kept beside the table."""
    merge = merging_writer(target, keys, to_rows, combine)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge(write_unseen(batch, batch_id, f"{target}_scans", "scan_id", "received_ts"), batch_id)

    return write


@dataclass
class DedupPaths:
    scans: str
    late: str
    checkpoint: str


def start_scan_dedup(
    scans: DataFrame, paths: DedupPaths, available_now: bool = True, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Two checkpointed queries: on-time de-duplicated scans, and late scans (once each).

    A scan is compared with the stored ones of its arrival time, not with a watermark, so none is lost when files
    come out of order. A restarted query overwrites an unfinished batch: no row is ever written twice.
    """
    queries = []
    for name, rows, path in (("scans", scans.where(~is_late()), paths.scans), ("late", scans.where(is_late()), paths.late)):
        writer = rows.writeStream.option("checkpointLocation", f"{paths.checkpoint}/{name}").foreachBatch(
            lambda batch, batch_id, path=path: _store_unseen(batch, batch_id, path)
        )
        queries.append(_trigger(writer, available_now, interval).start())
    return queries


def _status_rows(scans: DataFrame) -> DataFrame:
    """Per-order latest scan (with its scan_id for tie-breaks), first scan and scan count."""
    return scans.groupBy("order_id").agg(
        F.max_by(F.struct("status", "carrier", "scan_ts", "scan_id"), F.struct("scan_ts", "scan_id")).alias("_l"),
        F.min("scan_ts").alias("first_scan_ts"),
        F.count(F.lit(1)).alias("scans"),
    ).select(
        "order_id",
        F.col("_l.status").alias("latest_status"),
        F.col("_l.scan_ts").alias("latest_scan_ts"),
        F.col("_l.scan_id").alias("latest_scan_id"),
        "first_scan_ts",
        "scans",
        F.col("_l.carrier").alias("carrier"),
    )


def merge_status(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Combine a micro-batch's status rows with the previous status rows of the same orders."""
    both = rows.unionByName(previous.select(*rows.columns))
    return both.groupBy("order_id").agg(
        F.max_by(F.struct("latest_status", "latest_scan_ts", "latest_scan_id", "carrier"), F.struct("latest_scan_ts", "latest_scan_id")).alias("_l"),
        F.min("first_scan_ts").alias("first_scan_ts"),
        F.sum("scans").alias("scans"),
    ).select(
        "order_id",
        F.col("_l.latest_status").alias("latest_status"),
        F.col("_l.latest_scan_ts").alias("latest_scan_ts"),
        F.col("_l.latest_scan_id").alias("latest_scan_id"),
        "first_scan_ts",
        "scans",
        F.col("_l.carrier").alias("carrier"),
    )


def start_latest_status(
    scans: DataFrame, target: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Upsert the per-order status table (late scans included) from unique scans."""
    writer = (
        scans.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_unique_merging_writer(target, ["order_id"], _status_rows, merge_status))
    )
    return _trigger(writer, available_now, interval).start()


def _exception_rows(scans: DataFrame) -> DataFrame:
    status = F.col("status")
    return scans.where(~is_late()).groupBy(F.to_date("scan_ts").alias("day"), "carrier").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(status == "Undelivered", 1)).alias("undelivered"),
        F.count(F.when(status == "RTO", 1)).alias("rto"),
        F.count(F.when(status == "Lost", 1)).alias("lost"),
    )


def merge_exceptions(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Add a micro-batch's daily exception counts to the previous counts of the same days."""
    return rows.unionByName(previous.select(*rows.columns)).groupBy("day", "carrier").agg(
        *[F.sum(c).alias(c) for c in ("scans", "undelivered", "rto", "lost")]
    )


def with_exception_pct(counts: DataFrame) -> DataFrame:
    f = F.col
    return counts.select(
        "day", "carrier", "scans", "undelivered", "rto", "lost",
        pct(f("undelivered") + f("rto") + f("lost"), f("scans"), 2).alias("exception_pct"),
    )


def _closed(day: Column, clock: Column) -> Column:
    """Whether all on-time scans of a day have arrived once the feed's ``clock`` has reached this time."""
    return F.date_add(day, 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(LATE_HOURS)) <= clock


def closing_writer(counts: str, closed: str):
    """foreachBatch function: merge daily counts, and append the days that have closed to the table at ``closed``.

    The watermark is the latest arrival so far, less the 48 hours in which a scan counts as on time. A day is appended
    once, when the watermark passes its end. If files come out of order and bring on-time scans of a closed day, its
    new counts are appended too: the row of the highest batch holds, and no scan is lost.
    """
    merge = _unique_merging_writer(counts, DAY, _exception_rows, merge_exceptions)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge(batch, batch_id)
        write_version(batch.agg(F.max("received_ts").alias("arrival")), batch_id, f"{counts}_arrivals")
        arrivals = spark.read.parquet(f"{counts}_arrivals").where(F.col("batch_id") <= batch_id)
        clock = arrivals.agg(F.max("arrival")).first()[0]  # one row for each batch
        days = current_state(spark, counts, DAY, before_batch=batch_id + 1).where(_closed(F.col("day"), F.lit(clock)))
        if path_exists(spark, closed):
            before = spark.read.parquet(closed).where(F.col("batch_id") < batch_id).select(*days.columns)
            days = days.exceptAll(before)  # counts only grow, so a row never comes back
        write_version(days, batch_id, closed)

    return write


def start_exception_counts(
    scans: DataFrame, counts: str, closed: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Daily exception-scan counts per carrier over unique, on-time scans.

    Closed days are appended to ``closed``; ``counts`` also holds the days that are still open.
    """
    writer = scans.writeStream.option("checkpointLocation", checkpoint).foreachBatch(closing_writer(counts, closed))
    return _trigger(writer, available_now, interval).start()


def exception_counts(spark: SparkSession, counts: str, closed: str) -> DataFrame:
    """The counts of all closed days as appended, and those so far of open ones."""
    days = current_state(spark, closed, DAY)
    known = days.select(*(F.col(c).alias(f"_{c}") for c in DAY))
    same = F.col("day").eqNullSafe(F.col("_day")) & F.col("carrier").eqNullSafe(F.col("_carrier"))
    return with_exception_pct(days.unionByName(current_state(spark, counts, DAY).join(known, same, "left_anti")))


MILESTONES = ("first_scan_ts", "moved_ts", "finished_ts")


def _milestone_rows(scans: DataFrame) -> DataFrame:
    """Per order the times of its first scan, of the first after packing and of the first final one."""
    status, ts = F.col("status"), F.col("scan_ts")
    times = (ts, F.when(status != "Order Packed", ts), F.when(status.isin(*FINAL_STATUSES), ts))
    return scans.groupBy("order_id").agg(*(F.min(time).alias(name) for name, time in zip(MILESTONES, times)))


def merge_milestones(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """The earliest times of both. Repeated scans and the order of arrival change nothing."""
    both = rows.unionByName(previous.select(*rows.columns))
    return both.groupBy("order_id").agg(*(F.min(name).alias(name) for name in MILESTONES))


def start_milestones(
    scans: DataFrame, target: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the milestones of every order up to date at ``target``, late scans included."""
    writer = scans.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merging_writer(target, ["order_id"], _milestone_rows, merge_milestones)
    )
    return _trigger(writer, available_now, interval).start()
