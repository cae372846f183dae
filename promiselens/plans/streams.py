"""Streaming queries, run to completion over the whole feed.

Each call streams the files of the input table that it hasn't read yet, waits
until they are processed, and returns the resulting table. With
``promiselens.output.dir`` set, tables and checkpoints stay there, and a later
call resumes; otherwise each call starts anew in the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.operators.scans import missed_deadlines
from promiselens.plans.book import ShipmentBook
from promiselens.plans.models import stored_models
from promiselens.plans.outputs import output_dir
from promiselens.sources import LEDGER_SCHEMA, SCANS_SCHEMA
from promiselens.sources.sinks import write_table
from promiselens.streaming import ledger as ledger_stream
from promiselens.streaming import scans as scan_stream
from promiselens.streaming.feeds import current_state, read_stream


def _scans(book: ShipmentBook) -> DataFrame:
    return read_stream(book.spark, book.tables.path("status_scans"), SCANS_SCHEMA)


def _ledger(book: ShipmentBook) -> DataFrame:
    return read_stream(book.spark, book.tables.path("shipment_ledger"), LEDGER_SCHEMA)


def scan_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    base = output_dir(spark, "scan_dedup")
    paths = scan_stream.DedupPaths(f"{base}/scans", f"{base}/late_scans", f"{base}/_checkpoints")
    for q in scan_stream.start_scan_dedup(_scans(book), paths):
        q.awaitTermination()
    return spark.read.schema(SCANS_SCHEMA).parquet(paths.scans).select(*SCANS_SCHEMA.names)


def latest_status_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    base = output_dir(spark, "latest_status")
    scan_stream.start_latest_status(_scans(book), f"{base}/status", f"{base}/_checkpoint").awaitTermination()
    return current_state(spark, f"{base}/status", ["order_id"]).select(
        "order_id", "latest_status", "latest_scan_ts", "first_scan_ts", "scans", "carrier"
    )


def daily_exception_scans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    base = output_dir(spark, "exception_scans")
    tables = f"{base}/counts", f"{base}/closed_days"
    scan_stream.start_exception_counts(_scans(book), *tables, f"{base}/_checkpoint").awaitTermination()
    return scan_stream.exception_counts(spark, *tables)


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    base = output_dir(spark, "ledger_upsert")
    ledger_stream.start_ledger_upsert(_ledger(book), f"{base}/shipments", f"{base}/_checkpoint").awaitTermination()
    state = current_state(spark, f"{base}/shipments", ["order_id"])
    return state.select(
        "order_id", "ingest_seq", "current_status", "delivery_date", "updated_at", F.size("seen_seqs").cast("bigint").alias("versions")
    )


def incremental_open_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    models = stored_models(book)
    base = output_dir(spark, "open_scoring")
    t = book.tables
    writer = ledger_stream.scoring_writer(models, t.sla_policy, t.zone_distance, t.ndr_codes, f"{base}/alerts", book.settings)
    ledger_stream.start_incremental_scoring(_ledger(book), writer, f"{base}/_checkpoint").awaitTermination()
    return ledger_stream.open_alerts(spark, f"{base}/alerts")


def sla_alert_log(
    spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Every missed deadline so far; those whose scan is still awaited are stored as active alerts.

    Both tables follow from the stored milestones, so a restart neither loses nor doubles an alert, and a scan that
    arrives late ends or withdraws one.
    """
    book = ShipmentBook(spark, data_dir)
    base = output_dir(spark, "sla_alerts")
    scan_stream.start_milestones(_scans(book), f"{base}/milestones", f"{base}/_checkpoint").awaitTermination()
    milestones = current_state(spark, f"{base}/milestones", ["order_id"])
    log = write_table(missed_deadlines(book.clean, milestones, now), f"{base}/log")
    write_table(log.where("ended_ts IS NULL"), f"{base}/active")
    return log
