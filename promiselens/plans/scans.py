"""Carrier scan-feed queries (batch)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import scans
from promiselens.plans.book import ShipmentBook


def late_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.late_scan_report(ShipmentBook(spark, data_dir).tables.scans)


def scan_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.scan_transit_times(ShipmentBook(spark, data_dir).tables.scans)


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.hub_dwell_times(ShipmentBook(spark, data_dir).tables.scans)


def scan_ledger_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scans.scan_ledger_mismatch(book.clean, scans.latest_status(book.tables.scans))


def stuck_open_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scans.stuck_open_shipments(book.features, scans.latest_status(book.tables.scans), book.settings)


def scan_attempt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scans.scan_attempt_reconciliation(book.features, scans.scan_attempts(book.tables.scans))


def open_backlog_history(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2026, 1, 1), last: dt.date = dt.date(2026, 3, 5)
) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scans.open_backlog_history(book.features, book.tables.scans, first, last)
