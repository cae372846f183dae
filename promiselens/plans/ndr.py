"""NDR recovery queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import ndr
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import writes
from promiselens.session import run_dir
from promiselens.sources.sinks import write_table


CALL_SHEET = ("call_order", "order_id", "lookup_key", "awb", "channel", "priority", "ndr_reason", "attempt_number")


def recovery_queue(book: ShipmentBook) -> DataFrame:
    """The NDR recovery queue; the rates that it looks up at several levels are stored first."""
    rates = write_table(ndr.reattempt_rates(book.features), run_dir(book.spark, "reattempt_rates"))
    return ndr.ndr_recovery_queue(book.features, rates, book.settings)


def routed_queue(book: ShipmentBook) -> DataFrame:
    """The NDR recovery queue with its channel routing."""
    return ndr.route_channels(recovery_queue(book), book.settings)


def reattempt_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ndr.reattempt_rates(ShipmentBook(spark, data_dir).features)


@writes()
def ndr_recovery_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return recovery_queue(book).select(
        "order_id", "shipment_id", "awb", "carrier", "lane_class", "ndr_reason", "attempt_number", "p_success",
        "basis", "priority", "customer_action_required", "deadline",
    )


@writes(
    returns=(
        "order_id", "channel", "also_whatsapp", "age_hours", "triggers",
    )
)
def ndr_channel_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_queue(ShipmentBook(spark, data_dir))


@writes()
def ndr_consolidated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ndr.ndr_consolidated_report(routed_queue(ShipmentBook(spark, data_dir)))


@writes(returns=CALL_SHEET)
def ivr_call_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return ndr.ivr_call_sheet(routed_queue(ShipmentBook(spark, data_dir)))


@writes(partition_by=("outreach_channel",))
def pending_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ndr.pending_by_channel(routed_queue(ShipmentBook(spark, data_dir)))


def customer_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    return ndr.customer_outreach(routed_queue(ShipmentBook(spark, data_dir)))


def ndr_care_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return ndr.ndr_care_digest(routed_queue(book), book.settings)


def reattempt_outcomes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return ndr.reattempt_outcomes_by_carrier(ShipmentBook(spark, data_dir).features)


@writes()
def ndr_ticket_sync(
    spark: SparkSession,
    data_dir: str,
    previous: dt.datetime = dt.datetime(2026, 2, 26, tzinfo=dt.timezone.utc),
    current: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return ndr.ticket_changes(ShipmentBook(spark, data_dir).tables.ledger, previous, current)
