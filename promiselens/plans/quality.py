"""Ledger ingestion, cleaning and data-quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.operators import cleaning
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import output_dir, writes
from promiselens.sources import LEDGER_SCHEMA
from promiselens.sources.sinks import write_record, write_table
from promiselens.sources.text_files import read_text_files


def ingest_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw ledger row with its quarantine reason (null when accepted).

    Reading checks the column contract (a missing column fails with its name);
    accepted rows and quarantined rows (with ``reject_reason``) are written as
    two tables, and the returned listing is read back from them.
    """
    tagged = cleaning.ingest_raw_ledger(ShipmentBook(spark, data_dir).tables.ledger)
    accepted, quarantined = cleaning.split_accepted(tagged)
    path = output_dir(spark, "ingest_raw_ledger")
    kept = write_table(accepted, f"{path}/accepted").withColumn("reject_reason", F.lit(None).cast("string"))
    rejected = write_table(quarantined, f"{path}/quarantine")
    columns = ["order_id", "ingest_seq", "order_date", "current_status", "reject_reason"]
    return kept.select(*columns).unionByName(rejected.select(*columns))


def load_text_exports(spark: SparkSession, csv_path: str, json_path: str, target: str) -> DataFrame:
    """Load the order system's CSV and JSON Lines exports into the ledger table below ``target``.

    Malformed records are stored beside it with their original text.
    """
    loaded = [read_text_files(spark, path, LEDGER_SCHEMA, fmt) for path, fmt in ((csv_path, "csv"), (json_path, "json"))]
    write_table(loaded[0][1].union(loaded[1][1]), f"{target}/malformed")
    return write_table(loaded[0][0].union(loaded[1][0]), f"{target}/ledger")


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned shipments, one per order id, without personal data.

    The counts of the cleaning are taken in the same pass and stored beside the table.
    """
    book = ShipmentBook(spark, data_dir)
    path = output_dir(spark, "clean_shipments")
    cleaned, counts = cleaning.clean_and_count(book.latest, book.settings)
    table = write_table(cleaned, f"{path}/table")
    write_record(spark.createDataFrame([counts.get]), f"{path}/counts")
    return table.select(
        "order_id", "current_status", "payment_mode", "ndr_reason", "customer_pincode", "warehouse_pincode",
        "order_date", "pickup_date", "first_attempt_date", "delivery_date", "edd", "package_amount", "dq_flags",
    )


def duplicate_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids with several ledger versions and the version kept."""
    return cleaning.duplicate_survivors(ShipmentBook(spark, data_dir).tables.ledger)


@writes(record=True)
def dq_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row accounting and per-flag counts of the cleaning step."""
    book = ShipmentBook(spark, data_dir)
    return cleaning.dq_flag_counts(book.tables.ledger, book.settings)


def amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact package-amount quartiles, outlier fence and counts above it."""
    book = ShipmentBook(spark, data_dir)
    return cleaning.amount_fences(book.latest, book.settings)


def approx_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-sketch version of amount_fences for very large ledgers."""
    book = ShipmentBook(spark, data_dir)
    return cleaning.amount_fences(book.latest, book.settings, approximate=True)


def pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked name, phone and address and the stable shipment uid."""
    return cleaning.pii_mask(ShipmentBook(spark, data_dir).latest)


def pincode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments whose customer pincode is missing, a city name or malformed."""
    return cleaning.pincode_validation(ShipmentBook(spark, data_dir).latest)


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments whose pickup precedes the order or delivery precedes pickup."""
    return cleaning.date_order_violations(ShipmentBook(spark, data_dir).clean)
