"""Per-shipment feature queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.operators import features
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import writes


@writes(
    returns=(
        "order_id", "lane_class", "transit_sla_days", "transit_actual_days", "is_delivered", "is_rto", "is_lost",
        "is_open", "edd_met", "pickup_sla_breach", "carrier_sla_breach", "has_ndr", "is_cod", "outcome_label",
    )
)
def build_shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipment feature table that every scorecard and queue reads."""
    return ShipmentBook(spark, data_dir).features


def hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic shipment uid and airway bill number per order id."""
    return ShipmentBook(spark, data_dir).features.select("order_id", "shipment_uid", "awb")


def carrier_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded carrier, or the deterministic lane-weighted overlay when missing."""
    return ShipmentBook(spark, data_dir).features.select(
        "order_id", "lane_class", "carrier", F.col("carrier_source").alias("source")
    )


def lane_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination zone, estimated distance and lane labels per shipment."""
    return ShipmentBook(spark, data_dir).features.select(
        "order_id", "dest_zone", "distance_km", "lane", "destination_hub"
    )


def attempt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred delivery attempts per shipment."""
    return ShipmentBook(spark, data_dir).features.select("order_id", "attempt_number", "first_attempt_success")


def ndr_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDR category, low-recovery flag and RTO reason per shipment."""
    return ShipmentBook(spark, data_dir).features.select(
        "order_id", "ndr_reason", "ndr_category",
        F.col("ndr_low_recovery_reason").alias("low_recovery"), "rto_reason",
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, ISO week, weekend flag, age and cycle times per shipment."""
    return ShipmentBook(spark, data_dir).features.select(
        "order_id", "order_dow", "order_week", "is_weekend_order", "shipment_ageing_days",
        "order_to_pickup_days", "pickup_to_delivery_days", "order_to_delivery_days", "edd_days_promised",
    )


def exception_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per exception category and outcome label."""
    return features.exception_mix(ShipmentBook(spark, data_dir).features)


@writes()
def pincode_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pincode_history(ShipmentBook(spark, data_dir).features)
