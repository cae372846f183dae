"""Dashboard datasets: weekly trends, NDR Pareto, payment-mode comparison,
filter facets, open backlog and the compact shipment export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promiselens.functions import pct
from promiselens.settings import DEFAULT, Settings


def _week_start():
    return F.date_trunc("week", F.col("order_date")).cast("date").alias("week_start")


def weekly_adherence(features: DataFrame) -> DataFrame:
    """Delivered shipments, on-time count and adherence % per order week (Monday start)."""
    rows = features.where(F.col("is_delivered") & F.col("order_date").isNotNull())
    agg = rows.groupBy(_week_start()).agg(
        F.count(F.lit(1)).alias("delivered"), F.count(F.when(F.col("edd_met"), 1)).alias("edd_met")
    )
    return agg.withColumn("adherence_pct", pct("edd_met", "delivered"))


def weekly_rto(features: DataFrame) -> DataFrame:
    """Shipments, RTO count and RTO % per order week (all statuses)."""
    rows = features.where(F.col("order_date").isNotNull())
    agg = rows.groupBy(_week_start()).agg(
        F.count(F.lit(1)).alias("shipments"), F.count(F.when(F.col("is_rto"), 1)).alias("rto")
    )
    return agg.withColumn("rto_pct", pct("rto", "shipments"))


def ndr_pareto(features: DataFrame) -> DataFrame:
    """NDR reasons by count (largest first) with rank and cumulative share.

    The running sum is a window over the per-reason counts, whose size is the
    number of distinct reason texts, not the number of shipments.
    """
    counts = features.where(F.col("has_ndr")).groupBy("ndr_reason").agg(F.count(F.lit(1)).alias("shipments"))
    order = Window.orderBy(F.col("shipments").desc(), F.col("ndr_reason").asc())
    running = F.sum("shipments").over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("shipments").over(Window.partitionBy())
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "ndr_reason",
        "shipments",
        F.bround(F.lit(100.0) * running / total, 1).alias("cumulative_pct"),
    )


def rto_by_payment(features: DataFrame) -> DataFrame:
    """RTO rate and delivered adherence per cleaned payment mode."""
    agg = features.groupBy("payment_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("is_rto"), 1)).alias("rto"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("_delivered"),
        F.count(F.when(F.col("edd_met"), 1)).alias("_met"),
    )
    return agg.select(
        "payment_mode",
        "shipments",
        "rto",
        pct("rto", "shipments", 2).alias("rto_pct"),
        pct("_met", "_delivered", 2).alias("delivered_adherence_pct"),
    )


def facets(features: DataFrame) -> DataFrame:
    """Sorted distinct carriers, lane classes, payment modes and statuses (one row).

    Each set is bounded by the column's small domain of values.
    """
    return features.agg(
        F.sort_array(F.collect_set("carrier")).alias("carriers"),
        F.sort_array(F.collect_set("lane_class")).alias("lane_classes"),
        F.sort_array(F.collect_set("payment_mode")).alias("payment_modes"),
        F.sort_array(F.collect_set("current_status")).alias("statuses"),
    )


def lane_class_open_backlog(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open shipments per (lane_class, status), past-promise count and median age."""
    rows = features.where(F.col("is_open"))
    return rows.groupBy("lane_class", "current_status").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count(F.when(F.col("edd") < F.lit(settings.snapshot), 1)).alias("past_edd"),
        F.percentile("shipment_ageing_days", 0.5).cast("double").alias("median_age_days"),
    )


def shipment_snapshot(features: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Compact per-shipment export; ``edd_risk_score`` attached when scores are given."""
    out = features.select(
        "order_id",
        F.col("recorded_carrier").alias("carrier"),
        "lane_class",
        "customer_city",
        "current_status",
        "outcome_label",
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
    )
    if scores is None:
        return out.withColumn("edd_risk_score", F.lit(None).cast("double"))
    return out.join(scores.select("order_id", "edd_risk_score"), "order_id", "left")


# Upper bounds (days since order at the snapshot) of the open-shipment ageing buckets.
AGEING_BUCKETS = ((2, "0-2 days"), (5, "3-5 days"), (10, "6-10 days"))


def open_ageing_buckets(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open shipments per lane class, carrier and ageing bucket, with how many are past their promise."""
    f = F.col
    age = f("shipment_ageing_days")
    bucket = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGEING_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(f"over {AGEING_BUCKETS[-1][0]} days"))
    rows = features.where(f("is_open"))
    return rows.groupBy("lane_class", "carrier", bucket.alias("ageing_bucket")).agg(
        F.count(F.lit(1)).alias("open_shipments"),
        F.count(F.when(f("edd") < F.lit(settings.snapshot), 1)).alias("past_promise"),
    )
