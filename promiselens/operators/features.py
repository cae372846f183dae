"""Per-shipment feature table: lane, distance, carrier, SLA, cycle times, flags.

Everything here is a row-local projection over the cleaned shipments plus
left joins to the small reference tables (SLA policy, zone distances, NDR
reason codes). Those joins carry no hint: Spark's planner broadcasts a side
only when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.functions import attach_single_row, stable_hash_int, title_case
from promiselens.settings import (
    CARRIER_CUMULATIVE_WEIGHTS,
    CARRIERS,
    DEFAULT,
    LOCAL_CITIES,
    METRO_CITIES,
    NOT_APPLICABLE,
    OPEN_STATUSES,
    ORIGIN_ZONE,
    Settings,
)


def lane_class_of(city: Column, zone: Column) -> Column:
    """Local / Metro / Regional / National from the city text and destination zone."""
    key = F.lower(F.trim(city))
    return (
        F.when(key.isin(*LOCAL_CITIES), F.lit("Local"))
        .when(key.isin(*METRO_CITIES), F.lit("Metro"))
        .when(zone == ORIGIN_ZONE, F.lit("Regional"))
        .otherwise(F.lit("National"))
    )


def overlay_carrier(order_id: Column, lane_class: Column) -> Column:
    """Deterministic carrier for a shipment whose carrier was not captured.

    bucket = stable_hash(order_id, 'carrier', lane_class) mod 100; the carrier is
    the first whose cumulative lane-class weight exceeds the bucket. It is looked up in the list of all buckets, so that
    the hash is taken once a shipment.
    """
    bucket = stable_hash_int(order_id, F.lit("carrier"), lane_class) % 100

    def by_bucket(cumulative: tuple) -> Column:
        return F.array(*(F.lit(CARRIERS[min(sum(cum <= b for cum in cumulative), len(CARRIERS) - 1)]) for b in range(100)))

    w = CARRIER_CUMULATIVE_WEIGHTS
    carriers = F.when(lane_class == "Local", by_bucket(w["Local"]))
    for lane in ("Metro", "Regional"):
        carriers = carriers.when(lane_class == lane, by_bucket(w[lane]))
    return F.get(carriers.otherwise(by_bucket(w["National"])), bucket.cast("int"))


def awb_of(order_id: Column) -> Column:
    """Airway bill number: 'AWB' + 10-digit (stable_hash(order_id,'awb') mod 10^10)."""
    return F.concat(
        F.lit("AWB"), F.lpad((stable_hash_int(order_id, F.lit("awb")) % 10_000_000_000).cast("string"), 10, "0")
    )


def attempt_number_of(settings: Settings = DEFAULT) -> Column:
    """Inferred number of delivery attempts (see ``build_features``)."""
    status = F.col("current_status")
    first = F.col("first_attempt_date")
    has_ndr = F.col("ndr_reason") != NOT_APPLICABLE
    gap = F.coalesce(F.datediff("delivery_date", "first_attempt_date"), F.when(first.isNull(), F.lit(1)))
    since = F.datediff(F.lit(settings.snapshot), first) + 1
    return (
        F.when(status.isin(*OPEN_STATUSES) & first.isNull(), F.lit(0))
        .when(status == "Delivered", F.when(~has_ndr, F.lit(1)).when(gap > 4, F.lit(3)).otherwise(F.lit(2)))
        .when(status == "RTO", F.when(has_ndr, F.lit(settings.max_attempts)).otherwise(F.lit(1)))
        .when(status == "Lost", F.when(first.isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .when(status == "Out of delivery", F.least(F.lit(settings.max_attempts), F.greatest(F.lit(1), since)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def delivery_flags(status: Column, delivery_date: Column, edd: Column) -> tuple[Column, Column]:
    """Whether a shipment is delivered, and whether within its promise (never null)."""
    delivered = F.coalesce(status == "Delivered", F.lit(False))
    return delivered, delivered & F.coalesce(delivery_date <= edd, F.lit(False))


def build_features(
    clean: DataFrame,
    sla_policy: DataFrame,
    zone_distance: DataFrame | None = None,
    ndr_codes: DataFrame | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Derive the shipment feature table from cleaned shipments.

    Adds geography (dest_zone, lane_class, distance_km, lane, hubs), ids (awb),
    the resolved carrier (recorded, else the deterministic overlay), SLAs,
    cycle times, never-null status flags, outcome and exception labels, NDR
    category and recovery flags, inferred attempts and calendar features.
    Without ``zone_distance`` the distance is null; without ``ndr_codes`` every
    coded reason counts as 'Other'.
    """
    f = F.col
    snapshot = F.lit(settings.snapshot)
    zone = F.when(f("customer_pincode").isNotNull(), F.substring("customer_pincode", 1, 1))
    df = clean.withColumn("dest_zone", zone).withColumn(
        "lane_class", lane_class_of(f("customer_city"), f("dest_zone"))
    )

    sla = sla_policy.select(
        "lane_class",
        f("pickup_sla_days").alias("_pickup_sla"),
        "transit_sla_days",
        "max_edd_days",
    )
    df = df.join(sla, "lane_class", "left")

    if zone_distance is not None:
        zones = zone_distance.select(f("zone").alias("_zone"), f("base_km").alias("_base_km"))
        default_km = zone_distance.where(f("zone") == ORIGIN_ZONE).select(f("base_km").alias("_default_km"))
        df = df.join(zones, df["dest_zone"] == zones["_zone"], "left").drop("_zone")
        df = attach_single_row(df, default_km)
        base = (
            F.when(f("lane_class") == "Local", F.lit(15.0))
            .when((f("lane_class") == "Metro") & (f("dest_zone") == ORIGIN_ZONE), F.lit(160.0))
            .otherwise(F.coalesce(f("_base_km"), f("_default_km")).cast("double"))
        )
        jitter = F.lit(0.85) + F.lit(0.30) * (
            (stable_hash_int(F.coalesce(f("customer_pincode"), F.lit("")), F.lit("dist")) % 1000).cast("double")
            / 1000.0
        )
        df = df.withColumn("distance_km", F.bround(base * jitter, 1)).drop("_base_km", "_default_km")
    else:
        df = df.withColumn("distance_km", F.lit(None).cast("double"))

    if ndr_codes is not None:
        codes = ndr_codes.select(
            f("ndr_reason").alias("_reason"),
            f("ndr_category").alias("_category"),
            f("low_recovery").alias("_low_recovery"),
            f("high_risk").alias("_high_risk"),
            f("whatsapp_action").alias("_whatsapp"),
            f("email_backup").alias("_email"),
        )
        df = df.join(codes, df["ndr_reason"] == codes["_reason"], "left").drop("_reason")
    else:
        df = (
            df.withColumn("_category", F.when(f("ndr_reason") == NOT_APPLICABLE, F.lit("N/A")))
            .withColumn("_low_recovery", F.lit(False))
            .withColumn("_high_risk", F.lit(False))
            .withColumn("_whatsapp", F.lit(False))
            .withColumn("_email", F.lit(False))
        )

    status = f("current_status")
    recorded = F.trim(f("carrier"))
    is_delivered, edd_met = delivery_flags(status, f("delivery_date"), f("edd"))
    transit = F.datediff("delivery_date", "pickup_date")
    df = df.select(
        *[c for c in clean.columns if c != "carrier"],
        F.col("carrier").alias("recorded_carrier"),
        "dest_zone",
        "lane_class",
        "distance_km",
        F.concat(title_case(f("customer_city")), F.lit(" <- " + settings.origin_city)).alias("lane"),
        awb_of(f("order_id")).alias("awb"),
        F.lit(settings.origin_hub).alias("origin_hub"),
        F.concat(title_case(f("customer_city")), F.lit(" Delivery Station")).alias("destination_hub"),
        F.when(recorded.isNotNull(), recorded).otherwise(overlay_carrier(f("order_id"), f("lane_class"))).alias("carrier"),
        F.when(recorded.isNotNull(), F.lit("recorded")).otherwise(F.lit("overlay")).alias("carrier_source"),
        F.coalesce(f("_pickup_sla"), F.lit(settings.pickup_sla_days)).alias("pickup_sla_days"),
        "transit_sla_days",
        (F.coalesce(f("_pickup_sla"), F.lit(settings.pickup_sla_days)) + f("transit_sla_days")).alias(
            "delivery_sla_days"
        ),
        "max_edd_days",
        F.datediff("pickup_date", "order_date").alias("order_to_pickup_days"),
        transit.alias("pickup_to_delivery_days"),
        F.datediff("delivery_date", "order_date").alias("order_to_delivery_days"),
        F.datediff("edd", "order_date").alias("edd_days_promised"),
        transit.alias("transit_actual_days"),
        F.coalesce(
            F.datediff("pickup_date", "order_date") > F.coalesce(f("_pickup_sla"), F.lit(settings.pickup_sla_days)),
            F.lit(False),
        ).alias("pickup_sla_breach"),
        is_delivered.alias("is_delivered"),
        edd_met.alias("edd_met"),
        (is_delivered & ~edd_met).alias("edd_missed"),
        F.coalesce(status == "RTO", F.lit(False)).alias("is_rto"),
        F.coalesce(status == "Lost", F.lit(False)).alias("is_lost"),
        F.coalesce(status.isin(*OPEN_STATUSES), F.lit(False)).alias("is_open"),
        F.coalesce(f("ndr_reason") != NOT_APPLICABLE, F.lit(False)).alias("has_ndr"),
        F.coalesce(f("_category"), F.lit("Other")).alias("ndr_category"),
        F.coalesce(f("_low_recovery"), F.lit(False)).alias("ndr_low_recovery_reason"),
        F.coalesce(f("_high_risk"), F.lit(False)).alias("ndr_high_risk_reason"),
        F.coalesce(f("_whatsapp"), F.lit(False)).alias("ndr_whatsapp_action"),
        F.coalesce(f("_email"), F.lit(False)).alias("ndr_email_backup"),
        F.when(status == "RTO", f("ndr_reason")).otherwise(F.lit(NOT_APPLICABLE)).alias("rto_reason"),
        F.date_format("order_date", "EEEE").alias("order_dow"),
        F.weekofyear("order_date").alias("order_week"),
        F.coalesce(F.dayofweek("order_date").isin(1, 7), F.lit(False)).alias("is_weekend_order"),
        F.datediff(snapshot, f("order_date")).alias("shipment_ageing_days"),
        F.coalesce(f("payment_mode") == "Cod", F.lit(False)).alias("is_cod"),
        F.coalesce(is_delivered & (transit > f("transit_sla_days")), F.lit(False)).alias("carrier_sla_breach"),
    )
    df = df.withColumn("attempt_number", attempt_number_of(settings)).withColumn(
        "first_attempt_success", (f("attempt_number") == 1) & f("is_delivered")
    )
    outcome = (
        F.when(f("edd_met"), F.lit("Delivered On-Time"))
        .when(f("is_delivered"), F.lit("Delivered Late"))
        .when(f("is_rto"), F.lit("RTO"))
        .when(f("is_lost"), F.lit("Lost"))
        .when(f("is_open"), F.lit("Open"))
    )
    exception = (
        F.when(f("is_rto"), F.lit("RTO"))
        .when(f("is_lost"), F.lit("Lost"))
        .when(f("edd_missed"), F.lit("Late Delivery"))
        .when(f("has_ndr") & ~f("is_delivered"), F.lit("Active NDR"))
        .otherwise(F.lit("None"))
    )
    return df.withColumn("outcome_label", outcome).withColumn("exception_category", exception)


def exception_mix(features: DataFrame) -> DataFrame:
    """Shipments per (exception_category, outcome_label) with share of the whole book."""
    counts = features.groupBy("exception_category", "outcome_label").agg(F.count(F.lit(1)).alias("shipments"))
    total = F.sum("shipments").over(_whole())
    return counts.select(
        "exception_category",
        "outcome_label",
        "shipments",
        F.bround(F.lit(100.0) * F.col("shipments") / total, 2).alias("pct"),
    )


def _whole():
    """Window over all rows of an already aggregated result.

    Used only on group-level results whose size is bounded by the number of
    groups (a few dozen rows here), never on shipment-level rows.
    """
    from pyspark.sql import Window

    return Window.partitionBy()


def pincode_history(features: DataFrame) -> DataFrame:
    """Delivery attempts, and those with a non-delivery report, in each shipment's pincode and area before its order day.

    Attempts are added up per place and day first, so a busy pincode costs one row a day. The shipment's own attempt
    does not count. Without pincode or order date the counts are null.
    """
    f = F.col
    area = F.substring("customer_pincode", 1, 3)
    rows = features.select("order_id", "order_date", "first_attempt_date", "has_ndr", f("customer_pincode").alias("pin"), area.alias("area"))
    own = F.coalesce(f("first_attempt_date") < f("order_date"), F.lit(False)).cast("bigint")
    out = rows.withColumn("own", own).withColumn("own_ndr", own * f("has_ndr").cast("bigint"))
    for place in ("pin", "area"):
        days = F.array(
            F.struct(f("first_attempt_date").alias("day"), F.lit(1).alias("attempts"), f("has_ndr").cast("int").alias("ndr")),
            F.struct(f("order_date").alias("day"), F.lit(0).alias("attempts"), F.lit(0).alias("ndr")),
        )
        daily = rows.select(place, F.inline(days)).where(f(place).isNotNull() & f("day").isNotNull())
        daily = daily.groupBy(place, "day").agg(F.sum("attempts").alias("attempts"), F.sum("ndr").alias("ndr"))
        earlier = Window.partitionBy(place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        history = daily.select(
            place, f("day").alias("order_date"), *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{place}_{c}") for c in ("attempts", "ndr"))
        )
        out = out.join(history, [place, "order_date"], "left")
    return out.select(
        "order_id", "area", *((f(f"{place}_{c}") - f(own)).alias(f"{place}_{c}")
                              for place in ("pin", "area") for c, own in (("attempts", "own"), ("ndr", "own_ndr"))),
    )
