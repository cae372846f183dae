"""Lane and carrier scorecards over closed shipments.

All scorecards are single hash aggregations keyed by lane
``(customer_city, lane_class)``, carrier, or both, built from conditional
counts. Partial aggregation combines rows map-side, so a hot city costs one
partial buffer per task instead of a skewed shuffle partition. Exact P90 uses
``percentile``, whose buffer is a value -> count map: transit days take only a
handful of distinct values, so the buffer stays tiny at any volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.functions import pct, round_half_even
from promiselens.settings import DEFAULT, Settings

LANE = ["customer_city", "lane_class"]

# The feature columns every lane and carrier operator here (and padding, mix, watchlist) reads.
LANE_INPUTS = (
    "order_id", "customer_city", "lane_class", "carrier", "order_date", "is_open", "is_delivered", "edd_met",
    "is_rto", "is_lost", "has_ndr", "ndr_reason", "is_cod", "transit_actual_days", "carrier_sla_breach",
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _is_true(c: Column) -> Column:
    """A comparison that is null (unknown) counts as false."""
    return F.coalesce(c, F.lit(False))


def closed_lanes(features: DataFrame) -> DataFrame:
    """Closed (not open) shipments of lanes with a known city."""
    return features.where(~F.col("is_open") & F.col("customer_city").isNotNull())


def _known_transit() -> Column:
    return F.col("is_delivered") & F.col("transit_actual_days").isNotNull()


# Width of the order_id ranges that bound the row ranking of the lane trend.
_ID_RANGE = 1 << 20


def lane_trend(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Early-half vs late-half adherence of each lane's closed shipments.

    Rows are ordered by (order_date nulls last, order_id); the first floor(n/2)
    form the early half. Instead of sorting every lane's rows, the rows are
    first counted per (lane, order_date); a running sum over those few daily
    buckets places each date wholly in one half, and only the single date
    that straddles the boundary is ranked row by row.
    """
    closed = closed_lanes(features).select(
        *LANE, "order_date", "order_id", "is_delivered", "edd_met"
    )
    daily = closed.groupBy(*LANE, "order_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("is_delivered")).alias("delivered"),
        _count_if(F.col("edd_met")).alias("met"),
    )
    by_lane = Window.partitionBy(*LANE)
    ordered = by_lane.orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    daily = (
        daily.withColumn("n", F.sum("rows").over(by_lane))
        .withColumn("before", F.coalesce(F.sum("rows").over(ordered), F.lit(0)))
        .withColumn("half", F.floor(F.col("n") / 2))
    )
    whole_early = daily.where(F.col("before") + F.col("rows") <= F.col("half"))
    whole_late = daily.where(F.col("before") >= F.col("half"))
    boundary = daily.where(
        (F.col("before") < F.col("half")) & (F.col("before") + F.col("rows") > F.col("half"))
    ).select(
        F.col("customer_city").alias("_city"),
        F.col("lane_class").alias("_lane"),
        F.col("order_date").alias("_date"),
        (F.col("half") - F.col("before")).alias("take"),
    )
    cond = (
        (F.col("customer_city") == F.col("_city"))
        & (F.col("lane_class") == F.col("_lane"))
        & F.col("order_date").eqNullSafe(F.col("_date"))
    )
    # Inside the boundary date the first ``take`` rows by order_id are early. A hot lane can put
    # very many rows on one date, so order_ids are cut into ranges of _ID_RANGE consecutive ids
    # (order_id is unique per shipment, so a range holds at most _ID_RANGE rows): a running sum
    # over the per-range counts places whole ranges, and rows are ranked only within one range.
    split_rows = closed.join(boundary, cond, "inner").select(
        *LANE, "order_id", "is_delivered", "edd_met", "take", F.floor(F.col("order_id") / _ID_RANGE).alias("_range")
    )
    ranges = split_rows.groupBy(*LANE, "_range").agg(F.count(F.lit(1)).alias("_range_rows"))
    prior = Window.partitionBy(*LANE).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_range_before", F.coalesce(F.sum("_range_rows").over(prior), F.lit(0)))
    split_rows = split_rows.join(ranges, [*LANE, "_range"], "inner")
    rank = F.row_number().over(Window.partitionBy(*LANE, "_range").orderBy("order_id"))
    split_rows = split_rows.withColumn("early", F.col("_range_before") + rank <= F.col("take"))
    split_parts = split_rows.groupBy(*LANE, "early").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("is_delivered")).alias("delivered"),
        _count_if(F.col("edd_met")).alias("met"),
    )
    parts = (
        whole_early.select(*LANE, F.lit(True).alias("early"), "rows", "delivered", "met")
        .unionByName(whole_late.select(*LANE, F.lit(False).alias("early"), "rows", "delivered", "met"))
        .unionByName(split_parts)
    )
    e = F.col("early")
    halves = parts.groupBy(*LANE).agg(
        F.sum("rows").alias("n"),
        F.coalesce(F.sum(F.when(e, F.col("rows"))), F.lit(0)).alias("early_n"),
        F.coalesce(F.sum(F.when(~e, F.col("rows"))), F.lit(0)).alias("late_n"),
        F.sum(F.when(e, F.col("delivered"))).alias("early_delivered"),
        F.sum(F.when(e, F.col("met"))).alias("early_met"),
        F.sum(F.when(~e, F.col("delivered"))).alias("late_delivered"),
        F.sum(F.when(~e, F.col("met"))).alias("late_met"),
    )
    early = pct("early_met", "early_delivered")
    late = pct("late_met", "late_delivered")
    enough = (F.col("early_n") >= settings.trend_min_half) & (F.col("late_n") >= settings.trend_min_half)
    return halves.select(
        *LANE,
        F.col("n").cast("bigint").alias("n"),
        early.alias("early_pct"),
        late.alias("late_pct"),
        F.when(enough, F.bround(late - early, 1)).alias("trend_delta"),
    )


def _health() -> Column:
    """Adherence and the rates of returns, non-delivery reports and losses, weighted into 0 to 100."""
    f = F.col
    return (
        F.lit(0.45) * f("edd_adherence_pct")
        + F.lit(0.25) * (F.lit(100.0) - f("rto_rate_pct"))
        + F.lit(0.20) * (F.lit(100.0) - f("ndr_rate_pct"))
        + F.lit(0.10) * (F.lit(100.0) - f("lost_rate_pct"))
    )


def lane_scorecard(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per-lane volume, adherence, transit, NDR/RTO/lost rates, health score and status."""
    f = F.col
    closed = closed_lanes(features)
    agg = closed.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("volume"),
        _count_if(f("is_delivered")).alias("delivered"),
        _count_if(f("edd_met")).alias("_met"),
        F.avg(F.when(_known_transit(), f("transit_actual_days"))).alias("_avg_transit"),
        F.percentile(F.when(_known_transit(), f("transit_actual_days")), 0.9).alias("_p90"),
        _count_if(f("has_ndr")).alias("_ndr"),
        _count_if(f("is_rto")).alias("_rto"),
        _count_if(f("is_lost")).alias("_lost"),
        _count_if(f("is_cod")).alias("_cod"),
        _count_if(f("is_cod") & f("is_delivered")).alias("_cod_delivered"),
        _count_if(f("is_cod") & f("edd_met")).alias("_cod_met"),
        _count_if(~f("is_cod") & f("is_delivered")).alias("_prepaid_delivered"),
        _count_if(~f("is_cod") & f("edd_met")).alias("_prepaid_met"),
    )
    scored = agg.select(
        *LANE,
        "volume",
        "delivered",
        pct("_met", "delivered").alias("edd_adherence_pct"),
        round_half_even(f("_avg_transit"), 2).alias("avg_transit_days"),
        f("_p90").cast("double").alias("p90_transit_days"),
        pct("_ndr", "volume").alias("ndr_rate_pct"),
        pct("_rto", "volume").alias("rto_rate_pct"),
        pct("_lost", "volume").alias("lost_rate_pct"),
        pct("_cod", "volume").alias("cod_share_pct"),
        pct("_cod_met", "_cod_delivered").alias("cod_adherence_pct"),
        pct("_prepaid_met", "_prepaid_delivered").alias("prepaid_adherence_pct"),
    )
    health = F.bround(_health(), 1)
    trend = lane_trend(features, settings).select(*LANE, "trend_delta")
    scored = scored.withColumn("health_score", health).join(trend, LANE, "left")
    t = _is_true
    status = (
        F.when(f("volume") < settings.min_lane_sample, F.lit("Insufficient Sample"))
        .when(t(f("edd_adherence_pct") >= settings.adherence_target_pct), F.lit("Best Performing"))
        .when(t(f("trend_delta") <= settings.deteriorating_delta_pp), F.lit("Deteriorating"))
        .when(
            t(f("health_score") < settings.intervention_score) | t(f("rto_rate_pct") > settings.intervention_rto_pct),
            F.lit("Intervention Required"),
        )
        .otherwise(F.lit("Watch"))
    )
    return scored.withColumn("lane_status", status)


def carrier_scorecard(features: DataFrame) -> DataFrame:
    """Per-carrier scorecard over closed rows with volume share and concentration flag."""
    f = F.col
    closed = features.where(~f("is_open"))
    agg = closed.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("volume"),
        _count_if(f("is_delivered")).alias("_delivered"),
        _count_if(f("edd_met")).alias("_met"),
        F.avg(F.when(_known_transit(), f("transit_actual_days"))).alias("_avg_transit"),
        _count_if(f("has_ndr")).alias("_ndr"),
        _count_if(f("is_rto")).alias("_rto"),
        _count_if(f("is_lost")).alias("_lost"),
        _count_if(f("carrier_sla_breach")).alias("_breach"),
    )
    # one row per carrier: a whole-result window is bounded by the number of carriers
    share = pct(f("volume"), F.sum("volume").over(Window.partitionBy()))
    return agg.select(
        "carrier",
        "volume",
        pct("_met", "_delivered").alias("edd_adherence_pct"),
        round_half_even(f("_avg_transit"), 2).alias("avg_transit_days"),
        pct("_ndr", "volume").alias("ndr_rate_pct"),
        pct("_rto", "volume").alias("rto_rate_pct"),
        pct("_lost", "volume").alias("lost_rate_pct"),
        pct("_breach", "volume").alias("sla_breach_pct"),
        share.alias("volume_share_pct"),
    ).withColumn("concentration_risk", F.coalesce(f("volume_share_pct") > 40, F.lit(False)))


def carrier_lane_scorecard(features: DataFrame) -> DataFrame:
    """Per (carrier, lane_class) scorecard over closed rows."""
    f = F.col
    closed = features.where(~f("is_open"))
    agg = closed.groupBy("carrier", "lane_class").agg(
        F.count(F.lit(1)).alias("volume"),
        _count_if(f("is_delivered")).alias("delivered"),
        _count_if(f("edd_met")).alias("_met"),
        _count_if(f("is_rto")).alias("_rto"),
        F.avg(F.when(_known_transit(), f("transit_actual_days"))).alias("_avg_transit"),
    )
    return agg.select(
        "carrier",
        "lane_class",
        "volume",
        "delivered",
        pct("_met", "delivered").alias("edd_adherence_pct"),
        pct("_rto", "volume").alias("rto_rate_pct"),
        round_half_even(f("_avg_transit"), 2).alias("avg_transit_days"),
    )


def lane_carrier_counts(features: DataFrame) -> DataFrame:
    """Closed rows, delivered and on-time counts per (lane, carrier)."""
    f = F.col
    return closed_lanes(features).groupBy(*LANE, "carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(f("is_delivered")).alias("delivered"),
        _count_if(f("edd_met")).alias("met"),
    )


def dominant_carrier(features: DataFrame) -> DataFrame:
    """Carrier with most closed rows on each lane (ties: alphabetically first)."""
    f = F.col
    counts = lane_carrier_counts(features)
    picked = counts.groupBy(*LANE).agg(
        F.sum("rows").alias("lane_rows"),
        F.min_by(F.struct("carrier", "rows", "delivered", "met"), F.struct(-f("rows"), f("carrier"))).alias("d"),
    )
    return picked.select(
        *LANE,
        f("d.carrier").alias("dominant_carrier"),
        f("d.rows").alias("carrier_rows"),
        pct("d.rows", "lane_rows").alias("share_pct"),
        pct("d.met", "d.delivered").alias("carrier_adherence_pct"),
    )


def lane_root_cause(features: DataFrame) -> DataFrame:
    """Per lane: NDR share, most frequent NDR reason and lowest on-time carrier."""
    f = F.col
    closed = closed_lanes(features)
    base = closed.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("closed"), _count_if(f("has_ndr")).alias("ndr")
    )
    reasons = (
        closed.where(f("has_ndr"))
        .groupBy(*LANE, "ndr_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*LANE)
        .agg(F.min_by(f("ndr_reason"), F.struct(-f("n"), f("ndr_reason"))).alias("top_ndr_reason"))
    )
    carriers = (
        lane_carrier_counts(features)
        .withColumn("rate", f("met").cast("double") / f("rows"))
        .groupBy(*LANE)
        .agg(F.min_by(F.struct("carrier", "met", "rows"), F.struct(f("rate"), f("carrier"))).alias("w"))
    )
    return (
        base.join(reasons, LANE, "left")
        .join(carriers, LANE, "left")
        .select(
            *LANE,
            pct("ndr", "closed").alias("ndr_share_pct"),
            "top_ndr_reason",
            f("w.carrier").alias("worst_carrier"),
            pct("w.met", "w.rows").alias("worst_carrier_pct"),
        )
    )


def approx_lane_p90_transit(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate per-lane P90 transit days with a bounded rank error.

    ``percentile_approx`` keeps a quantile sketch per lane instead of every
    value; with ``accuracy`` = 1000 the rank error is at most 0.1% of the
    lane's rows, well inside a 1% tolerance.
    """
    rows = closed_lanes(features).where(_known_transit())
    return rows.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.percentile_approx("transit_actual_days", 0.9, accuracy).cast("double").alias("p90_transit_days"),
    )


def adherence_by_lane_class(features: DataFrame) -> DataFrame:
    """Whole-book adherence and status mix per lane class."""
    f = F.col
    agg = features.groupBy("lane_class").agg(
        F.count(F.lit(1)).alias("shipments"),
        _count_if(f("is_delivered")).alias("delivered"),
        _count_if(f("edd_met")).alias("edd_met"),
        _count_if(f("is_rto")).alias("_rto"),
        _count_if(f("is_open")).alias("_open"),
    )
    return agg.select(
        "lane_class",
        "shipments",
        "delivered",
        "edd_met",
        pct("edd_met", "delivered", 2).alias("adherence_pct"),
        pct("_rto", "shipments", 2).alias("rto_pct"),
        pct("_open", "shipments", 2).alias("open_pct"),
    )


def lane_promise_calibration(features: DataFrame) -> DataFrame:
    """Per lane, promised days against actual order-to-delivery days of closed delivered shipments.

    Medians and P90s (linear interpolation) come from per-(lane, days) counts, so a
    hot lane costs one counter per distinct day value, never a list of its rows.
    ``within_promise_pct`` is the share delivered no later than promised.
    """
    f = F.col
    rows = closed_lanes(features).where(
        f("is_delivered") & f("edd_days_promised").isNotNull() & f("order_to_delivery_days").isNotNull()
    )
    totals = rows.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(f("order_to_delivery_days") <= f("edd_days_promised"), 1)).alias("_within"),
    )

    def quantiles(column: str, prefix: str) -> DataFrame:
        counts = rows.groupBy(*LANE, column).agg(F.count(F.lit(1)).alias("_n"))
        return counts.groupBy(*LANE).agg(
            F.percentile(column, 0.5, f("_n")).cast("double").alias(f"{prefix}_p50"),
            F.percentile(column, 0.9, f("_n")).cast("double").alias(f"{prefix}_p90"),
        )

    return (
        totals.join(quantiles("edd_days_promised", "promised"), LANE)
        .join(quantiles("order_to_delivery_days", "actual"), LANE)
        .select(
            *LANE, "delivered", "promised_p50", "promised_p90", "actual_p50", "actual_p90",
            pct("_within", "delivered").alias("within_promise_pct"),
        )
    )


def pincode_area_scorecard(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Closed shipments by delivery area: the smallest one around each pincode that has enough of them.

    An area is all pincodes with the same first digits. Shipments are added up per pincode first, so what follows
    handles a row per pincode, of which there are at most a million. ``assigned`` counts the shipments that have no
    smaller area; the other figures cover all shipments of the area.
    """
    f = F.col
    sums = ("volume", "delivered", "met", "ndr", "rto", "lost")
    flags = (f("is_delivered"), f("edd_met"), f("has_ndr"), f("is_rto"), f("is_lost"))
    pincodes = features.where(~f("is_open") & f("customer_pincode").isNotNull()).groupBy("customer_pincode").agg(
        F.count(F.lit(1)).alias("volume"), *(_count_if(flag).alias(name) for name, flag in zip(sums[1:], flags))
    )
    lengths = F.sequence(F.lit(1), F.length("customer_pincode"))
    prefixes = pincodes.select("*", F.explode(F.transform(lengths, lambda n: F.substring(f("customer_pincode"), F.lit(1), n))).alias("area"))
    areas = prefixes.groupBy("area").agg(*(F.sum(c).alias(c) for c in sums)).where(f("volume") >= settings.min_lane_sample)
    # of the prefixes of one pincode, the longest is the last in order
    own = prefixes.select("area", "customer_pincode", f("volume").alias("n")).join(areas.select("area"), "area")
    own = own.groupBy("customer_pincode").agg(F.max("area").alias("area"), F.first("n").alias("n"))
    assigned = own.groupBy("area").agg(F.sum("n").alias("assigned"))
    rates = areas.join(assigned, "area").select(
        "area", "assigned", "volume", "delivered", pct("met", "delivered").alias("edd_adherence_pct"),
        *(pct(name, "volume").alias(f"{name}_rate_pct") for name in ("ndr", "rto", "lost")),
    )
    return rates.withColumn("health_score", _health())
