"""Carrier scan-feed analytics (batch): latest status, lateness, transit speed,
ledger reconciliation and stuck shipments.

A scan_id seen twice is an exact repeat (at-least-once delivery). Where an
aggregate is insensitive to exact copies (min, max, max_by, distinct counts in
a group the copies share) the repeats are absorbed by the aggregation itself,
so no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.functions import pct
from promiselens.functions.percentiles import percentiles_of_counts
from promiselens.session import run_dir
from promiselens.settings import DEFAULT, FINAL_STATUSES, Settings
from promiselens.sources.sinks import write_table

LATE_HOURS = 48
_MICROS_PER_HOUR = 3_600_000_000.0


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours, from exact microsecond counts."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(_MICROS_PER_HOUR)


def is_late(hours: int = LATE_HOURS) -> Column:
    """A scan is late when it reached the feed more than ``hours`` after it happened."""
    return hours_between(F.col("scan_ts"), F.col("received_ts")) > hours


def latest_status(scans: DataFrame) -> DataFrame:
    """Per order: latest scan status / time / carrier, first scan time, distinct scans.

    "Latest" is the greatest scan_ts, ties to the greatest scan_id. One
    aggregation keyed by order_id; repeats of a scan_id do not change any value.
    """
    f = F.col
    latest = F.max_by(F.struct("status", "carrier", "scan_ts"), F.struct("scan_ts", "scan_id"))
    agg = scans.groupBy("order_id").agg(
        latest.alias("_l"), F.min("scan_ts").alias("first_scan_ts"), F.count_distinct("scan_id").alias("scans")
    )
    return agg.select(
        "order_id",
        f("_l.status").alias("latest_status"),
        f("_l.scan_ts").alias("latest_scan_ts"),
        "first_scan_ts",
        "scans",
        f("_l.carrier").alias("carrier"),
    )


def late_scan_report(scans: DataFrame) -> DataFrame:
    """Scans, late scans, late % and worst delay per (arrival day, carrier)."""
    f = F.col
    distinct = scans.dropDuplicates(["scan_id"])
    delay = hours_between(f("scan_ts"), f("received_ts"))
    agg = distinct.groupBy(F.to_date("received_ts").alias("received_day"), "carrier").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(delay > LATE_HOURS, 1)).alias("late_scans"),
        F.max(delay).alias("max_delay_hours"),
    )
    return agg.select(
        "received_day", "carrier", "scans", "late_scans", pct("late_scans", "scans", 2).alias("late_pct"), "max_delay_hours"
    )


def scan_transit_times(scans: DataFrame) -> DataFrame:
    """Hours from first pickup scan to first delivery scan, summarised per delivering carrier."""
    f = F.col
    per_order = scans.groupBy("order_id").agg(
        F.min(F.when(f("status") == "Pickup done", f("scan_ts"))).alias("_pickup"),
        F.min_by(
            F.struct(f("scan_ts").alias("ts"), f("carrier").alias("carrier")),
            F.when(f("status") == "Delivered", F.struct("scan_ts", "scan_id")),
        ).alias("_delivered"),
    )
    trips = per_order.where(
        f("_pickup").isNotNull() & f("_delivered").isNotNull() & (f("_delivered.ts") >= f("_pickup"))
    ).select(f("_delivered.carrier").alias("carrier"), hours_between(f("_pickup"), f("_delivered.ts")).alias("hours"))
    return _spread_of_hours(trips.withColumn("orders", F.lit(1)), ["carrier"], "orders", p90_hours=0.9).select(
        "carrier", "orders", (F.col("total_hours") / F.col("orders")).alias("avg_hours"), "p90_hours", "max_hours"
    )


def _spread_of_hours(rows: DataFrame, keys: list[str], *sums: str, **shares: float) -> DataFrame:
    """Per group: ``sums`` of columns, rows, total_hours, max_hours, and exact percentiles of ``hours`` by name.

    Equal durations are counted together first, so a carrier or hub with most of the rows is spread over all tasks.
    """
    f = F.col
    counts = rows.groupBy(*keys, "hours").agg(F.count(F.lit(1)).alias("rows"), *(F.sum(c).alias(c) for c in sums))
    counts = write_table(counts, run_dir(rows.sparkSession, "durations"))
    totals = counts.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum(f("hours") * f("rows")).alias("total_hours"), F.max("hours").alias("max_hours"),
        *(F.sum(c).alias(c) for c in sums),
    )
    found = percentiles_of_counts(counts, keys, "hours", "rows", width=1.0, **shares)
    same = F.struct(*(totals[k] for k in keys)) == F.struct(*(found[k] for k in keys))  # inside structs, nulls are equal
    return totals.join(found, same).select(totals["*"], *shares)


def hub_dwell_times(scans: DataFrame) -> DataFrame:
    """Hours until a shipment's next scan, summarised per hub and carrier of the earlier scan.

    Late scans count; repeats of a scan_id count once. A shipment's last scan has no successor and gives none.
    """
    f = F.col
    following = F.lead("scan_ts").over(Window.partitionBy("order_id").orderBy("scan_ts", "scan_id"))
    dwells = (
        scans.select("scan_id", "order_id", "scan_ts", "hub", "carrier")
        .dropDuplicates(["scan_id"])
        .withColumn("hours", hours_between(f("scan_ts"), following))
        .where(f("hours").isNotNull())
    )
    # each shipment counts at its first dwell with a hub and carrier; the rows already lie together by order
    stay = F.row_number().over(Window.partitionBy("order_id", "hub", "carrier").orderBy("scan_ts", "scan_id"))
    firsts = dwells.withColumn("shipments", (stay == 1).cast("int"))
    return _spread_of_hours(firsts, ["hub", "carrier"], "shipments", median_hours=0.5, p90_hours=0.9).select(
        "hub", "carrier", f("rows").alias("dwells"), "shipments", "median_hours", "p90_hours", "max_hours"
    )


def scan_ledger_mismatch(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders whose latest scan disagrees with the ledger's final status, and final orders never scanned."""
    f = F.col
    ledger = clean.select("order_id", f("current_status").alias("ledger_status"))
    scans = latest.select("order_id", f("latest_status").alias("scan_status"))
    joined = ledger.join(scans, "order_id", "left")
    final_ledger = F.coalesce(f("ledger_status").isin(*FINAL_STATUSES), F.lit(False))
    final_scan = F.coalesce(f("scan_status").isin(*FINAL_STATUSES), F.lit(False))
    differs = ~F.coalesce(f("ledger_status") == f("scan_status"), F.lit(False))
    scanned = f("scan_status").isNotNull()
    kind = (
        F.when(scanned & (final_ledger | final_scan) & differs, F.lit("mismatch"))
        .when(~scanned & final_ledger, F.lit("ledger_only"))
    )
    return joined.withColumn("kind", kind).where(f("kind").isNotNull()).select("order_id", "ledger_status", "scan_status", "kind")


def stuck_open_shipments(features: DataFrame, latest: DataFrame, settings: Settings = DEFAULT, stale_hours: int = 72) -> DataFrame:
    """Open shipments with no scan, or whose latest scan is older than ``stale_hours`` at the snapshot."""
    f = F.col
    snapshot = F.to_timestamp(F.lit(settings.snapshot.isoformat() + " 00:00:00"))
    open_rows = features.where(f("is_open")).select("order_id", "carrier", "current_status")
    scans = latest.select(
        "order_id", f("latest_status").alias("last_scan_status"), f("latest_scan_ts").alias("last_scan_ts")
    )
    joined = open_rows.join(scans, "order_id", "left")
    hours = hours_between(f("last_scan_ts"), snapshot)
    stale = f("last_scan_ts").isNull() | (f("last_scan_ts") < snapshot - F.make_dt_interval(hours=F.lit(stale_hours)))
    return joined.where(stale).select(
        "order_id", "carrier", "current_status", "last_scan_status", "last_scan_ts", hours.alias("hours_since_scan")
    )


def scan_attempts(scans: DataFrame) -> DataFrame:
    """Per order: delivery attempts seen in the feed (distinct Undelivered scans, plus one when a
    Delivered scan exists). Exact repeats of a scan_id are counted once."""
    f = F.col
    return scans.groupBy("order_id").agg(
        F.count_distinct(F.when(f("status") == "Undelivered", f("scan_id"))).alias("failed_attempt_scans"),
        F.max((f("status") == "Delivered").cast("int")).alias("_delivered"),
    ).select(
        "order_id", "failed_attempt_scans", (f("failed_attempt_scans") + f("_delivered")).alias("scan_attempts")
    )


def scan_attempt_reconciliation(features: DataFrame, attempts: DataFrame) -> DataFrame:
    """Closed shipments with scans whose ledger-inferred attempt number differs from the feed's count.

    Both sides are keyed by order_id (one row each), so the join is a plain
    equi-join on the shuffle key the scan aggregation already produced.
    """
    f = F.col
    closed = features.where(~f("is_open")).select("order_id", "carrier", "current_status", "attempt_number")
    joined = closed.join(attempts, "order_id", "inner")
    kind = F.when(f("attempt_number") > f("scan_attempts"), F.lit("ledger_higher")).otherwise(F.lit("scans_higher"))
    return joined.where(~F.coalesce(f("attempt_number") == f("scan_attempts"), F.lit(False))).select(
        "order_id", "carrier", "current_status", "attempt_number", "failed_attempt_scans", "scan_attempts",
        F.when(f("attempt_number").isNull(), F.lit("ledger_unknown")).otherwise(kind).alias("kind"),
    )


def open_backlog_history(features: DataFrame, scans: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day and carrier: shipments opened, closed, open at the day's end, and those of them past their promise.

    A shipment opens with its first scan and closes with its first final one. Each becomes a few dated changes, which
    are added up per carrier and day before the running totals, so no shipment is repeated for the days it is open.
    """
    f = F.col
    spans = scans.groupBy("order_id").agg(
        F.to_date(F.min("scan_ts")).alias("opened"),
        F.to_date(F.min(F.when(f("status").isin(*FINAL_STATUSES), f("scan_ts")))).alias("closed"),
    )
    late_from = F.greatest("opened", "edd")  # greatest skips nulls
    is_late = f("edd").isNotNull() & (f("closed").isNull() | (late_from < f("closed")))

    def change(day: Column, opened: int, closed: int, past: int) -> Column:
        values = (("opened", opened), ("closed", closed), ("past", past))
        return F.struct(day.alias("day"), *(F.lit(n).cast("bigint").alias(name) for name, n in values))

    changes = F.array(
        change(f("opened"), 1, 0, 0), change(f("closed"), 0, 1, 0),
        change(F.when(is_late, late_from), 0, 0, 1), change(F.when(is_late, f("closed")), 0, 0, -1),
    )
    before = first - dt.timedelta(days=1)  # stands for all earlier days
    dated = (
        features.select("order_id", "carrier", "edd").join(spans, "order_id")
        .select("carrier", F.inline(changes)).where(f("day").isNotNull())
        .groupBy("carrier", F.greatest("day", F.lit(before)).alias("day"))
        .agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "past")))
    )
    # All days of each carrier, from the few rows that are left.
    every_day = F.explode(F.sequence(F.lit(before), F.lit(last)))
    days = dated.groupBy("carrier").agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("opened", "closed", "past")))).alias("by_day"))
    rows = days.select("carrier", "by_day", every_day.alias("as_of")).withColumn("d", F.try_element_at("by_day", f("as_of")))
    rows = rows.select("carrier", "as_of", *(F.coalesce(f(f"d.{c}"), F.lit(0)).alias(c) for c in ("opened", "closed", "past")))
    so_far = Window.partitionBy("carrier").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "as_of", "carrier", "opened", "closed", F.sum(f("opened") - f("closed")).over(so_far).alias("open_end"),
        F.sum("past").over(so_far).alias("past_promise"),
    ).where(f("as_of") >= F.lit(first))


def missed_deadlines(clean: DataFrame, milestones: DataFrame, now: dt.datetime, pickup_days: int = 2) -> DataFrame:
    """Pickup and promise deadlines that passed before the awaited scan, with the hours until it came, or until ``now``.

    Pickup is due ``pickup_days`` after the order date, delivery by the end of the promised day. Scans from ``now`` on
    are left out, and so are shipments without an earlier one. A missing date sets no deadline.
    """
    f = F.col
    at = F.lit(now)
    due = F.array(
        F.struct(F.lit("pickup").alias("stage"), F.date_add("order_date", pickup_days).cast("timestamp").alias("deadline"), f("moved_ts").alias("scan")),
        F.struct(F.lit("promise").alias("stage"), F.date_add("edd", 1).cast("timestamp").alias("deadline"), f("finished_ts").alias("scan")),
    )
    scanned = milestones.where(f("first_scan_ts") < at)
    stages = clean.select("order_id", "order_date", "edd").join(scanned, "order_id").select("order_id", F.inline(due))
    ended = stages.select("order_id", "stage", "deadline", F.when(f("scan") < at, f("scan")).alias("ended_ts"))
    missed = ended.where((f("deadline") <= at) & (f("ended_ts").isNull() | (f("ended_ts") >= f("deadline"))))
    return missed.withColumn("hours_late", hours_between(f("deadline"), F.coalesce("ended_ts", at)))
