"""Non-delivery report (NDR) recovery: re-attempt success rates, the work queue,
channel routing, the consolidated report, the call sheet and outreach content."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.functions import attach_single_row, mean_half_even, number_rows, pct, text_list
from promiselens.settings import DEFAULT, NOT_APPLICABLE, OPEN_STATUSES, Settings

PRIORITIES = ("P1 - Urgent", "P2 - High", "P3 - Standard")
MANUAL_CALL, EMAIL, IVR = "Manual Agent Call", "Email", "IVR"
CALL_CHANNELS = (IVR, MANUAL_CALL)
WHATSAPP_PARALLEL = "WhatsApp (Parallel)"

# What must be known before another attempt, by NDR category.
FIELDS_NEEDED = {
    "Address Issue": "landmark, pincode",
    "Contact Issue": "second phone number",
    "Customer Availability": "delivery slot",
    "Customer Rejection": "keep or return",
    "Payment Issue": "payment method",
}


def _snapshot_ts(settings: Settings) -> Column:
    return F.to_timestamp(F.lit(settings.snapshot.isoformat() + " 00:00:00"))


def _fields_needed() -> Column:
    known = F.create_map(*(F.lit(x) for pair in FIELDS_NEEDED.items() for x in pair))
    return F.coalesce(F.try_element_at(known, F.col("ndr_category")), F.lit(FIELDS_NEEDED["Customer Availability"]))


def _until() -> Column:
    return F.date_format("deadline", "d MMM HH:mm")


def reattempt_rates(features: DataFrame) -> DataFrame:
    """Share of closed NDR shipments finally delivered, by (reason, attempt), reason and overall.

    One ``rollup`` aggregation yields all three levels in a single pass.
    """
    rows = features.where(~F.col("is_open") & F.col("has_ndr"))
    agg = rows.rollup("ndr_reason", "attempt_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, F.lit("reason_attempt")).when(F.col("_g") == 1, F.lit("reason")).otherwise(F.lit("global"))
    return agg.select(
        level.alias("level"),
        "ndr_reason",
        F.col("attempt_number").cast("int").alias("attempt_number"),
        "n",
        "delivered",
        (F.col("delivered") / F.col("n")).alias("success_rate"),
    )


def ndr_recovery_queue(features: DataFrame, rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open shipments with an NDR: predicted re-attempt success, priority and deadline.

    The success estimate cascades from the (reason, attempt) rate when it rests
    on enough closed cases, to the reason rate, to the overall rate.
    """
    f = F.col
    pair = rates.where((f("level") == "reason_attempt") & (f("n") >= settings.reattempt_min_n)).select(
        f("ndr_reason").alias("_r1"), f("attempt_number").alias("_a1"), f("success_rate").alias("_pair_rate")
    )
    reason = rates.where(f("level") == "reason").select(f("ndr_reason").alias("_r2"), f("success_rate").alias("_reason_rate"))
    overall = rates.where(f("level") == "global").select(f("success_rate").alias("_global_rate"))
    queue = features.where(f("is_open") & f("has_ndr"))
    queue = (
        queue.join(pair, (f("ndr_reason") == f("_r1")) & (f("attempt_number") == f("_a1")), "left")
        .join(reason, f("ndr_reason") == f("_r2"), "left")
        
    )
    queue = attach_single_row(queue, overall)
    p = F.bround(F.coalesce(f("_pair_rate"), f("_reason_rate"), f("_global_rate")), 3)
    basis = (
        F.when(f("_pair_rate").isNotNull(), F.lit("empirical"))
        .when(f("_reason_rate").isNotNull(), F.lit("reason"))
        .otherwise(F.lit("global"))
    )
    queue = queue.withColumn("p_success", p).withColumn("basis", basis)
    priority = (
        F.when(
            f("ndr_high_risk_reason") | (f("attempt_number") >= settings.max_attempts) | F.coalesce(f("p_success") < settings.p1_success_below, F.lit(False)),
            F.lit(PRIORITIES[0]),
        )
        .when(F.coalesce(f("p_success") < settings.p2_success_below, F.lit(False)), F.lit(PRIORITIES[1]))
        .otherwise(F.lit(PRIORITIES[2]))
    )
    h1, h2, h3 = settings.deadline_hours
    hours = F.when(f("priority") == PRIORITIES[0], h1).when(f("priority") == PRIORITIES[1], h2).otherwise(h3)
    chance = F.format_string("%.0f%% of such attempts succeed", 100 * F.col("p_success"))
    action = F.concat_ws("; ", F.concat(F.lit("ask for "), _fields_needed(), F.lit(" until "), _until()), F.when(f("p_success").isNotNull(), chance))
    return (
        queue.withColumn("priority", priority)
        .withColumn("customer_action_required", f("priority") != PRIORITIES[2])
        .withColumn("deadline", _snapshot_ts(settings) + F.make_dt_interval(hours=hours))
        .withColumn("recommended_action", action)
        .withColumn("shipment_id", f("shipment_uid"))
        .drop("_r1", "_a1", "_r2", "_pair_rate", "_reason_rate", "_global_rate")
    )


def route_channels(queue: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add the primary outreach channel, the parallel WhatsApp flag, triggers and rationale.

    Exactly one primary channel per shipment: a manual agent call when any
    escalation trigger fires, else e-mail when the phone is unusable, else IVR.
    """
    f = F.col
    age_hours = F.datediff(F.lit(settings.snapshot), f("first_attempt_date")).cast("double") * 24.0
    repeat = f("attempt_number") >= settings.manual_call_min_attempts
    dispute = f("is_cod") & (f("ndr_reason") == "COD payment declined") & F.coalesce(
        f("package_amount") >= settings.cod_dispute_min_amount, F.lit(False)
    )
    aged = F.coalesce(f("age_hours") >= settings.aged_hours, F.lit(False))
    high = f("ndr_high_risk_reason")
    triggers = text_list((repeat, "repeat_failure"), (dispute, "cod_dispute"), (aged, "aged"), (high, "high_risk_reason"))
    df = queue.withColumn("age_hours", age_hours).withColumn("triggers", triggers)
    channel = (
        F.when(F.size("triggers") > 0, F.lit(MANUAL_CALL)).when(f("ndr_email_backup"), F.lit(EMAIL)).otherwise(F.lit(IVR))
    )
    trigger_text = F.array_join(
        F.transform(
            "triggers",
            lambda t: F.when(t == "repeat_failure", F.concat(F.lit("attempt "), f("attempt_number").cast("string"), F.lit(" failed")))
            .when(t == "cod_dispute", F.lit("cash payment dispute on a high-value order"))
            .when(t == "aged", F.concat(F.lit("case open "), F.format_string("%.0f", f("age_hours")), F.lit(" hours")))
            .otherwise(F.lit("reason rarely recovers without a conversation")),
        ),
        "; ",
    )
    rationale = (
        F.when(f("channel") == MANUAL_CALL, F.concat(F.lit("Agent call: "), trigger_text, F.lit(".")))
        .when(f("channel") == EMAIL, F.lit("Phone unreachable: e-mail keeps a written trail."))
        .otherwise(F.lit("Simple first contact: automated IVR call."))
    )
    rationale = F.concat(
        rationale,
        F.when(f("also_whatsapp"), F.lit(" WhatsApp in parallel: the customer needs to act.")).otherwise(F.lit("")),
    )
    return (
        df.withColumn("channel", channel)
        .withColumn("also_whatsapp", f("ndr_whatsapp_action"))
        .withColumn("channel_rationale", rationale)
    )


def ndr_consolidated_report(routed: DataFrame) -> DataFrame:
    """Queue counts, priority mix, mean success and share by reason, lane class and channel.

    One aggregation with GROUPING SETS ((ndr_reason), (lane_class), (channel), ());
    the empty set gives the queue size for the shares.
    """
    f = F.col
    agg = routed.groupingSets(
        [["ndr_reason"], ["lane_class"], ["channel"], []], "ndr_reason", "lane_class", "channel"
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        *[F.count(F.when(f("priority") == p, 1)).alias(f"p{i + 1}") for i, p in enumerate(PRIORITIES)],
        F.sum(F.round(f("p_success") * 1000).cast("bigint")).alias("_units"),
        F.count("p_success").alias("_n"),
        F.grouping_id().alias("_g"),
    )
    # at most (distinct reasons + lane classes + channels + 1) rows
    total = F.max(F.when(f("_g") == 7, f("shipments"))).over(Window.partitionBy())
    dimension = F.when(f("_g") == 3, F.lit("reason")).when(f("_g") == 5, F.lit("lane_class")).when(f("_g") == 6, F.lit("channel"))
    value = F.when(f("_g") == 3, f("ndr_reason")).when(f("_g") == 5, f("lane_class")).otherwise(f("channel"))
    out = agg.select(
        dimension.alias("dimension"),
        value.alias("value"),
        "shipments",
        "p1",
        "p2",
        "p3",
        mean_half_even("_units", "_n", 3).alias("avg_p_success"),
        F.bround(F.lit(100.0) * f("shipments") / total, 1).alias("pct_of_queue"),
    )
    return out.where(f("dimension").isNotNull())


def ivr_call_sheet(routed: DataFrame) -> DataFrame:
    """Call sheet for IVR and manual calls, without personal data, numbered for agents."""
    f = F.col
    sheet = routed.where(f("channel").isin(*CALL_CHANNELS))
    rank = F.when(f("priority") == PRIORITIES[0], 0).when(f("priority") == PRIORITIES[1], 1).otherwise(2)
    sheet = sheet.withColumn("_rank", rank)
    sheet = number_rows(sheet, [f("_rank").asc(), f("attempt_number").desc(), f("order_id").asc()], "call_order")
    script = F.concat_ws(
        " | ", F.concat(F.lit("order "), f("order_id").cast("string")), "ndr_reason", F.concat(F.lit("attempts: "), f("attempt_number").cast("string")),
        F.concat(F.lit("ask for: "), _fields_needed()), F.concat(F.lit("until: "), _until()),
    )
    return sheet.select(
        "call_order", "order_id", f("shipment_id").alias("lookup_key"), "awb", "channel", "priority", "ndr_reason",
        "attempt_number", _fields_needed().alias("info_needed"), script.alias("call_script"),
    )


def pending_by_channel(routed: DataFrame) -> DataFrame:
    """Each queued shipment under its primary channel, and again under WhatsApp when flagged."""
    f = F.col
    channels = F.filter(F.array(f("channel"), F.when(f("also_whatsapp"), F.lit(WHATSAPP_PARALLEL))), lambda c: c.isNotNull())
    return routed.select(
        F.explode(channels).alias("outreach_channel"), "order_id", "awb", "priority", "ndr_reason", "attempt_number"
    )


def customer_outreach(routed: DataFrame) -> DataFrame:
    """Push, e-mail and WhatsApp message content for every queued NDR shipment: its facts, and what is needed until when.

    The WhatsApp text is empty unless the reason needs the customer to act.
    No message carries a name, phone or address.
    """
    f = F.col
    order = F.concat(F.lit("Order "), f("order_id").cast("string"))
    needed = F.concat(F.lit("Needed until "), _until(), F.lit(": "), _fields_needed())
    facts = {"Airway bill": f("awb"), "Reason": f("ndr_reason"), "Attempts": f("attempt_number").cast("string")}
    return routed.select(
        "order_id",
        "awb",
        "channel",
        "also_whatsapp",
        F.concat_ws(": ", order, "ndr_reason").alias("push_title"),
        needed.alias("push_body"),
        F.concat_ws(": ", order, _fields_needed()).alias("email_subject"),
        F.concat_ws("\n", order, *(F.concat(F.lit(f"{name}: "), fact) for name, fact in facts.items()), needed).alias("email_body"),
        F.when(f("also_whatsapp"), F.concat_ws("\n", order, needed)).otherwise(F.lit("")).alias("whatsapp_text"),
    )


def ndr_care_digest(routed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One-row daily digest for the care team with subject and body text.

    Top-three lists come from per-reason and per-lane-class counts, whose size
    is bounded by the number of distinct values.
    """
    f = F.col

    def top3(col: str) -> DataFrame:
        counts = routed.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        # the three largest groups are found per partition first (top-k), then merged
        top = counts.orderBy(f("n").desc(), f(col).asc_nulls_last()).limit(3)
        return top.agg(
            F.slice(F.sort_array(F.collect_list(F.struct((-f("n")).alias("k"), f(col).alias("v"), f("n").alias("n")))), 1, 3).alias(f"top_{col}")
        )

    totals = routed.agg(
        F.count(F.lit(1)).alias("queue_size"),
        *[F.count(F.when(f("priority") == p, 1)).alias(f"p{i + 1}") for i, p in enumerate(PRIORITIES)],
        F.count(F.when(f("channel") == MANUAL_CALL, 1)).alias("manual_calls"),
        F.count(F.when(f("channel") == EMAIL, 1)).alias("emails"),
        F.count(F.when(f("channel") == IVR, 1)).alias("ivr_calls"),
        F.count(F.when(f("also_whatsapp"), 1)).alias("whatsapp"),
    )
    df = attach_single_row(attach_single_row(totals, top3("ndr_reason")), top3("lane_class"))

    def listing(col: str) -> Column:
        return F.array_join(F.transform(f(col), lambda s: F.concat(s["v"], F.lit(" ("), s["n"].cast("string"), F.lit(")"))), ", ")

    subject = F.concat(
        F.lit("NDR digest "), F.lit(settings.snapshot.isoformat()), F.lit(": "), f("queue_size").cast("string"),
        F.lit(" open cases, "), f("p1").cast("string"), F.lit(" urgent"),
    )
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Open NDR cases: "), f("queue_size").cast("string")),
        F.concat(F.lit("By priority: P1 "), f("p1").cast("string"), F.lit(", P2 "), f("p2").cast("string"), F.lit(", P3 "), f("p3").cast("string")),
        F.concat(F.lit("Top reasons: "), listing("top_ndr_reason")),
        F.concat(F.lit("Top lane classes: "), listing("top_lane_class")),
        F.concat(
            F.lit("Channels: manual calls "), f("manual_calls").cast("string"), F.lit(", e-mail "), f("emails").cast("string"),
            F.lit(", IVR "), f("ivr_calls").cast("string"), F.lit("; WhatsApp in parallel "), f("whatsapp").cast("string"),
        ),
    )
    return df.select(
        F.lit(settings.snapshot).alias("digest_date"),
        "queue_size", "p1", "p2", "p3", "manual_calls", "emails", "ivr_calls", "whatsapp",
        F.transform("top_ndr_reason", lambda s: s["v"]).alias("top_reasons"),
        F.transform("top_lane_class", lambda s: s["v"]).alias("top_lane_classes"),
        subject.alias("subject"),
        body.alias("body"),
    )


def reattempt_outcomes_by_carrier(features: DataFrame) -> DataFrame:
    """Final outcome of closed NDR shipments per carrier and attempt number: delivered, RTO, lost
    and the delivered share, to compare carriers' re-attempt conversion. One aggregation."""
    f = F.col
    rows = features.where(~f("is_open") & f("has_ndr"))
    agg = rows.groupBy("carrier", "attempt_number").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(f("is_delivered"), 1)).alias("delivered"),
        F.count(F.when(f("is_rto"), 1)).alias("rto"),
        F.count(F.when(f("is_lost"), 1)).alias("lost"),
    )
    return agg.withColumn("delivered_pct", pct("delivered", "shipments"))


def ticket_changes(ledger: DataFrame, previous: dt.datetime, current: dt.datetime) -> DataFrame:
    """Tickets to create, update or close so that open non-delivery cases at ``previous`` become those at ``current``.

    An order's state at a time is its highest ``ingest_seq`` written before it, so versions that arrive later change
    nothing. Status and reason are those at ``current``.
    """
    f = F.col
    version = F.struct(F.trim("current_status").alias("status"), F.coalesce("ndr_reason", F.lit(NOT_APPLICABLE)).alias("reason"))

    def state(at: dt.datetime) -> Column:
        return F.max_by(version, F.when(f("updated_at") < F.lit(at), f("ingest_seq")))

    def is_case(state: str) -> Column:
        return F.coalesce(f(f"{state}.status").isin(*OPEN_STATUSES) & (f(f"{state}.reason") != NOT_APPLICABLE), F.lit(False))

    states = ledger.where("order_id IS NOT NULL").groupBy("order_id").agg(state(previous).alias("old"), state(current).alias("new"))
    change = (
        F.when(is_case("new") & ~is_case("old"), F.lit("create"))
        .when(is_case("old") & ~is_case("new"), F.lit("close"))
        .when(is_case("new") & (f("old") != f("new")), F.lit("update"))
    )
    return states.withColumn("change", change).where("change IS NOT NULL").select(
        "order_id", "change", f("new.status").alias("current_status"), f("new.reason").alias("ndr_reason")
    )
