"""The data set behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.operators import dashboard, ndr, scorecards, tracker
from promiselens.operators.payload import assemble, count_by, json_records
from promiselens.plans.daily import DailyRun
from promiselens.plans.decisions import PADDING, WATCHLIST
from promiselens.plans.lanes import LANE_SCORECARD
from promiselens.plans.ndr import CALL_SHEET
from promiselens.plans.outputs import writes

ACTIONS_SHOWN = 20


def dashboard_sections(run: DailyRun) -> list[DataFrame]:
    """Every block of the dashboard as JSON records, all from the same run."""
    f, features, queue = F.col, run.features, run.ndr_queue
    overdue = f("status") == "Overdue"
    cod = run.cod_queue.agg(
        F.count("*").alias("total"),
        F.count_if(overdue).alias("overdue"),
        F.coalesce(F.sum(F.when(overdue, f("cod_amount"))), F.lit(0)).alias("overdue_amount"),
    )
    unordered = {
        "kpi_summary": run.kpis,
        "export_shipment_snapshot": dashboard.shipment_snapshot(features, run.scored),
        "lane_open_risk": run.lane_risk,
        "padding_recommendations": run.padding_recs.select(*PADDING),
        "ndr_consolidated_report": ndr.ndr_consolidated_report(queue),
        "customer_outreach": ndr.customer_outreach(queue),
        "ndr_care_digest": ndr.ndr_care_digest(queue, run.settings),
        "carrier_watchlist": run.watchlist.select(*WATCHLIST),
        "daily_tracker_summary": tracker.daily_tracker_summary(features, run.settings),
        "breach_by_carrier": tracker.breach_by_carrier(features, run.settings),
        "carrier_scorecard": run.carriers,
        "carrier_lane_scorecard": scorecards.carrier_lane_scorecard(features),
        "carrier_mix_ztest": run.mix,
        "facets": dashboard.facets(features),
        "lane_scorecard": run.lanes.select(*LANE_SCORECARD).where("lane_status <> 'Insufficient Sample'"),
        "ndr_summary": count_by(queue, "priority", "ndr_category"),
        "cod_summary": cod,
    }
    ordered = {
        "breach_alert_queue": (run.alerts, f("priority_rank")),
        "ivr_call_sheet": (run.call_sheet.select(*CALL_SHEET), f("call_order")),
        "top_breach_lanes": (tracker.top_breach_lanes(features, run.settings), f("rank")),
        "weekly_adherence": (dashboard.weekly_adherence(features), F.unix_date("week_start")),
        "weekly_rto": (dashboard.weekly_rto(features), F.unix_date("week_start")),
        "ndr_pareto": (dashboard.ndr_pareto(features), f("rank")),
        "at_risk_funnel": (run.funnel, f("stage_no")),
        "uplift_waterfall": (run.waterfall, f("stage_no")),
        "action_sample": (run.actions.where(f("action_no") <= ACTIONS_SHOWN), f("action_no")),
    }
    return [json_records(name, rows) for name, rows in unordered.items()] + [
        json_records(name, rows, place) for name, (rows, place) in ordered.items()
    ]


@writes(partition_by=("section",))
def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sections of the dashboard as numbered JSON records, each section in a folder of its own."""
    return assemble(dashboard_sections(DailyRun(spark, data_dir)))
