"""The daily decision run: scored book, alert and work queues, action list, KPIs and waterfall.

``DailyRun`` builds every stage lazily from one data folder. It writes the
hub tables (features, scored shipments) once into its run folder inside the
shared folder and reads them back, so the many stages that share them start
from storage instead of re-planning and recomputing the whole lineage (and a
lost executor costs a re-read, not a rerun). ``full_daily_refresh`` writes
every output table and record there as well.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.operators import (
    actions,
    alerts,
    carrier_mix,
    cleaning,
    headline,
    narrative,
    ndr,
    padding,
    remittance,
    risk,
    scorecards,
    tracker,
    waterfall,
)
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import writes
from promiselens.session import run_dir
from promiselens.settings import DEFAULT, Settings
from promiselens.sources.sinks import write_record, write_table

LANE = ["customer_city", "lane_class"]


class DailyRun:
    """All stages of one daily run over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, out_dir: str | None = None):
        self.spark = spark
        self.book = ShipmentBook(spark, data_dir, settings)
        self.settings = settings
        self.out_dir = out_dir or run_dir(spark, "daily")
        self.staged: dict[str, str] = {}

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table several later stages read, once, and read it back."""
        path = f"{self.out_dir}/{name}"
        self.staged[name] = path
        return write_table(df, path)

    @cached_property
    def features(self) -> DataFrame:
        return self._stage("shipment_features", self.book.features)

    @cached_property
    def models(self) -> risk.RiskModels:
        models, _ = risk.train_models(self.features, self.settings)
        return models

    @cached_property
    def scored(self) -> DataFrame:
        return self._stage("predictions", risk.score_shipments(self.features, self.models, self.settings))

    @cached_property
    def lanes(self) -> DataFrame:
        return self._stage("lane_scorecard", scorecards.lane_scorecard(self.features, self.settings))

    @cached_property
    def carriers(self) -> DataFrame:
        return scorecards.carrier_scorecard(self.features)

    @cached_property
    def mix(self) -> DataFrame:
        mix = carrier_mix.carrier_mix_ztest(scorecards.carrier_lane_scorecard(self.features), self.settings)
        return self._stage("carrier_mix_recommendations", mix)

    @cached_property
    def histogram(self) -> DataFrame:
        return padding.transit_histogram(self.features)

    @cached_property
    def padding_recs(self) -> DataFrame:
        return padding.padding_recommendations(self.lanes, self.histogram, self.book.tables.sla_policy, self.settings)

    @cached_property
    def padding(self) -> DataFrame:
        """Padding recommendations with backtested lift and lane volume."""
        backtest = padding.padding_backtest(self.padding_recs, self.histogram)
        recs = self.padding_recs.join(backtest, LANE, "left").join(self.lanes.select(*LANE, "volume"), LANE, "left")
        return self._stage("padding_recommendations", recs)

    @cached_property
    def watchlist(self) -> DataFrame:
        dominant = scorecards.dominant_carrier(self.features)
        listed = carrier_mix.carrier_watchlist(self.lanes, self.padding_recs, dominant, self.settings)
        return self._stage("carrier_watchlist", listed.join(self.lanes.select(*LANE, "volume"), LANE, "left"))

    @cached_property
    def ndr_queue(self) -> DataFrame:
        rates = self._stage("reattempt_rates", ndr.reattempt_rates(self.features))
        queue = ndr.ndr_recovery_queue(self.features, rates, self.settings)
        return self._stage("ndr_queue", ndr.route_channels(queue, self.settings))

    @cached_property
    def call_sheet(self) -> DataFrame:
        return ndr.ivr_call_sheet(self.ndr_queue)

    @cached_property
    def cod_queue(self) -> DataFrame:
        return self._stage("cod_remittance_queue", remittance.cod_remittance_queue(self.features, self.settings))

    @cached_property
    def alerts(self) -> DataFrame:
        return self._stage("breach_alert_queue", alerts.breach_alert_queue(self.scored, self.settings))

    @cached_property
    def lane_risk(self) -> DataFrame:
        return alerts.lane_open_risk(self.features, self.alerts)

    @cached_property
    def actions(self) -> DataFrame:
        steps = actions.proposed_steps(
            self.alerts, self.ndr_queue, self.cod_queue, self.lanes, self.watchlist, self.mix, self.padding, self.settings
        )
        return self._stage("action_queue", actions.action_queue(steps))

    @cached_property
    def funnel(self) -> DataFrame:
        return actions.at_risk_funnel(self.scored, self.actions)

    @cached_property
    def kpis(self) -> DataFrame:
        return headline.kpi_summary(
            self.features, self.scored, self.lanes, self.carriers, self.ndr_queue, self.cod_queue,
            self.alerts, self.lane_risk, self.padding, self.settings,
        )

    @cached_property
    def waterfall(self) -> DataFrame:
        inputs = waterfall.uplift_inputs(
            self.features, self.scored, self.ndr_queue, self.lanes, self.mix, self.padding, self.watchlist
        )
        return waterfall.uplift_waterfall(inputs, self.settings)

    @cached_property
    def late_causes(self) -> DataFrame:
        return narrative.late_delivery_causes(self.features)

    @cached_property
    def explanations(self) -> DataFrame:
        return narrative.lane_explanations(self.lanes, self.late_causes)

    @cached_property
    def five_why(self) -> DataFrame:
        return narrative.five_why(narrative.worst_lanes(self.lanes), self.late_causes)


def breach_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).alerts


def lane_open_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).lane_risk


@writes(partition_by=["queue"])
def team_work_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    run = DailyRun(spark, data_dir)
    return alerts.work_queues(run.alerts, run.ndr_queue, run.cod_queue, run.settings)


def action_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).actions


def at_risk_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).funnel


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).kpis


def uplift_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).waterfall


def lane_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).explanations


def five_why(spark: SparkSession, data_dir: str) -> DataFrame:
    return DailyRun(spark, data_dir).five_why


def refresh(run: DailyRun) -> DataFrame:
    """Write every output table and record of ``run`` into ``run.out_dir``.

    Returns a manifest with one row per output: name, kind, path and row count.
    """
    out = run.out_dir
    book = run.book
    s = run.settings
    tables = {
        "clean_shipments": book.clean,
        "lane_scorecard": run.lanes,
        "lane_explanations": run.explanations,
        "carrier_scorecard": run.carriers,
        "carrier_lane_scorecard": scorecards.carrier_lane_scorecard(run.features),
        "carrier_mix_recommendations": run.mix,
        "padding_recommendations": run.padding,
        "carrier_watchlist": run.watchlist,
        "carrier_breach_summary": tracker.breach_by_carrier(run.features, s),
        "top_breach_lanes": tracker.top_breach_lanes(run.features, s),
        "daily_cohorts": tracker.daily_cohorts(run.features, s),
        "breach_alert_queue": run.alerts,
        "lane_open_risk": run.lane_risk,
        "ndr_queue": run.ndr_queue,
        "ndr_consolidated_report": ndr.ndr_consolidated_report(run.ndr_queue),
        "ivr_call_sheet": run.call_sheet,
        "customer_outreach": ndr.customer_outreach(run.ndr_queue),
        "cod_remittance_queue": run.cod_queue,
        "cod_totals": remittance.cod_totals(run.cod_queue),
        "action_queue": run.actions,
        "at_risk_funnel": run.funnel,
        "uplift_waterfall": run.waterfall,
        "five_why": run.five_why,
    }
    records = {
        "kpi_summary": run.kpis,
        "daily_tracker_summary": tracker.daily_tracker_summary(run.features, s),
        "cleaning_metadata": cleaning.dq_flag_counts(book.tables.ledger, s),
        "ndr_care_digest": ndr.ndr_care_digest(run.ndr_queue, s),
    }
    rows = [("shipment_features", "table", f"{out}/shipment_features"), ("predictions", "table", f"{out}/predictions")]
    run.scored  # writes features and predictions first
    for name, df in tables.items():
        if name not in run.staged:  # shared stages are already written
            write_table(df, f"{out}/{name}")
        rows.append((name, "table", f"{out}/{name}"))
    write_table(ndr.pending_by_channel(run.ndr_queue), f"{out}/pending_by_channel", ["outreach_channel"])
    rows.append(("pending_by_channel", "table", f"{out}/pending_by_channel"))
    for name, df in records.items():
        write_record(df, f"{out}/{name}")
        rows.append((name, "record", f"{out}/{name}"))
    run.models.save(f"{out}/models")
    rows.append(("models", "model", f"{out}/models"))
    spark = run.spark
    counts = []
    for name, kind, path in rows:
        n = spark.read.text(path).count() if kind == "record" else (
            spark.read.parquet(path).count() if kind == "table" else None
        )
        counts.append((name, kind, path, n))
    return spark.createDataFrame(counts, "output string, kind string, path string, rows bigint")


def full_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole daily job into a new run folder of the shared folder; returns its manifest."""
    return refresh(DailyRun(spark, data_dir, out_dir=run_dir(spark, "daily_refresh")))
