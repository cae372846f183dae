"""Streaming jobs over the ledger feed: idempotent upsert and incremental scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promiselens.operators import cleaning, features, risk
from promiselens.settings import DEFAULT, Settings
from promiselens.streaming.feeds import current_state, merging_writer

ALERT = (
    "awb", "carrier", "lane_class", "current_status", "edd", "edd_risk_score", "risk_tier", "risk_reason", "recommended_action",
)


def ledger_rows(batch: DataFrame) -> DataFrame:
    """Newest version per order_id of a batch, with the set of ``ingest_seq`` values seen."""
    cols = [c for c in batch.columns if c != "order_id"]
    rows = batch.where(F.col("order_id").isNotNull()).select(
        "order_id", *cols, F.array(F.col("ingest_seq")).alias("seen_seqs")
    )
    return _newest(rows, cols)


def merge_ledger(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Merge batch rows with the previous rows of the same orders.

    The set of seen ``ingest_seq`` values makes the merge idempotent: merging a
    batch twice, or batches in any order, gives the same rows.
    """
    cols = [c for c in rows.columns if c not in ("order_id", "seen_seqs")]
    return _newest(rows.unionByName(previous.select(*rows.columns)), cols)


def _newest(rows: DataFrame, cols: list[str]) -> DataFrame:
    merged = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*cols), F.col("ingest_seq")).alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_seqs")))).alias("seen_seqs"),
    )
    return merged.select("order_id", *[F.col("_v." + c).alias(c) for c in cols], "seen_seqs")


def start_ledger_upsert(ledger_feed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving ledger record versions into the current-state table at ``target``."""
    writer = ledger_feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        merging_writer(target, ["order_id"], ledger_rows, merge_ledger)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def newest_rows(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Of each order the row of its newest ledger version, whichever batch brought it."""
    columns = [c for c in rows.columns if c != "order_id"]
    both = rows.unionByName(previous.select(*rows.columns))
    return both.groupBy("order_id").agg(F.max_by(F.struct(*columns), "ingest_seq").alias("_v")).select("order_id", "_v.*")


def scoring_writer(
    models: risk.RiskModels,
    sla_policy: DataFrame,
    zone_distance: DataFrame,
    ndr_codes: DataFrame,
    target: str,
    settings: Settings = DEFAULT,
):
    """foreachBatch function: score the newest version of each order in a micro-batch with models trained before.

    The table at ``target`` says for each order whether it has an alert. An alert ends when a newer version closes
    the order or drops it to Low risk; an older version that comes late changes nothing.
    """

    def scored_rows(batch: DataFrame) -> DataFrame:
        latest = cleaning.latest_versions(batch)
        feats = features.build_features(cleaning.clean_latest(latest, settings), sla_policy, zone_distance, ndr_codes, settings)
        scored = risk.score_shipments(feats, models, settings).join(latest.select("order_id", "ingest_seq"), "order_id")
        return scored.select(
            "order_id", "ingest_seq", (F.col("is_open") & F.col("risk_tier").isin("High", "Medium")).alias("active"), *ALERT
        )

    return merging_writer(target, ["order_id"], scored_rows, newest_rows)


def open_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that haven't ended."""
    return current_state(spark, target, ["order_id"]).where("active").select("order_id", *ALERT)


def start_incremental_scoring(ledger_feed: DataFrame, writer_fn, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = ledger_feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer_fn)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
