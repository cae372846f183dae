"""Streaming jobs survive a restart: no scan is written twice and the upserted ledger is idempotent."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from promiselens.operators import risk
from promiselens.operators.scans import missed_deadlines
from promiselens.plans import streams
from promiselens.plans.book import ShipmentBook
from promiselens.settings import DEFAULT
from promiselens.sources import LEDGER_SCHEMA, SCANS_SCHEMA
from promiselens.streaming import ledger as ledger_stream
from promiselens.streaming import scans as scan_stream
from promiselens.streaming.feeds import current_state, read_stream


def _two_files(spark, df, order_col, folder):
    """Split ``df`` at the median of ``order_col`` into an earlier and a later part."""
    key = F.col(order_col).cast("double") if order_col != "received_ts" else F.unix_micros(F.col(order_col)).cast("double")
    cut = df.select(F.percentile(key, 0.5).alias("m")).first()["m"]
    return [df.where(key <= cut), df.where(key > cut)]


def test_scan_dedup_restart_writes_each_scan_once(spark, data_root, scratch_dir):
    scans = spark.read.parquet(str(data_root / "sf0.001" / "status_scans.parquet"))
    first, second = _two_files(spark, scans, "received_ts", scratch_dir)
    feed = f"{scratch_dir}/feed"
    paths = scan_stream.DedupPaths(f"{scratch_dir}/out", f"{scratch_dir}/late", f"{scratch_dir}/ckpt")
    first.coalesce(1).write.mode("append").parquet(feed)
    for q in scan_stream.start_scan_dedup(read_stream(spark, feed, SCANS_SCHEMA), paths):
        q.awaitTermination()
    second.coalesce(1).write.mode("append").parquet(feed)
    for _ in range(2):  # a restart with new files, then one with nothing new
        for q in scan_stream.start_scan_dedup(read_stream(spark, feed, SCANS_SCHEMA), paths):
            q.awaitTermination()
    on_time = spark.read.schema(SCANS_SCHEMA).parquet(paths.scans)
    late = spark.read.schema(SCANS_SCHEMA).parquet(paths.late)
    written = on_time.select("scan_id").union(late.select("scan_id")).toPandas()["scan_id"]
    assert written.is_unique
    assert set(written) == set(scans.select("scan_id").distinct().toPandas()["scan_id"])


def test_ledger_upsert_is_idempotent(spark, data_root, scratch_dir):
    ledger = spark.read.parquet(str(data_root / "odd" / "shipment_ledger.parquet"))
    first, second = _two_files(spark, ledger, "ingest_seq", scratch_dir)
    feed, target, ckpt = f"{scratch_dir}/ledger_feed", f"{scratch_dir}/shipments", f"{scratch_dir}/ledger_ckpt"
    first.coalesce(1).write.mode("append").parquet(feed)
    ledger_stream.start_ledger_upsert(read_stream(spark, feed, LEDGER_SCHEMA), target, ckpt).awaitTermination()
    second.coalesce(1).write.mode("append").parquet(feed)
    ledger_stream.start_ledger_upsert(read_stream(spark, feed, LEDGER_SCHEMA), target, ckpt).awaitTermination()
    ledger_stream.start_ledger_upsert(read_stream(spark, feed, LEDGER_SCHEMA), target, ckpt).awaitTermination()
    state = current_state(spark, target, ["order_id"]).select("order_id", "ingest_seq").toPandas()
    raw = ledger.where(F.col("order_id").isNotNull()).toPandas()
    want = raw.groupby("order_id")["ingest_seq"].max()
    got = state.set_index("order_id")["ingest_seq"]
    assert got.index.is_unique
    pd.testing.assert_series_equal(got.sort_index(), want.sort_index(), check_names=False)


def _copy_feed(spark, data_root, folder, files):
    """The scan feed and the ledger in a folder of its own, the feed in ``files`` shuffled files."""
    scans = spark.read.parquet(str(data_root / "sf0.001" / "status_scans.parquet"))
    part = F.pmod(F.xxhash64("scan_id"), F.lit(files))
    for i in range(files):
        scans.where(part == i).coalesce(1).write.mode("append").parquet(f"{folder}/status_scans.parquet")
    return scans


@pytest.mark.parametrize("query", [streams.scan_dedup_stream, streams.latest_status_per_order, streams.daily_exception_scans_stream])
def test_scan_streams_do_not_depend_on_files_or_batches(spark, data_root, scratch_dir, query, monkeypatch):
    whole = query(spark, str(data_root / "sf0.001")).toPandas()
    _copy_feed(spark, data_root, f"{scratch_dir}/feed", 4)
    read = streams.read_stream
    monkeypatch.setattr(streams, "read_stream", lambda *a: read(*a, max_files_per_trigger=1))
    split = query(spark, f"file://{scratch_dir}/feed").toPandas()
    order = list(whole.columns[:2])
    pd.testing.assert_frame_equal(
        *(x.sort_values(order).reset_index(drop=True) for x in (whole, split)), check_dtype=False
    )


def test_a_later_call_adds_only_new_files(spark, data_root, scratch_dir):
    scans = _copy_feed(spark, data_root, f"{scratch_dir}/feed", 2)
    spark.conf.set("promiselens.output.dir", f"{scratch_dir}/out")
    try:
        first = streams.scan_dedup_stream(spark, f"{scratch_dir}/feed").count()
        new = scans.limit(3).withColumn("scan_id", F.col("scan_id") + 10**12).withColumn("received_ts", F.col("scan_ts"))
        new.unionByName(scans.limit(3)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed/status_scans.parquet")
        assert streams.scan_dedup_stream(spark, f"{scratch_dir}/feed").count() == first + 3
    finally:
        spark.conf.unset("promiselens.output.dir")


def test_days_close_once_and_late_files_are_added(spark, data_root, scratch_dir):
    scans = spark.read.parquet(str(data_root / "sf0.001" / "status_scans.parquet"))
    cut = scans.select(F.percentile(F.unix_micros("received_ts").cast("double"), 0.5)).first()[0]
    micros = F.unix_micros("received_ts")
    parts = [scans.where(micros > cut), scans.where((micros <= cut) & (F.col("scan_id") % 2 == 0)), scans.where((micros <= cut) & (F.col("scan_id") % 2 == 1))]
    feed, counts, closed = (f"{scratch_dir}/{x}" for x in ("feed", "counts", "closed"))
    for part in parts:  # the newest scans come first
        part.coalesce(1).write.mode("append").parquet(feed)
        stream = read_stream(spark, feed, SCANS_SCHEMA)
        scan_stream.start_exception_counts(stream, counts, closed, f"{scratch_dir}/ckpt").awaitTermination()
    unique = scans.toPandas().drop_duplicates("scan_id")
    unique = unique[unique["received_ts"] - unique["scan_ts"] <= pd.Timedelta(hours=48)]
    expected = unique.groupby([unique["scan_ts"].dt.date, unique["carrier"].fillna("-")]).size()
    found = scan_stream.exception_counts(spark, counts, closed).toPandas()
    assert found.set_index(["day", found["carrier"].fillna("-")])["scans"].to_dict() == expected.to_dict()
    ended = current_state(spark, closed, scan_stream.DAY).toPandas()["day"]
    last = scans.agg(F.max("received_ts")).first()[0]
    assert set(ended) == {day for day in found["day"] if pd.Timestamp(day) + pd.Timedelta(days=3) <= last} != set(found["day"])
    appended = spark.read.parquet(closed).groupBy("batch_id").count().toPandas()["count"]
    assert appended.sum() <= 3 * len(ended)


def test_alerts_end_when_orders_close(spark, data_root, scratch_dir):
    book = ShipmentBook(spark, str(data_root / "sf0.001"), replace(DEFAULT, forest_trees=3, medium_risk_score=0.0))
    models, _ = risk.train_models(book.features, book.settings)
    tables, target = book.tables, f"{scratch_dir}/alerts"
    write = ledger_stream.scoring_writer(models, tables.sla_policy, tables.zone_distance, tables.ndr_codes, target, book.settings)
    opened = spark.createDataFrame(book.latest.where("current_status = 'In-Transit'").select(*LEDGER_SCHEMA.names).limit(6).collect(), LEDGER_SCHEMA)
    ids = sorted(r.order_id for r in opened.collect())
    write(opened, 0)
    assert sorted(r.order_id for r in ledger_stream.open_alerts(spark, target).collect()) == ids
    newer = F.col("ingest_seq") + 10**9
    delivered = opened.where(F.col("order_id") == ids[0]).withColumn("current_status", F.lit("Delivered")).withColumn("ingest_seq", newer)
    for _ in range(2):  # a batch that is repeated after a failure changes nothing
        write(delivered, 1)
        assert sorted(r.order_id for r in ledger_stream.open_alerts(spark, target).collect()) == ids[1:]
    write(opened, 2)  # older versions that come late
    assert sorted(r.order_id for r in ledger_stream.open_alerts(spark, target).collect()) == ids[1:]


def test_late_scans_end_and_withdraw_alerts(spark, scratch_dir):
    """Orders and scans are made up for the test."""
    day = lambda n, hour=0: dt.datetime(2026, 2, n, hour, tzinfo=dt.timezone.utc)
    clean = spark.createDataFrame(
        [(i, dt.date(2026, 2, 1), dt.date(2026, 2, 5) if i < 4 else None) for i in range(1, 6)], "order_id long, order_date date, edd date"
    )
    files = [
        [(1, 1, "Order Packed", day(1)), (2, 2, "Order Packed", day(1)), (3, 3, "Pickup done", day(2)), (4, 4, "Delivered", day(20))],
        [(5, 1, "Pickup done", day(3, 6)), (6, 2, "Pickup done", day(2)), (7, 2, "Delivered", day(5)), (8, 3, "RTO", day(6))],
    ]
    expected = [  # order 4 has no scan yet, order 5 none at all
        {(i, stage, None) for i in (1, 2, 3) for stage in ("pickup", "promise")} - {(3, "pickup", None)},
        {(1, "pickup", 6.0), (1, "promise", None), (3, "promise", 0.0)},
    ]
    feed, target = f"{scratch_dir}/feed", f"{scratch_dir}/milestones"
    for scans, alerts in zip(files, expected):
        rows = [(scan_id, order_id, status, ts, ts, None, None, None) for scan_id, order_id, status, ts in scans]
        spark.createDataFrame(rows + rows[:1], SCANS_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):  # a restart without new files changes nothing
            stream = read_stream(spark, feed, SCANS_SCHEMA)
            scan_stream.start_milestones(stream, target, f"{scratch_dir}/ckpt").awaitTermination()
            log = missed_deadlines(clean, current_state(spark, target, ["order_id"]), day(10)).collect()
            assert {(r.order_id, r.stage, r.hours_late if r.ended_ts else None) for r in log} == alerts and len(log) == len(alerts)
