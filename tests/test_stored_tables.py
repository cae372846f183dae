"""Stored tables hold every column and text their readers need; stored models score as before."""

import pytest
from pyspark.sql import functions as F

from promiselens.operators import risk
from promiselens.plans import dashboard, decisions, ndr, quality, shipments
from promiselens.plans.book import ShipmentBook


@pytest.mark.parametrize(
    "query, more",
    [
        (quality.clean_shipments, ["shipment_uid", "customer_name_masked"]),
        (shipments.build_shipment_features, ["awb", "shipment_uid", "carrier"]),
        (dashboard.cod_remittance_queue, ["email_subject", "email_body"]),
        (decisions.carrier_watchlist, ["notice"]),
        (ndr.ndr_channel_routing, ["channel_rationale"]),
        (ndr.ivr_call_sheet, ["info_needed", "call_script"]),
    ],
)
def test_stored_table_has_more_than_the_result(spark, data_root, scratch_dir, query, more):
    spark.conf.set("promiselens.output.dir", scratch_dir)
    try:
        result = query(spark, str(data_root / "sf0.001"))
    finally:
        spark.conf.unset("promiselens.output.dir")
    stored = spark.read.parquet(f"{scratch_dir}/{query.__name__}/table")
    assert set(result.columns) < set(stored.columns) and set(more) <= set(stored.columns)
    assert stored.count() == stored.dropna(subset=more).count() == result.count()


def test_models_of_many_carriers_can_be_stored_and_loaded(spark, data_root, scratch_dir):
    features = ShipmentBook(spark, str(data_root / "sf0.001")).features
    features = features.withColumn("carrier", F.concat(F.lit("Carrier "), F.pmod("order_id", F.lit(200)).cast("string")))
    models, _ = risk.train_models(features)
    models.save(scratch_dir)
    loaded = risk.RiskModels.load(spark, scratch_dir)
    before, after = (risk.score_shipments(features, m).select("order_id", "edd_risk_score", "ndr_risk_score") for m in (models, loaded))
    assert before.exceptAll(after).count() == 0 and after.count() == features.count()


def test_cleaning_counts_are_stored_with_the_table(spark, data_root, scratch_dir):
    spark.conf.set("promiselens.output.dir", scratch_dir)
    try:
        quality.clean_shipments(spark, str(data_root / "odd"))
    finally:
        spark.conf.unset("promiselens.output.dir")
    stored = spark.read.json(f"{scratch_dir}/clean_shipments/counts").first().asDict()
    assert stored == {r.measure: r.value for r in quality.dq_flag_counts(spark, str(data_root / "odd")).collect()}
