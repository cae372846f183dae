"""Risk models: reproducible stratified split, leak-free rates, held-out quality, scores and tiers."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from promiselens.operators import risk
from promiselens.plans.book import ShipmentBook
from promiselens.settings import DEFAULT


@pytest.fixture(scope="module")
def book(spark, data_root):
    return ShipmentBook(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def trained(book):
    return risk.train_models(book.features, book.settings)


def test_split_is_stratified_and_reproducible(book):
    rows = risk.training_rows(book.features)
    a = risk.stratified_split(rows, book.settings).toPandas()
    b = risk.stratified_split(rows.repartition(5), book.settings).toPandas()
    merged = a.merge(b, on="order_id", suffixes=("_a", "_b"))
    assert len(merged) == len(a) and (merged["split_a"] == merged["split_b"]).all()
    for label, group in a.groupby("outcome_label"):
        assert (group["split"] == "test").sum() == int(len(group) * 0.2 + 0.5), label


def test_rates_come_from_training_rows_only(book):
    split = risk.stratified_split(risk.training_rows(book.features), book.settings)
    rates = risk.target_encoding(split.where(F.col("split") == "train")).toPandas()
    train = split.where(F.col("split") == "train").toPandas()
    overall = rates[rates["key_type"] == "global"].iloc[0]
    assert overall["n"] == len(train)
    assert overall["edd_rate"] == pytest.approx(train["edd_met"].mean())
    for _, r in rates[rates["key_type"] == "carrier"].iterrows():
        rows = train[train["carrier"] == r["key_value"]]
        assert r["n"] == len(rows) and r["ndr_rate"] == pytest.approx(rows["has_ndr"].mean())


def test_held_out_quality(trained):
    models, rows = trained
    outcome = {r["metric"]: r["value"] for r in risk.evaluate_outcome(models, rows).collect()}
    ndr = {r["metric"]: r["value"] for r in risk.evaluate_ndr(models, rows).collect()}
    assert outcome["accuracy"] > 0.5
    assert outcome["auc_not_on_time"] > 0.6
    assert ndr["auc_ndr"] > 0.5


def test_feature_importance_sums_to_one(trained, spark):
    models, _ = trained
    imp = risk.feature_importance(models, spark).toPandas()
    assert imp["importance"].sum() == pytest.approx(1.0)
    assert set(imp["feature"]) == set(risk.CATEGORICAL) | set(risk.OUTCOME_NUMERIC)


def test_trees_compare_categories_as_numbers(trained):
    models, _ = trained
    nodes = models.outcome.stages[-1].toDebugString
    assert "(feature 0 <= " in nodes and " in {" not in nodes


def test_scores_tiers_and_actions(trained, book):
    models, _ = trained
    scored = risk.score_shipments(book.features, models, book.settings).toPandas()
    assert len(scored) == book.features.count()
    assert scored["edd_risk_score"].between(0, 100).all()
    tier = scored["edd_risk_score"].map(lambda s: "High" if s >= 60 else ("Medium" if s >= 30 else "Low"))
    assert (tier == scored["risk_tier"]).all()
    closed = ~scored["is_open"]
    assert (scored.loc[closed, "recommended_action"] == "No action - shipment closed").all()
    assert scored["risk_reason"].notna().all()


def test_confusion_counts_match_the_predictions(trained):
    models, rows = trained
    test = risk._apply(models, rows.where("split = 'test'")).select("outcome_index", "outcome_prediction").toPandas().astype(int)
    found = risk.outcome_confusion(models, rows).toPandas()
    assert found["count"].sum() == len(test)
    for _, cell in found.iterrows():
        actual, predicted = (risk.OUTCOME_CLASSES.index(cell[c]) for c in ("actual", "predicted"))
        is_actual, as_actual = test["outcome_index"] == actual, test["outcome_prediction"] == actual
        assert cell["count"] == (is_actual & (test["outcome_prediction"] == predicted)).sum()
        right = (is_actual & as_actual).sum()
        precision, recall = right / max(as_actual.sum(), 1), right / is_actual.sum()
        assert cell["precision"] == pytest.approx(precision) and cell["recall"] == pytest.approx(recall)
        assert cell["f1"] == pytest.approx(2 * precision * recall / (precision + recall) if right else 0)


def test_training_rows_lie_on_all_cores(spark, book):
    spread = risk.spread(risk.training_rows(book.features).coalesce(1))
    sizes = spread.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    spread.unpersist()
    assert len(sizes) == spark.sparkContext.defaultParallelism and sizes.max() < 2 * sizes.mean()


def test_backtest_ignores_later_weeks(spark, data_root):
    book = ShipmentBook(spark, str(data_root / "sf0.001"))
    settings, (first, last) = replace(book.settings, forest_trees=3), (dt.date(2026, 2, 2), dt.date(2026, 2, 9))
    later = F.col("order_date") >= F.lit(last)
    changed = book.features.withColumn("outcome_label", F.when(later, F.lit("RTO")).otherwise(F.col("outcome_label")))
    changed = changed.withColumn("carrier", F.when(later, F.lit("New")).otherwise(F.col("carrier")))
    before, after = (
        {r.week_start: r for r in risk.backtest_outcome_model(x, first, last, settings).collect()} for x in (book.features, changed)
    )
    assert set(before) == {first, last} and before[first] == after[first]
    assert 0 <= before[first].auc_not_on_time <= 1 and 0 <= before[first].mean_risk_pct <= 100
    assert after[last].missed == after[last].test_rows and after[last].auc_not_on_time is None
    assert before[last].train_rows == before[first].train_rows + before[first].test_rows


def test_backtest_without_outcomes_to_learn_from(spark, data_root):
    book = ShipmentBook(spark, str(data_root / "sf0.001"))
    first = book.features.agg(F.min(F.date_trunc("week", "order_date").cast("date"))).first()[0]
    [row] = risk.backtest_outcome_model(book.features, first, first, book.settings).collect()
    assert row.train_rows == 0 and row.test_rows > 0 and row.mean_risk_pct is None and row.auc_not_on_time is None


def test_models_score_after_the_session_observed_a_metric(spark):
    n = F.col("id")
    numeric = {f"{c}_num": (n % (i + 3)).cast("double") for i, c in enumerate({*risk.OUTCOME_NUMERIC, *risk.NDR_NUMERIC})}
    labels = {name: (n % 2).cast("double") for name in ("outcome_index", "ndr_label")}
    rows = spark.range(60).withColumns({f"{c}_cat": F.concat(F.lit("x"), n % 3) for c in risk.CATEGORICAL} | numeric | labels)
    observed = Observation()
    rows.observe(observed, F.count("*").alias("rows")).collect()
    assert observed.get == {"rows": 60}
    for model in (risk.fit_outcome_model(rows, replace(DEFAULT, forest_trees=3)), risk.fit_ndr_model(rows)):
        assert len(model.transform(rows).collect()) == 60


def test_alike_rows_count_in_full(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("a"), F.lit(1.0).alias("b"))
    found = risk.alike_rows(rows, ["a", "b"], 10).toPandas()
    assert found.groupby("a")["rows"].sum().to_dict() == {0: 34, 1: 33, 2: 33}
    assert len(found) == 12 and found["rows"].between(8, 10).all()


def test_large_books_learn_from_alike_rows_together(trained, monkeypatch):
    _, rows = trained
    monkeypatch.setattr(risk, "LEAST_DRAWS", 1000)
    model = risk.fit_outcome_model(rows.where("split = 'train'"), replace(DEFAULT, forest_trees=20))
    assert "package_amount_bin" in model.stages[-2].getInputCols()
    found = {r.metric: r.value for r in risk.evaluate_outcome(risk.RiskModels(model, None, None, None), rows).collect()}
    assert found["accuracy"] > 0.5 and found["auc_not_on_time"] > 0.6


def test_scores_are_those_of_the_forest(trained):
    models, rows = trained
    test = rows.where("split = 'test'")
    found = {r.order_id: (r.outcome_prediction, list(r._p)) for r in risk._predict_outcome(models.outcome, test).collect()}
    direct = models.outcome.transform(test).select("order_id", "outcome_prediction", "outcome_probability").collect()
    assert found == {r.order_id: (r.outcome_prediction, r.outcome_probability.toArray().tolist()) for r in direct}
