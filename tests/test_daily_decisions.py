"""Alert queue, lane open risk, action list, funnel, KPI record, waterfall and narratives.

Each result is checked against a brute-force recomputation in pandas from the
same scored and featured rows, or against the invariants the outputs promise.
"""

from __future__ import annotations

import re

import pytest
from promiselens.plans.daily import DailyRun


@pytest.fixture(scope="module")
def run(spark, data_root):
    return DailyRun(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def scored_pd(run):
    return run.scored.toPandas()


def test_alerts_are_open_medium_or_high(run, scored_pd):
    alerts = run.alerts.toPandas()
    want = scored_pd[scored_pd["is_open"] & scored_pd["risk_tier"].isin(["High", "Medium"])]
    assert sorted(alerts["order_id"]) == sorted(want["order_id"])
    assert alerts["care_team_update"].notna().all() and alerts["push_body"].notna().all()
    breached = alerts["days_to_edd"].notna() & (alerts["days_to_edd"] < 0)
    assert (alerts.loc[breached, "alert_priority"] == "P1 - Urgent").all()


def test_lane_open_risk_counts(run):
    features = run.features.toPandas()
    alerts = run.alerts.toPandas()
    lanes = run.lane_risk.toPandas().set_index(["customer_city", "lane_class"])
    open_rows = features[features["is_open"] & features["customer_city"].notna() & features["lane_class"].notna()]
    want_open = open_rows.groupby(["customer_city", "lane_class"]).size()
    assert lanes["open_shipments"].sort_index().to_dict() == want_open.sort_index().to_dict()
    want_risk = alerts.groupby(["customer_city", "lane_class"]).size()
    for key, n in want_risk.items():
        if key in lanes.index:
            assert lanes.loc[key, "at_risk_shipments"] == n
    small = lanes["open_shipments"] < 5
    assert (lanes.loc[small, "lane_status"] == "Insufficient Sample").all()


def test_action_queue_is_dense_and_sorted(run, scored_pd):
    actions = run.actions.toPandas().sort_values("action_no")
    n = len(actions)
    assert list(actions["action_no"]) == list(range(1, n + 1))
    assert list(actions["action_id"]) == [f"ACT-{i:05d}" for i in range(1, n + 1)]
    rank = actions["priority"].map({"P1 - Urgent": 0, "P2 - High": 1, "P3 - Standard": 2})
    assert rank.notna().all() and rank.is_monotonic_increasing
    assert not actions.duplicated(["subject_type", "subject"]).any()
    shipments = set(actions.loc[actions["subject_type"] == "shipment", "subject"].astype(int))
    assert shipments >= set(scored_pd.loc[scored_pd["is_open"] & (scored_pd["risk_tier"] == "High"), "order_id"])
    urgent = run.ndr_queue.where("priority LIKE 'P1%' OR priority LIKE 'P2%'").toPandas()
    assert shipments >= set(urgent["order_id"])
    lanes = set(actions.loc[actions["subject_type"] == "lane", "subject"])
    watched = run.watchlist.toPandas()
    assert lanes >= set(watched["customer_city"] + " / " + watched["lane_class"])


def test_funnel_matches_sources(run, scored_pd):
    funnel = {r["stage_no"]: r["shipments"] for r in run.funnel.collect()}
    open_rows = scored_pd[scored_pd["is_open"]]
    assert funnel[1] == len(open_rows)
    assert funnel[3] == (open_rows["risk_tier"] == "High").sum()
    assert funnel[1] >= funnel[2] >= funnel[3]
    listed = set(run.actions.where("subject_type = 'shipment'").toPandas()["subject"].astype(int))
    assert funnel[5] == open_rows["order_id"].isin(listed).sum() <= funnel[1]


def test_waterfall_is_monotone_and_states_true_sums(run):
    rows = sorted(run.waterfall.collect(), key=lambda r: r["stage_no"])
    assert [r["stage_no"] for r in rows] == list(range(1, 9))
    cumulative = [r["cumulative_adherence"] for r in rows]
    assert cumulative == sorted(cumulative)
    for row in rows[1:7]:
        base, percent, product = map(float, re.fullmatch(r"([\d.]+) .* x (\d+)% = ([\d.]+)", row["formula"]).groups())
        assert product == pytest.approx(base * percent / 100, abs=0.0501)
        assert row["shipments_recovered"] == pytest.approx(product, abs=0.551)
    assert all(r["shipments_recovered"] >= 0 for r in rows)
    features = run.features.toPandas()
    delivered = features["is_delivered"].sum()
    assert cumulative[0] == pytest.approx(round(features["edd_met"].sum() / delivered, 4))
    assert cumulative[-1] >= 0.95 - 1.0 / delivered


def test_kpi_summary_agrees_with_features(run):
    (k,) = run.kpis.collect()
    features = run.features.toPandas()
    assert k["total_shipments"] == len(features)
    assert k["actual"]["delivered"] == features["is_delivered"].sum()
    assert k["lanes"]["lanes_analysed"] == run.lanes.count()
    assert k["breach_alerts"]["in_transit_at_risk"] == run.alerts.count()


def test_five_why_chains(run):
    why = run.five_why.toPandas()
    lanes = run.lanes.toPandas()
    candidates = lanes[lanes["lane_status"].isin(["Intervention Required", "Deteriorating"])]
    worst = candidates.sort_values(["health_score", "customer_city", "lane_class"]).head(5)
    got = why.groupby(["customer_city", "lane_class"])["why_no"].apply(sorted)
    assert set(got.index) == set(zip(worst["customer_city"], worst["lane_class"]))
    assert all(v == [1, 2, 3, 4, 5] for v in got)


def test_lane_explanations_cover_every_lane(run):
    ex = run.explanations.toPandas()
    assert len(ex) == run.lanes.count()
    assert ex[["what", "why", "evidence", "action", "expected_impact"]].notna().all().all()
