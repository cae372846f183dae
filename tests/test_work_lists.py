"""Numbered team queues, the carrier mix plan, and scores from stored models."""

from __future__ import annotations
from promiselens.plans import daily, decisions


def test_team_queues_are_numbered_in_working_order(spark, data_root):
    rows = daily.team_work_queues(spark, str(data_root / "sf0.001")).toPandas()
    assert set(rows["queue"]) == {"alerts", "ndr", "cod"}
    for _, queue in rows.groupby("queue"):
        expected = queue.sort_values(["priority", "sort_value", "order_id"], na_position="last")
        assert list(expected["position"]) == list(range(1, len(queue) + 1))
        assert queue["order_id"].is_unique


def test_mix_plan_moves_volume_only_between_two_carriers(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    plan = decisions.carrier_mix_plan(spark, data_dir).toPandas()
    shifts = decisions.carrier_mix_ztest(spark, data_dir).toPandas().set_index("lane_class")
    assert (plan["planned_volume"] >= 0).all() and plan["reason"].notna().all()
    for lane_class, rows in plan.groupby("lane_class"):
        assert rows["planned_volume"].sum() == rows["current_volume"].sum()
        change = (rows["planned_volume"] - rows["current_volume"])[lambda c: c != 0]
        moved = shifts.loc[lane_class, "shift_volume"] if lane_class in shifts.index else 0
        assert sorted(change) == ([-moved, moved] if moved > 0 else [])
