"""Approximate quartiles and P90 stay within their rank-error bound of the exact values."""

from __future__ import annotations

import numpy as np

from promiselens.plans import lanes, quality
from promiselens.plans.book import ShipmentBook


def _rank_of(values: np.ndarray, x: float) -> tuple[float, float]:
    """Lowest and highest rank fraction of value ``x`` in sorted ``values``."""
    lo = np.searchsorted(values, x, side="left") / len(values)
    hi = np.searchsorted(values, x, side="right") / len(values)
    return lo, hi


def test_approx_amount_fences_rank_error(spark, data_root):
    folder = str(data_root / "sf0.01")
    book = ShipmentBook(spark, folder)
    amounts = np.sort(book.latest.select("package_amount").dropna().toPandas()["package_amount"].to_numpy())
    (r,) = quality.approx_amount_fences(spark, folder).collect()
    for q, value in ((0.25, r["q1"]), (0.75, r["q3"])):
        lo, hi = _rank_of(amounts, value)
        assert lo - 1e-3 <= q <= hi + 1e-3


def test_approx_lane_p90_within_lane_values(spark, data_root):
    folder = str(data_root / "sf0.01")
    book = ShipmentBook(spark, folder)
    approx = lanes.approx_lane_p90_transit(spark, folder).toPandas()
    rows = book.features.where("not is_open and is_delivered and transit_actual_days is not null and customer_city is not null")
    days = rows.select("customer_city", "lane_class", "transit_actual_days").toPandas()
    for _, r in approx.iterrows():
        in_lane = (days["customer_city"] == r["customer_city"]) & (days["lane_class"] == r["lane_class"])
        lane = np.sort(days[in_lane]["transit_actual_days"].to_numpy())
        assert len(lane) == r["n_delivered"]
        lo, hi = _rank_of(lane, r["p90_transit_days"])
        assert lo - 1.0 / len(lane) - 1e-3 <= 0.9 <= hi + 1.0 / len(lane) + 1e-3
