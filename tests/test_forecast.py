"""The hub forecast against a plain count."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from promiselens.plans.book import ShipmentBook
from promiselens.plans.lanes import hub_load_forecast


def test_forecast_equals_a_plain_count(spark, data_root):
    data_dir = str(data_root / "odd")
    book = ShipmentBook(spark, data_dir)
    columns = ["customer_city", "lane_class", "order_date", "delivery_date", "is_open", "is_delivered"]
    rows, taken = book.features.select(*columns).collect(), defaultdict(Counter)
    for r in rows:
        if r.is_delivered and r.order_date and r.delivery_date and r.delivery_date >= r.order_date:
            taken[r.lane_class][(r.delivery_date - r.order_date).days] += 1
    expected, waiting, beyond = Counter(), Counter(), Counter()
    for r in rows:
        if r.is_open and r.order_date and r.order_date <= book.settings.snapshot:
            hub, age = r.customer_city and r.customer_city.strip(" ").lower(), (book.settings.snapshot - r.order_date).days
            later = sum(n for days, n in taken[r.lane_class].items() if days > age)
            waiting[hub] += 1
            beyond[hub] += not later
            for k in range(1, 8):
                expected[hub, k] += taken[r.lane_class][age + k] / later if later else 0
    found = hub_load_forecast(spark, data_dir).collect()
    assert len(found) == 7 * len(waiting)
    for r in found:
        k = (pd.Timestamp(r.day) - pd.Timestamp(book.settings.snapshot)).days
        assert r.expected_deliveries == pytest.approx(expected[r.hub, k])
        assert (r.open_shipments, r.beyond_history) == (waiting[r.hub], beyond[r.hub])
