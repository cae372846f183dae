"""The dashboard's data set and the texts of the NDR and padding queries."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from promiselens.operators import ndr
from promiselens.operators.payload import assemble, count_by, json_records
from promiselens.plans.daily import DailyRun
from promiselens.settings import DEFAULT


@pytest.fixture(scope="module")
def run(spark, data_root):
    return DailyRun(spark, str(data_root / "sf0.001"), settings=replace(DEFAULT, forest_trees=5))


def test_records_keep_nulls_and_are_numbered_by_place(spark):
    rows = spark.createDataFrame([(3, None), (1, "a"), (2, "b")], "n int, text string")
    table = assemble([json_records("one", rows, F.col("n")), json_records("two", rows.limit(0)), json_records("three", rows.select("text"))])
    found = {(r.section, r.position): json.loads(r.record) for r in table.collect()}
    assert len(found) == 6 and {k[1] for k in found if k[0] == "three"} == {1, 2, 3}
    assert [found["one", i] for i in (1, 2, 3)] == [{"n": 1, "text": "a"}, {"n": 2, "text": "b"}, {"n": 3, "text": None}]


def test_care_digest_counts_the_queue(run):
    queue = run.ndr_queue.toPandas()
    [digest] = ndr.ndr_care_digest(run.ndr_queue, run.settings).collect()
    text = " ".join(str(x) for x in digest)
    assert f"Open NDR cases: {len(queue)}" in text
    for i, priority in enumerate(ndr.PRIORITIES, 1):
        assert f"P{i} {(queue['priority'] == priority).sum()}" in text
    counts = queue["ndr_reason"].value_counts()
    reasons = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3]
    assert ", ".join(f"{reason} ({n})" for reason, n in reasons) in text


def test_messages_state_the_order_and_what_is_needed(run):
    queue = run.ndr_queue.toPandas().set_index("order_id")
    messages = ndr.customer_outreach(run.ndr_queue).toPandas()
    assert len(messages) == len(queue)
    for m in messages.itertuples():
        row = queue.loc[m.order_id]
        needed = ndr.FIELDS_NEEDED.get(row["ndr_category"], "delivery slot")
        assert str(m.order_id) in m.push_title and row["ndr_reason"] in m.push_title and needed in m.push_body
        assert f"Attempts: {row['attempt_number']}" in m.email_body and m.awb in m.email_body
        assert (m.whatsapp_text != "") == row["also_whatsapp"]


def test_values_are_counted_for_each_dimension(spark):
    rows = spark.createDataFrame([("x", "p"), ("x", None), ("y", "p")], "a string, b string")
    assert {tuple(r) for r in count_by(rows, "a", "b").collect()} == {("a", "x", 2), ("a", "y", 1), ("b", "p", 2), ("b", None, 1)}
