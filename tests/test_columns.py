"""Shared column expressions: names in title case, strict dates, and one hash for an inferred carrier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promiselens.functions import clean_date, title_case
from promiselens.operators.features import overlay_carrier


def test_title_case_with_and_without_other_signs(spark):
    texts = {"navi MUMBAI": "Navi Mumbai", "k.v.rangareddy": "K.V.Rangareddy", " o'neil  é": " O'Neil  É", "": "", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", title_case("t")).collect()
    assert dict(map(tuple, rows)) == texts


def test_only_plain_calendar_dates_are_taken(spark):
    texts = {" 2026-02-28 ": dt.date(2026, 2, 28), "2026-02-28\n": None, "2026-02-31": None, "2026-2-8": None, "TBD": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_date("t")).collect()
    assert dict(map(tuple, rows)) == texts


def test_inferred_carrier_takes_one_hash(spark):
    df = spark.range(1).select(overlay_carrier(F.col("id"), F.concat(F.lit("Metro"), "id")).alias("carrier"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1
