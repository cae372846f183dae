"""Late record versions rewrite only the months they touch. The ledger rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from promiselens.operators import restatement
from promiselens.sources import LEDGER_SCHEMA

DAY = lambda n: dt.datetime(2026, 4, n, tzinfo=dt.timezone.utc)


def _ledger(spark, rows):
    names = ("order_id", "ingest_seq", "order_date", "updated_at")
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(c) for c in LEDGER_SCHEMA.names) for row in rows], LEDGER_SCHEMA)


@pytest.fixture()
def ledger(spark):
    return _ledger(spark, [
        (1, 1, "2026-01-05", DAY(1)),
        (2, 2, "2026-02-05", DAY(1)),
        (2, 5, "2026-03-05", DAY(11)),  # leaves February empty
        (3, 3, "2026-03-06", DAY(1)),
        (3, 2, "2026-01-06", DAY(12)),  # older than the stored version
        (4, 6, "soon", DAY(12)),
        (1, 9, "2026-04-01", DAY(20)),  # after the run
    ])


def _files(target):
    return {os.path.join(folder, name) for folder, _, names in os.walk(target) for name in names if name.endswith(".parquet")}


def _rows(spark, target):
    return {(r.order_id, r.ingest_seq, r.order_month) for r in restatement.stored_months(spark, target).collect()}


def test_months_without_changes_keep_their_files(spark, ledger, scratch_dir):
    target, fresh = f"{scratch_dir}/months", f"{scratch_dir}/fresh"
    restatement.load_months(ledger, DAY(10), target)
    assert _rows(spark, target) == {(1, 1, "2026-01"), (2, 2, "2026-02"), (3, 3, "2026-03")}
    before = _files(target)
    changes = restatement.changed_orders(ledger, DAY(10), DAY(15))
    for _ in range(2):  # the second time changes nothing
        restatement.merge_months(changes, target)
        assert _rows(spark, target) == {(1, 1, "2026-01"), (2, 5, "2026-03"), (3, 3, "2026-03"), (4, 6, "none")}
    kept = {path for path in before if path in _files(target)}
    assert kept == {path for path in before if "order_month=2026-01" in path}
    restatement.load_months(ledger, DAY(15), fresh)
    assert _rows(spark, fresh) == _rows(spark, target)


def test_no_changes(spark, ledger, scratch_dir):
    restatement.load_months(ledger, DAY(15), scratch_dir)
    before = _files(scratch_dir)
    restatement.merge_months(restatement.changed_orders(ledger, DAY(15), DAY(16)), scratch_dir)
    assert _files(scratch_dir) == before
