"""Weekly figures restated by record versions that arrived late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import restatement
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import output_dir, writes
from promiselens.session import run_dir
from promiselens.sources.sinks import path_exists, write_table

LAST_RUN = dt.datetime(2026, 2, 26, tzinfo=dt.timezone.utc)
THIS_RUN = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


@writes()
def restated_weeks(
    spark: SparkSession, data_dir: str, since: dt.datetime = LAST_RUN, until: dt.datetime = THIS_RUN
) -> DataFrame:
    """Load the versions that arrived between two runs, and compare each week's adherence before and after them.

    The first run loads everything known at ``since``; later runs continue with the table stored by order month.
    """
    ledger = ShipmentBook(spark, data_dir).tables.ledger
    months = output_dir(spark, "order_months")
    if not path_exists(spark, f"{months}/_SUCCESS"):
        restatement.load_months(ledger, since, months)
    changes = write_table(restatement.changed_orders(ledger, since, until), run_dir(spark, "changed_orders"))
    restatement.merge_months(changes, months)
    return restatement.restated_weeks(restatement.stored_months(spark, months), changes)
