"""Where query results are written, and the decorator that writes them.

Results go to ``<promiselens.output.dir>/<query>`` when that session setting
names a folder (a rerun overwrites the same table), otherwise to a new run
folder inside the shared folder (``spark.checkpoint.dir``). A query wrapped
with ``writes`` returns the table it wrote, read back from storage.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from promiselens.session import run_dir
from promiselens.sources.sinks import write_record, write_table

OUTPUT_DIR_SETTING = "promiselens.output.dir"

Query = Callable[[SparkSession, str], DataFrame]


def output_dir(spark: SparkSession, name: str) -> str:
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    return f"{base.rstrip('/')}/{name}" if base else run_dir(spark, name)


def writes(record: bool = False, partition_by: Sequence[str] = (), returns: Sequence[str] = ()) -> Callable[[Query], Query]:
    """Write the query's result as a table (and, with ``record``, as JSON lines too).

    ``returns`` names the columns to return, if the stored table has more for its readers.
    """

    def wrap(fn: Query) -> Query:
        @functools.wraps(fn)
        def run(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
            path = output_dir(spark, fn.__name__)
            table = write_table(fn(spark, data_dir, **parameters), f"{path}/table", partition_by)
            if record:  # the record is written from the stored table: the query runs once
                write_record(table, f"{path}/record")
            return table.select(*returns) if returns else table

        return run

    return wrap
