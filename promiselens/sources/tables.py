"""Typed readers with a column contract.

Every input is read with a declared schema: a missing column fails the job at
analysis time with its name, and every column is cast to its declared type so
downstream stages never depend on inference.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.sources.text_files import read_text_files, require_columns

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, ..."`` (types of ``_TYPES`` only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw shipment ledger as exported by the order system: dates stay text until cleaning.
LEDGER_SCHEMA = _schema(
    "order_id bigint, ingest_seq bigint, customer_name string, customer_phone string, "
    "customer_address string, customer_city string, customer_pincode string, package_amount bigint, "
    "product_sku string, warehouse_address string, warehouse_pincode string, warehouse_city string, "
    "order_date string, pickup_date string, first_attempt_date string, delivery_date string, edd string, "
    "ndr_reason string, payment_mode string, current_status string, carrier string, updated_at timestamp"
)

SCANS_SCHEMA = _schema(
    "scan_id bigint, order_id bigint, status string, scan_ts timestamp, received_ts timestamp, "
    "carrier string, hub string, ndr_reason string"
)

SLA_POLICY_SCHEMA = _schema(
    "lane_class string, pickup_sla_days int, transit_sla_days int, max_edd_days int"
)

ZONE_DISTANCE_SCHEMA = _schema("zone string, base_km int, region_note string")

NDR_CODES_SCHEMA = _schema(
    "ndr_reason string, ndr_category string, low_recovery boolean, high_risk boolean, "
    "whatsapp_action boolean, email_backup boolean"
)

CONTROL_TOTALS_SCHEMA = _schema(
    "metric string, reported_value double, tolerance double, source string"
)


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``: same column order, declared types.

    Fails with the names of all missing columns. Extra columns are dropped.
    """
    require_columns(set(df.columns), schema, table)
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, table: str = "input", fmt: str = "parquet"
) -> DataFrame:
    """Read one table and conform it to ``schema``.

    Parquet and ORC carry their own types and are conformed by name. Of CSV and JSON files, the well-formed records
    are read with the declared types.
    """
    if fmt in ("csv", "json"):
        return read_text_files(spark, path, schema, fmt)[0]
    return conform(spark.read.format(fmt).load(path), schema, table)


@dataclass
class Tables:
    """The input tables of one data folder, read lazily as typed DataFrames.

    ``base`` is a folder holding ``<table>.parquet`` entries (files or folders).
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    paths: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.base.rstrip('/')}/{name}.{self.fmt}")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema, name, self.fmt)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("shipment_ledger", LEDGER_SCHEMA)

    @cached_property
    def scans(self) -> DataFrame:
        return self._read("status_scans", SCANS_SCHEMA)

    @cached_property
    def sla_policy(self) -> DataFrame:
        return self._read("sla_policy", SLA_POLICY_SCHEMA)

    @cached_property
    def zone_distance(self) -> DataFrame:
        return self._read("zone_distance", ZONE_DISTANCE_SCHEMA)

    @cached_property
    def ndr_codes(self) -> DataFrame:
        return self._read("ndr_reason_codes", NDR_CODES_SCHEMA)

    @cached_property
    def control_totals(self) -> DataFrame:
        return self._read("control_totals", CONTROL_TOTALS_SCHEMA)
