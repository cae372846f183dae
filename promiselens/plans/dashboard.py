"""Dashboard, remittance and headline queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import dashboard, headline, remittance
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import writes


def weekly_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekly_adherence(ShipmentBook(spark, data_dir).features)


def weekly_rto(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekly_rto(ShipmentBook(spark, data_dir).features)


def ndr_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.ndr_pareto(ShipmentBook(spark, data_dir).features)


def rto_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.rto_by_payment(ShipmentBook(spark, data_dir).features)


def facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.facets(ShipmentBook(spark, data_dir).features)


def lane_class_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return dashboard.lane_class_open_backlog(book.features, book.settings)


@writes(
    returns=(
        "order_id", "awb", "carrier", "delivery_date", "cod_amount", "due_date", "status", "priority", "days_overdue",
    )
)
def cod_remittance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return remittance.cod_remittance_queue(book.features, book.settings)


def cod_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return remittance.cod_totals(remittance.cod_remittance_queue(book.features, book.settings))


@writes(record=True)
def kpi_core(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return headline.kpi_core(book.features, book.settings)


@writes()
def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return headline.reconcile_control_totals(book.features, book.tables.control_totals)


def open_ageing_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return dashboard.open_ageing_buckets(book.features, book.settings)
