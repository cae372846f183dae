"""Lane and carrier scorecard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import forecast, scorecards
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import writes


LANE_SCORECARD = (
    "customer_city", "lane_class", "volume", "delivered", "edd_adherence_pct", "avg_transit_days", "p90_transit_days",
    "ndr_rate_pct", "rto_rate_pct", "lost_rate_pct", "health_score", "lane_status",
)


@writes()
def lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scorecards.lane_scorecard(book.narrow(scorecards.LANE_INPUTS), book.settings).select(*LANE_SCORECARD)


def lane_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scorecards.lane_trend(book.narrow(scorecards.LANE_INPUTS), book.settings)


@writes()
def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.carrier_scorecard(ShipmentBook(spark, data_dir).features)


def carrier_lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.carrier_lane_scorecard(ShipmentBook(spark, data_dir).features)


def dominant_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.dominant_carrier(ShipmentBook(spark, data_dir).narrow(scorecards.LANE_INPUTS))


def lane_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.lane_root_cause(ShipmentBook(spark, data_dir).narrow(scorecards.LANE_INPUTS))


def approx_lane_p90_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.approx_lane_p90_transit(ShipmentBook(spark, data_dir).features)


def adherence_by_lane_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.adherence_by_lane_class(ShipmentBook(spark, data_dir).features)


def lane_promise_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scorecards.lane_promise_calibration(book.features)


@writes()
def hub_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many open shipments each destination hub will deliver on each of the next seven days."""
    book = ShipmentBook(spark, data_dir)
    return forecast.hub_load_forecast(book.features, book.settings)


@writes()
def pincode_area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return scorecards.pincode_area_scorecard(book.features, book.settings)
