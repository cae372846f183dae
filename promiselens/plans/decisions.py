"""Promise padding, carrier mix and carrier watchlist queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import carrier_mix, padding, scorecards
from promiselens.plans.book import ShipmentBook
from promiselens.plans.outputs import writes
from promiselens.session import run_dir
from promiselens.sources.sinks import write_table


PADDING = (
    "customer_city", "lane_class", "delivered", "p90_transit_days", "current_sla_days", "padding_days", "new_sla_days",
    "manual_review", "watchlist_candidate",
)
WATCHLIST = (
    "customer_city", "lane_class", "reasons", "dominant_carrier", "share_pct", "carrier_adherence_pct", "gap_pp", "improve_by",
)


def _padding(book: ShipmentBook) -> tuple[DataFrame, DataFrame]:
    scorecard = scorecards.lane_scorecard(book.narrow(scorecards.LANE_INPUTS), book.settings)
    histogram = padding.transit_histogram(book.narrow(scorecards.LANE_INPUTS))
    recs = padding.padding_recommendations(scorecard, histogram, book.tables.sla_policy, book.settings)
    return recs, histogram


@writes()
def padding_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    recs, _ = _padding(ShipmentBook(spark, data_dir))
    return recs.select(*PADDING)


def padding_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    recs, histogram = _padding(ShipmentBook(spark, data_dir))
    return padding.padding_backtest(recs, histogram)


def padding_rationale(spark: SparkSession, data_dir: str) -> DataFrame:
    recs, histogram = _padding(ShipmentBook(spark, data_dir))
    return padding.padding_rationale(recs, padding.padding_backtest(recs, histogram))


@writes()
def carrier_mix_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return carrier_mix.carrier_mix_ztest(scorecards.carrier_lane_scorecard(book.features), book.settings)


@writes()
def carrier_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    scorecard = write_table(scorecards.carrier_lane_scorecard(book.features), run_dir(spark, "carrier_lane_scorecard"))
    return carrier_mix.carrier_mix_plan(scorecard, carrier_mix.carrier_mix_ztest(scorecard, book.settings), book.settings)


def sustained_carrier_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    return carrier_mix.sustained_carrier_gaps(book.features, book.settings)


@writes(returns=WATCHLIST)
def carrier_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    book = ShipmentBook(spark, data_dir)
    # stored, as the watchlist reads it three times
    scorecard = scorecards.lane_scorecard(book.narrow(scorecards.LANE_INPUTS), book.settings)
    scorecard = write_table(scorecard, run_dir(spark, "lane_scorecard"))
    histogram = padding.transit_histogram(book.narrow(scorecards.LANE_INPUTS))
    recs = padding.padding_recommendations(scorecard, histogram, book.tables.sla_policy, book.settings)
    dominant = scorecards.dominant_carrier(book.narrow(scorecards.LANE_INPUTS))
    return carrier_mix.carrier_watchlist(scorecard, recs, dominant, book.settings)
