"""Expected deliveries of open shipments, from how long past ones took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiselens.settings import DEFAULT, Settings

DAYS_AHEAD = 7


def delivery_chances(features: DataFrame, ages: DataFrame) -> DataFrame:
    """For each lane_class and age of ``ages``, the chances of a delivery 1 to 7 days later; null if none took longer."""
    days = F.datediff("delivery_date", "order_date").alias("days")
    history = features.where("is_delivered").select("lane_class", days).where("days >= 0").groupBy("lane_class", "days").agg(F.count("*").alias("n"))
    longer = ages.join(history, "lane_class").where("days > age")  # both sides have a row for each day at most
    on_day = [F.coalesce(F.sum(F.when(F.col("days") == F.col("age") + k, F.col("n"))), F.lit(0)) for k in range(1, DAYS_AHEAD + 1)]
    return longer.groupBy("lane_class", "age").agg(F.array(*(n / F.sum("n") for n in on_day)).alias("chances"))


def hub_load_forecast(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """hub, day, expected_deliveries, open_shipments and beyond_history for each of the next seven days.

    A hub is a city, whatever its spelling in capitals and spaces. Shipments that have been open for longer than any
    delivery of their lane class took count as ``beyond_history`` and aren't expected on any day.
    """
    age = F.datediff(F.lit(settings.snapshot), "order_date").alias("age")
    waiting = features.where("is_open").select(F.lower(F.trim("customer_city")).alias("hub"), "lane_class", age).where("age >= 0")
    waiting = waiting.groupBy("hub", "lane_class", "age").agg(F.count("*").alias("shipments"))
    chances = delivery_chances(features, waiting.select("lane_class", "age").distinct())
    loads = waiting.join(chances, ["lane_class", "age"], "left")
    expected = [F.coalesce(F.sum(F.col("shipments") * F.col("chances")[k]), F.lit(0.0)) for k in range(DAYS_AHEAD)]
    hubs = loads.groupBy("hub").agg(
        F.array(*expected).alias("expected"),
        F.sum("shipments").alias("open_shipments"),
        F.coalesce(F.sum(F.when(F.col("chances").isNull(), F.col("shipments"))), F.lit(0)).alias("beyond_history"),
    )
    return hubs.select("*", F.posexplode("expected").alias("at", "expected_deliveries")).select(
        "hub", F.date_add(F.lit(settings.snapshot), F.col("at") + 1).alias("day"), "expected_deliveries", "open_shipments", "beyond_history"
    )
