"""The shipment book: input tables plus the de-duplicated, cleaned and featured stages."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from promiselens.operators import cleaning, features
from promiselens.settings import DEFAULT, Settings
from promiselens.sources import Tables


class ShipmentBook:
    """Lazily built stages of one data folder.

    Every stage is a lazy DataFrame; nothing is computed until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.settings = settings
        self.tables = Tables(spark, data_dir)
        self._narrow: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def latest(self) -> DataFrame:
        """Last version of every order (highest ingest_seq) with its version count."""
        return cleaning.latest_versions(self.tables.ledger)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_latest(self.latest, self.settings)

    @cached_property
    def features(self) -> DataFrame:
        """The per-shipment feature table as a lazy plan (pruned to what each query reads)."""
        t = self.tables
        return features.build_features(self.clean, t.sla_policy, t.zone_distance, t.ndr_codes, self.settings)

    def narrow(self, columns: tuple[str, ...]) -> DataFrame:
        """Only ``columns`` of the feature table, persisted (memory, spilling to disk).

        For queries that read the features from several branches (scorecard, trend,
        transit histogram, dominant carrier): the ledger is scanned for just the
        columns these need and de-duplicated once, and the cache stays narrow. A lost
        block is rebuilt from its lineage.
        """
        key = tuple(columns)
        if key not in self._narrow:
            self._narrow[key] = self.features.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
        return self._narrow[key]
