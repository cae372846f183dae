"""Readers for the shipment ledger, the carrier scan feed and reference tables."""

from promiselens.sources.tables import (
    CONTROL_TOTALS_SCHEMA,
    LEDGER_SCHEMA,
    NDR_CODES_SCHEMA,
    SCANS_SCHEMA,
    SLA_POLICY_SCHEMA,
    ZONE_DISTANCE_SCHEMA,
    Tables,
    read_table,
)
from promiselens.sources.text_files import MissingColumnsError, read_text_files

__all__ = [
    "CONTROL_TOTALS_SCHEMA",
    "LEDGER_SCHEMA",
    "NDR_CODES_SCHEMA",
    "SCANS_SCHEMA",
    "SLA_POLICY_SCHEMA",
    "ZONE_DISTANCE_SCHEMA",
    "MissingColumnsError",
    "Tables",
    "read_table",
    "read_text_files",
]
