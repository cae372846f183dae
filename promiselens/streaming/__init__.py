"""Structured Streaming jobs over the carrier scan feed and the ledger feed."""
