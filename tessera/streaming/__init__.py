"""Structured Streaming jobs over the ledger feed."""
