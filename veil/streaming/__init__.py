"""Structured Streaming jobs over the disclosure ledger and pending requests."""
