"""Structured Streaming jobs that keep buckets, the ledger and dated lines current."""
