"""Structured Streaming jobs: exactly-once bronze appends and stateful
latest-row-per-key aggregates over landed extracts."""
