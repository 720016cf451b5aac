"""Structured Streaming jobs: statement ingestion and live daily totals."""
