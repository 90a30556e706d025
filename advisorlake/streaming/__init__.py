"""Structured Streaming jobs: report ingestion and live monthly figures."""
