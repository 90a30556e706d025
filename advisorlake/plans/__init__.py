"""End-to-end jobs: warehouse loads, ingestion, backups and the registered queries."""
