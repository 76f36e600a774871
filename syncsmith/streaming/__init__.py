"""Structured Streaming jobs: continuous upserts, rollups, ingestion and feeds."""
