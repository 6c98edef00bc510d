"""Structured Streaming jobs: ingest, scoring, windowed monitoring, request scoring."""
