"""Structured Streaming jobs: continuous log ingest and late-day restatement."""
