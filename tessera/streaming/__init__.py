"""Structured Streaming jobs: scoring, metrics per micro-batch, archiving."""
