"""Structured Streaming jobs: the anomaly feed and the per-region channel feed."""
