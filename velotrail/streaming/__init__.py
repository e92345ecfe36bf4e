"""Structured Streaming jobs: the daily table from arriving raw rows, and landing from a delivery listing."""
