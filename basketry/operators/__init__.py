"""Operators Spark has no single call for: distributed ranks and tiles, top-k per group, latest row per key."""
