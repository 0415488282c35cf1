"""Structured Streaming jobs over the shop's payments, orders and export records."""
