"""Retail order analytics on Spark.

Reads the six shop tables (customers, products, orders, order lines,
payments, refunds) and the raw nightly CSV export, cleans and validates
them, and computes the shop's sales, customer and data-quality reports as
lazy Spark DataFrames.
"""

from basketry.schema import Tables

__all__ = ["Tables"]
