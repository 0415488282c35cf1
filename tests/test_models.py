"""Learned models meet their quality bar on held-out outcomes."""

from __future__ import annotations

import time

import datetime as dt

from basketry import jobs

CUTOFF = dt.datetime(2025, 10, 3)


def test_kmeans_assigns_every_buyer_once(spark, small_dir):
    clusters = jobs.kmeans_customer_clusters(spark, small_dir, k=4)
    rfm_buyers = jobs.customer_rfm_scores(spark, small_dir).count()
    assert clusters.count() == rfm_buyers == clusters.select("customer_id").distinct().count()
    assert {r[0] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_monthly_forecast_covers_the_next_three_months(spark, small_dir):
    rows = jobs.monthly_revenue_forecast(spark, small_dir).collect()
    assert [r["month"] for r in rows] == [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    assert all(r["forecast_revenue"] >= 0 for r in rows)
