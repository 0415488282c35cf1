"""Laws that tie the reports to each other, checked on the mid-sized tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketry import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def location():
    return str(data_root() / "sf0.01")


def test_new_plus_returning_equals_monthly(spark, location):
    kpis = {r["month"]: r for r in jobs.monthly_kpis(spark, location).collect()}
    split: dict = {}
    for r in jobs.new_vs_returning_revenue(spark, location).collect():
        buyers, revenue = split.get(r["month"], (0, Decimal(0)))
        split[r["month"]] = (buyers + r["buyers"], revenue + r["revenue"])
    assert set(split) == set(kpis)
    for month, (buyers, revenue) in split.items():
        assert buyers == kpis[month]["buyers"]
        assert abs(revenue - kpis[month]["gross_revenue"]) <= Decimal("0.01")


def test_retention_starts_at_one_hundred(spark, location):
    rows = jobs.cohort_retention(spark, location).collect()
    assert rows and all(r["retention_pct"] == Decimal("100.0") for r in rows if r["month_number"] == 0)


def test_segments_cover_every_scored_buyer(spark, location):
    sizes = sum(r["customers"] for r in jobs.rfm_segments(spark, location).collect())
    assert sizes == jobs.customer_rfm_scores(spark, location).count()


def test_channel_revenues_add_up_to_the_month(spark, location):
    kpis = {r["month"]: r["gross_revenue"] for r in jobs.monthly_kpis(spark, location).collect()}
    per_month: dict = {}
    for r in jobs.monthly_revenue_by_channel(spark, location).collect():
        total, groups = per_month.get(r["month"], (Decimal(0), 0))
        per_month[r["month"]] = (total + r["revenue"], groups + 1)
    assert set(per_month) == set(kpis)
    for month, (total, groups) in per_month.items():
        # each channel's revenue is rounded on its own: at most half a cent each
        assert abs(total - kpis[month]) <= Decimal("0.005") * (groups + 1), month
