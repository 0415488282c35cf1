"""The eight core reports on a hand-worked set of rows with known answers.

All rows are made up for the test. Times are noon UTC unless noted; the
report date is 2024-07-01.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest

from basketry.plans import customers, sales, trends
from basketry.schema import SCHEMAS, Tables

AS_OF = dt.date(2024, 7, 1)


def noon(y, m, d):
    return dt.datetime(y, m, d, 12)


@pytest.fixture(scope="module")
def shop(spark) -> Tables:
    rows = {
        "customers": [
            ("C1", noon(2023, 1, 1), "Kazan", "organic"),
            ("C2", noon(2023, 1, 1), "Moscow", "organic"),
            ("C3", noon(2023, 1, 1), "Moscow", "email"),
            ("C4", noon(2023, 1, 1), "Kazan", "social"),
            ("C5", noon(2023, 1, 1), "Kazan", "referral"),
        ],
        "products": [
            ("P1", "Mug", "Kitchen", D("10.00"), D("4.00")),
            ("P2", "Mug", "Decor", D("20.00"), D("5.00")),
            ("P3", "Rug", "Textile", D("10.05"), D("6.00")),
        ],
        "orders": [
            ("O1", "C1", noon(2024, 1, 10), "completed", 3, None),
            ("O2", "C1", dt.datetime(2024, 1, 31, 23, 30), "completed", 3, None),  # 02:30 at +03:00
            ("O3", "C2", noon(2024, 1, 20), "completed", 3, None),
            ("O4", "C2", noon(2024, 4, 2), "completed", 3, None),
            ("O5", "C3", noon(2024, 4, 3), "completed", 3, None),
            ("O6", "C4", noon(2024, 2, 15), "cancelled", None, None),
            ("O7", "C1", noon(2024, 2, 5), "completed", 3, None),
        ],
        "order_items": [
            ("I1", "O1", "P1", 15, D("10.00"), D("0")),
            ("I2", "O2", "P2", 10, D("20.00"), D("0.10")),
            ("I3", "O3", "P3", 1, D("10.05"), D("0.10")),
            ("I4", "O4", "P1", 5, D("10.00"), D("0")),
            ("I5", "O5", "P3", 28, D("10.05"), D("0")),
        ],
        "payments": [
            ("PA", "O1", noon(2024, 1, 10), "card", D("100.00")),
            ("PB", "O1", noon(2024, 1, 11), "card", D("50.00")),
            ("PC", "O2", noon(2024, 2, 1), "card", D("180.00")),
            ("PD", "O3", noon(2024, 1, 20), "card", D("9.05")),
            ("PE", "O4", noon(2024, 4, 2), "card", D("50.00")),
            ("PF", "O5", noon(2024, 4, 3), "card", D("281.40")),
        ],
        "returns": [
            ("R1", "I1", noon(2024, 1, 20), "damaged", D("10.00")),
            ("R2", "I1", noon(2024, 1, 21), "damaged", D("20.00")),
            ("R3", "I2", noon(2024, 2, 10), "quality", D("180.00")),
        ],
    }
    return Tables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}).distinct_rows()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_kpis(shop):
    assert rows(sales.monthly_kpis(shop)) == [
        (dt.date(2024, 1, 1), 3, 2, D("339.05"), D("113.02"), None),
        (dt.date(2024, 4, 1), 2, 2, D("331.40"), D("165.70"), D("-2.3")),
    ]


def test_category_profitability(shop):
    assert rows(sales.category_profitability(shop)) == [
        ("Textile", D("290.45"), D("0.00"), D("290.45"), D("116.45"), D("40.1")),
        ("Kitchen", D("200.00"), D("30.00"), D("170.00"), D("90.00"), D("52.9")),
        ("Decor", D("180.00"), D("180.00"), D("0.00"), D("-50.00"), None),
    ]


def test_cohort_retention(shop):
    jan, apr = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    assert rows(customers.cohort_retention(shop)) == [
        (jan, 0, 2, 2, D("100.0")), (jan, 1, 1, 2, D("50.0")), (jan, 3, 1, 2, D("50.0")),
        (apr, 0, 1, 1, D("100.0")),
    ]


def test_rfm_segments(shop):
    assert rows(customers.rfm_segments(shop, AS_OF)) == [
        ("Loyal customers", 1, D("59.05"), D("90")),
        ("Needs attention", 1, D("330.00"), D("152")),
        ("New customers", 1, D("281.40"), D("89")),
    ]


def test_top_returned_products(shop):
    assert rows(sales.top_returned_products(shop)) == [("Mug", 30, 3, D("10.00"), D("210.00"))]


def test_channel_conversion(shop):
    assert rows(sales.channel_conversion(shop)) == [
        ("email", 1, 1, D("100.0"), D("281.40")),
        ("organic", 6, 6, D("100.0"), D("77.81")),
        ("social", 1, 0, D("0.0"), None),
    ]


def test_lapsed_customers(shop):
    assert rows(customers.lapsed_customers(shop, AS_OF)) == [
        ("C1", "Kazan", "organic", dt.date(2024, 2, 5), 147, 3),
        ("C2", "Moscow", "organic", dt.date(2024, 4, 2), 90, 2),
    ]


def test_new_vs_returning_revenue(shop):
    assert rows(customers.new_vs_returning_revenue(shop)) == [
        (dt.date(2024, 1, 1), "new", 2, D("339.05")),
        (dt.date(2024, 4, 1), "new", 1, D("281.40")),
        (dt.date(2024, 4, 1), "returning", 1, D("50.00")),
    ]


JAN, FEB, APR = (dt.date(2024, month, 1) for month in (1, 2, 4))


def test_category_return_rate_by_month(shop):
    assert rows(trends.category_return_rate_by_month(shop)) == [
        (JAN, "Decor", 10, 0, D("0.00")), (JAN, "Kitchen", 15, 2, D("13.33")), (JAN, "Textile", 1, 0, D("0.00")),
        (FEB, "Decor", 0, 1, None), (APR, "Kitchen", 5, 0, D("0.00")), (APR, "Textile", 28, 0, D("0.00")),
    ]


def test_cohort_lifetime_value(shop):
    assert rows(trends.cohort_lifetime_value(shop)) == [
        (JAN, 0, 2, D("129.05"), D("129.05"), D("64.52")),
        (JAN, 1, 2, D("0.00"), D("129.05"), D("64.52")),
        (JAN, 3, 2, D("50.00"), D("179.05"), D("89.52")),
        (APR, 0, 1, D("281.40"), D("281.40"), D("281.40")),
    ]


def test_payment_settlement_lag(shop):
    without_one = replace(shop, payments=shop.payments.where("payment_id != 'PF'"))
    assert rows(trends.payment_settlement_lag(without_one)) == [
        (JAN, "card", 4, 547.5, 0.0, 1440.0, 1440.0, 0),
        (APR, None, 0, None, None, None, None, 1),
        (APR, "card", 1, 0.0, 0.0, 0.0, 0.0, 0),
    ]


def test_customer_segment_migration(shop):
    spring, summer = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    assert rows(trends.customer_segment_migration(shop)) == [
        (spring, summer, None, "New customers", 1),
        (spring, summer, "New customers", "Loyal customers", 1),
        (spring, summer, "New customers", "Needs attention", 1),
    ]


def test_monthly_revenue_restatement(spark, shop):
    # made-up export records for the test
    records = [("orders.csv", "O4,C2,2024-04-02T12:00:00Z,cancelled,3,"), ("order_items.csv", "I3,O3,P3,2,10.05,0.10"),
               ("order_items.csv", "I9,O7,P1,1,10.00,0"), ("order_items.csv", "I8,O7,P1,,10.00,0")]
    export = spark.createDataFrame(
        [(i, 1, noon(2024, 5, 1), *record) for i, record in enumerate(records)],
        "record_id long, export_day int, exported_at timestamp, file_name string, record string")
    assert rows(trends.monthly_revenue_restatement(shop, export)) == [
        (JAN, 3, 3, D("339.05"), D("348.09"), D("9.05")),
        (FEB, 0, 1, D("0.00"), D("10.00"), D("10.00")),
        (APR, 2, 1, D("331.40"), D("281.40"), D("-50.00")),
    ]


def test_segment_labels_cover_all_score_pairs(spark):
    from pyspark.sql import functions as F

    pairs = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    got = {(r, f): s for r, f, s in rows(pairs.select("r", "f", customers.rfm_label(F.col("r"), F.col("f"))))}
    for (r, f), s in got.items():
        want = ("Champions" if r >= 4 and f >= 4 else "Loyal customers" if r >= 3 and f >= 3
                else "New customers" if r >= 4 and f <= 2 else "At risk" if r <= 2 and f >= 3
                else "Needs attention")
        assert s == want, (r, f)


def test_zero_revenue_month_gives_null_growth(spark):
    t = Tables(
        customers=spark.createDataFrame([], SCHEMAS["customers"]),
        products=spark.createDataFrame([], SCHEMAS["products"]),
        orders=spark.createDataFrame([("O1", "C1", noon(2024, 1, 5), "completed", 1, None),
                                      ("O2", "C1", noon(2024, 2, 5), "completed", 1, None),
                                      ("O3", "C1", noon(2024, 3, 5), "completed", 1, None)], SCHEMAS["orders"]),
        order_items=spark.createDataFrame([("I1", "O1", "P1", 1, D("5.00"), D("0")),
                                           ("I2", "O2", "P1", 1, D("5.00"), D("1")),
                                           ("I3", "O3", "P1", 1, D("5.00"), D("0"))], SCHEMAS["order_items"]),
        payments=spark.createDataFrame([], SCHEMAS["payments"]),
        returns=spark.createDataFrame([], SCHEMAS["returns"]),
    )
    growth = [r[-1] for r in rows(sales.monthly_kpis(t))]
    assert growth == [None, D("-100.0"), None]


def test_cohort_offsets_across_a_year_end(spark):
    t = Tables(
        customers=spark.createDataFrame([], SCHEMAS["customers"]),
        products=spark.createDataFrame([], SCHEMAS["products"]),
        orders=spark.createDataFrame([("O1", "C1", dt.datetime(2023, 7, 31, 23), "completed", 1, None),
                                      ("O2", "C1", dt.datetime(2024, 1, 1, 0), "completed", 1, None),
                                      ("O3", "C1", dt.datetime(2024, 2, 1, 0), "completed", 1, None)], SCHEMAS["orders"]),
        order_items=spark.createDataFrame([], SCHEMAS["order_items"]),
        payments=spark.createDataFrame([], SCHEMAS["payments"]),
        returns=spark.createDataFrame([], SCHEMAS["returns"]),
    )
    assert [(r[1], r[2]) for r in rows(customers.cohort_retention(t))] == [(0, 1), (6, 1)]


def test_reports_on_empty_tables(spark):
    t = Tables(**{n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()})
    for report in (sales.monthly_kpis, sales.category_profitability, customers.cohort_retention,
                   sales.top_returned_products, sales.channel_conversion, customers.new_vs_returning_revenue,
                   trends.category_return_rate_by_month, trends.cohort_lifetime_value, trends.payment_settlement_lag,
                   trends.customer_segment_migration):
        assert report(t).collect() == []
    assert customers.rfm_segments(t, AS_OF).collect() == []
    assert customers.lapsed_customers(t, AS_OF).collect() == []
