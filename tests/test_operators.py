"""Custom operators against their plain definitions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.functions.money import round_ratio
from basketry.operators.topk import top_k_per_group


def _half_away(fr: Fraction, places: int) -> Decimal:
    scaled = abs(fr) * 10**places
    units = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    sign = -1 if fr < 0 else 1
    return Decimal(sign * units).scaleb(-places)


cents = st.integers(min_value=-10**12, max_value=10**12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=-10**6, max_value=10**6)), min_size=1, max_size=40),
       st.sampled_from([0, 1, 2]))
def test_round_ratio_equals_exact_fraction(spark, pairs, places):
    df = spark.createDataFrame([(Decimal(n).scaleb(-2), d) for n, d in pairs], "n decimal(20,2), d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), places)).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
        else:
            assert value == _half_away(Fraction(n, 100) / d, places), (n, d, places)


def test_round_ratio_never_rounds_twice(spark):
    # 1 / 20.000001 = 0.04999999750...: Spark's own quotient keeps 6 places
    # (0.050000), so rounding that to 1 place would give 0.1.
    df = spark.createDataFrame([(Decimal("1"), Decimal("20.000001"))], "n decimal(38,6), d decimal(38,6)")
    naive, exact = df.select(F.round(F.col("n") / F.col("d"), 1), round_ratio(F.col("n"), F.col("d"), 1)).collect()[0]
    assert naive == Decimal("0.1")
    assert exact == Decimal("0.0")


def test_salted_top_k_equals_plain_window(spark):
    rng = random.Random(3)
    data = [(rng.choice(["a", "b", "c"]), f"P{i:04d}", rng.randint(0, 30)) for i in range(700)]
    df = spark.createDataFrame(data, "g string, p string, v int")
    order = [F.col("v").desc(), F.col("p")]
    got = sorted(top_k_per_group(df, ["g"], order, 5, "p", salts=7).select("g", "rank", "p").collect())
    plain = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
             .where("rank <= 5").select("g", "rank", "p"))
    assert got == sorted(plain.collect())
