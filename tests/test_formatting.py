"""Rounding and number rendering used by the reports."""

import pytest
from pyspark.sql import functions as F

from pollpulse.functions.numbers import format_grouped_3, half_up_cents, half_up_cents_units, shortest_cents_text


def test_grouped_three_decimals_half_even(spark):
    df = spark.createDataFrame([(46.3125,), (47.0,), (1234.5678,), (0.0125,), (45.9615,)], "x double")
    got = [r[0] for r in df.select(format_grouped_3("x")).collect()]
    assert got == ["46.312", "47", "1,234.568", "0.013", "45.962"]


@pytest.mark.parametrize("total,n,expected", [
    (43159204, 14001, 3082.58), (24939321, 4980, 5007.9), (30655019, 12194, 2513.94),
    (1, 8, 0.13), (5, 1000, 0.01), (-5, 1000, -0.01), (0, 3, 0.0),
    (10**17 + 5, 10**15 * 2, 50.0),
    (-778187043723338, 1, -778187043723338.0),  # beyond 2**53 cents: exact decimal division needed
])
def test_half_up_from_the_exact_quotient(spark, total, n, expected):
    df = spark.createDataFrame([(total, n)], "t long, n long")
    assert df.select(half_up_cents("t", "n")).collect()[0][0] == expected


def test_exact_ties_round_up_where_doubles_would_not(spark):
    # 1.005 is below its decimal value as a double; the exact quotient 201/200 is a tie.
    df = spark.createDataFrame([(201, 200)], "t long, n long")
    assert df.select(half_up_cents("t", "n")).collect()[0][0] == 1.01


def test_shortest_text_keeps_one_fraction_digit(spark):
    df = spark.createDataFrame([(500790,), (251394,), (4700,), (5,), (-1230,), (4315920400,)], "c long")
    got = [r[0] for r in df.select(shortest_cents_text("c")).collect()]
    assert got == ["5007.9", "2513.94", "47.0", "0.05", "-12.3", "43159204.0"]


def test_cent_units_are_integers(spark):
    df = spark.createDataFrame([(7, 3)], "t long, n long")
    assert df.select(half_up_cents_units("t", "n")).collect()[0][0] == 233
    assert df.select(F.lit(1)).count() == 1


def test_rounding_rules_match_exact_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    rows = []

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.integers(min_value=-10**15, max_value=10**15), st.integers(min_value=1, max_value=10**6),
           st.floats(min_value=0, max_value=1e9, allow_nan=False, allow_infinity=False))
    def collect(total, count, value):
        rows.append((total, count, value))

    collect()
    df = spark.createDataFrame(rows, "t long, n long, x double")
    got = df.select("t", "n", "x", half_up_cents("t", "n").alias("c"), format_grouped_3("x").alias("f")).collect()
    for r in got:
        expected = float((Decimal(r.t) / Decimal(r.n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) \
            if abs(r.t) < 10**12 else None
        exact = (Decimal(r.t) * 100 / Decimal(r.n))
        cents = int(exact.to_integral_value(rounding=ROUND_HALF_UP))
        assert r.c == cents / 100, (r.t, r.n)
        if expected is not None:
            assert r.c == expected
        text = f"{Decimal(r.x).quantize(Decimal('0.001'), rounding=ROUND_HALF_EVEN):,}"
        text = text.rstrip("0").rstrip(".") if "." in text else text
        assert r.f == text, (r.x, r.f, text)
