"""Null handling, rounding and number rendering for the reports.

Two rounding rules apply: poll means are printed half-even with
at most three decimals and digit grouping; engagement means are rounded half-up to two
decimals from the exact integer quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_or_zero(c: str | Column) -> Column:
    """Unweighted mean where a null value counts as 0 and stays in the count."""
    return F.avg(F.coalesce(_col(c).cast("double"), F.lit(0.0)))


def half_up_cents_units(total: str | Column, count: str | Column) -> Column:
    """``total / count`` rounded half-up (away from zero) to hundredths, as a BIGINT of cents.

    Works on the exact integer quotient with DECIMAL(38,0) arithmetic, so neither binary
    floating point nor BIGINT overflow can move a tie.
    """
    t = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    numerator = F.abs(t) * F.lit(200) + n
    denominator = n * F.lit(2)
    # Decimal division rounds its quotient at scale 6, so the floor can be one too high;
    # one exact multiplication corrects it.
    guess = F.floor(numerator / denominator)
    quotient = F.when(guess * denominator > numerator, guess - F.lit(1)).otherwise(guess)
    return (F.signum(t).cast("long") * quotient.cast("long")).cast("long")


def half_up_cents(total: str | Column, count: str | Column) -> Column:
    """``total / count`` rounded half-up to 2 decimals, as a DOUBLE; null when count is 0."""
    n = _col(count)
    # Exact decimal division, then one rounding to the nearest double.
    cents = half_up_cents_units(total, count).cast("decimal(38,0)")
    return F.when(n > 0, (cents / F.lit(100).cast("decimal(3,0)")).cast("double"))


def shortest_cents_text(cents: str | Column) -> Column:
    """Render a value given in hundredths as the shortest decimal with a fractional digit.

    ``500790`` gives ``5007.9``, ``251394`` gives ``2513.94`` and ``4700`` gives ``47.0``;
    there is never an exponent or a digit separator.
    """
    c = _col(cents).cast("long")
    mag = F.abs(c)
    text = F.concat(
        F.when(c < 0, F.lit("-")).otherwise(F.lit("")),
        (mag / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((mag % 100).cast("string"), 2, "0"),
    )
    return F.regexp_replace(text, r"(\.\d)0$", "$1")


def format_grouped_3(c: str | Column) -> Column:
    """At most 3 decimals, half-even on the double's exact value, trailing zeros dropped,
    with a comma between groups of three integer digits: 46.3125 -> ``46.312``, 47.0 -> ``47``,
    1234.5678 -> ``1,234.568``."""
    return F.call_function("format_number", _col(c), F.lit("#,##0.###"))
