"""Column expressions shared by the analyses; all are built-in Spark expressions."""

from pollpulse.functions.dates import hour_of, month_of, weekday_of, year_of
from pollpulse.functions.numbers import (
    format_grouped_3, half_up_cents, mean_or_zero, shortest_cents_text,
)
from pollpulse.functions.text import tokens_of

__all__ = [
    "hour_of", "month_of", "weekday_of", "year_of",
    "format_grouped_3", "half_up_cents", "mean_or_zero", "shortest_cents_text",
    "tokens_of",
]
