"""Tokenisation of post text.

A post's tokens are its text lower-cased (locale-independent Unicode rules) and split at
every single space. Nothing else splits, so punctuation and line breaks stay inside tokens
and repeated, leading or trailing spaces give empty tokens. Null text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens_of(text: str | Column = "text") -> Column:
    """Array of tokens; an empty array for null text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.split(F.lower(c), " ", -1), F.array().cast("array<string>"))


def non_empty_tokens_of(text: str | Column = "text") -> Column:
    """Tokens without the empty ones."""
    return F.filter(tokens_of(text), lambda t: t != F.lit(""))
