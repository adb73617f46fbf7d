"""Readers and sinks: parquet tables, CSV exports, word-list files and text reports."""

from pollpulse.sources.tables import (
    ACCOUNTS_SCHEMA, OPINION_WORDS_SCHEMA, POLLS_SCHEMA, POSTS_SCHEMA, SUBJECTS_SCHEMA,
    read_table, register_views,
)

__all__ = [
    "ACCOUNTS_SCHEMA", "OPINION_WORDS_SCHEMA", "POLLS_SCHEMA", "POSTS_SCHEMA",
    "SUBJECTS_SCHEMA", "read_table", "register_views",
]
