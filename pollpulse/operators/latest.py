"""Keep one row per key: the latest version, collection or publication.

Implemented as ``row_number() = 1`` over a window keyed by the dedup key. Spark plans this
with a partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key; the shuffle is on the (high-cardinality) dedup key, never on a skewed column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row when ordered by ``order`` (put the latest first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pp_rank", F.row_number().over(w))
              .where(F.col("_pp_rank") == 1)
              .drop("_pp_rank"))


def latest_post_snapshots(posts: DataFrame) -> DataFrame:
    """One row per post_id: the row with the greatest collected_at.

    Rows equal in (post_id, collected_at) are identical copies, so any of them may be kept.
    """
    return latest_by(posts, ["post_id"], [F.col("collected_at").desc()])


def dedup_polls(polls: DataFrame) -> DataFrame:
    """One row per (poll_id, survey_population as stored): the latest published version,
    ties going to the greatest poll_row_id."""
    return latest_by(polls, ["poll_id", "survey_population"],
                     [F.col("published_at").desc(), F.col("poll_row_id").desc()])


def latest_post_columns(posts: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Latest collection per post_id, keeping only ``columns``.

    Columns derived from the text (a sentiment class, a repost flag) should be computed in
    ``columns`` rather than after this call: the derivation then runs map-side and the
    de-duplicating shuffle carries only narrow columns, never the post text.
    """
    keep = [c for c in columns if not (isinstance(c, str) and c in ("post_id", "collected_at"))]
    narrow = posts.select("post_id", "collected_at", *keep)
    return latest_post_snapshots(narrow)
