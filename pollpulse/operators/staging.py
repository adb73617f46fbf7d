"""One pass over the posts for a result and its quarantine.

Jobs that both aggregate accepted posts and quarantine rejected ones would otherwise scan the
posts table twice, and the quarantine scan reads the full text of every row. Instead, each
row is scored once and written to a staged table partitioned by ``status``: accepted rows
keep only the narrow columns the aggregate needs (plus the hit counts), rejected rows keep
every column and the reason. Results read the ``accepted`` partition, quarantines the
``rejected`` one, and the staged files also cut the lineage back to the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.sentiment import WordSets, score_posts

ACCEPTED, REJECTED = "accepted", "rejected"


def missing_counts() -> Column:
    return F.col("favorites").isNull() | F.col("retweets").isNull()


def missing_reason() -> Column:
    """'missing_favorites' or 'missing_retweets' for a rejected row, else null."""
    return (F.when(F.col("favorites").isNull(), F.lit("missing_favorites"))
             .when(F.col("retweets").isNull(), F.lit("missing_retweets")))


def stage_scored_posts(posts: DataFrame, scorer: WordSets | DataFrame, path: str, *,
                       narrow: Sequence[str | Column], score: bool = True) -> DataFrame:
    """Write every row of ``posts`` once to ``path``, partitioned by status, and read it back.

    Accepted rows (both counts present) carry ``narrow`` plus ``positive_hits``,
    ``negative_hits`` and ``sentiment``; rejected rows carry, in addition, every other column of
    ``posts`` and ``reason``. With ``score=False`` the rows are taken as already scored.
    """
    scored = score_posts(posts, scorer) if score else posts
    narrow_cols = [F.col(c) if isinstance(c, str) else c for c in narrow]
    narrow_names = set(scored.select(*narrow_cols).columns)
    scores = [c for c in ("positive_hits", "negative_hits", "sentiment") if c not in narrow_names]
    missing = missing_counts()
    rest = [F.when(missing, F.col(c)).alias(c) for c in posts.columns
            if c not in narrow_names and c not in scores]
    staged = scored.select(*narrow_cols, *scores, missing_reason().alias("reason"), *rest,
                           F.when(missing, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("status"))
    staged.write.mode("errorifexists").partitionBy("status").parquet(path)
    return posts.sparkSession.read.schema(staged.schema).parquet(path)


def accepted(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == ACCEPTED).drop("status", "reason")


def rejected(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rejected rows with ``columns`` and their reason."""
    return staged.where(F.col("status") == REJECTED).select(*columns, "reason")
