"""Grouped approval means, the aggregate behind every poll analysis.

Every row counts, including repeated rows and revisions; a null percentage counts as 0 and
stays in the row count; means are unweighted. Spark aggregates partially on the map side,
so a subject with a quarter of all polls costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.functions.numbers import mean_or_zero

#: The three pollster affiliations reported on, compared exactly ('None' is a category).
AFFILIATIONS = ("Democrat", "Republican", "None")


def approval_means(polls: DataFrame, keys: Sequence[Column | str], *,
                   disapprove: bool = True) -> DataFrame:
    """Row count and mean approve (and disapprove) per ``keys``."""
    aggs = [F.count(F.lit(1)).alias("n_polls"), mean_or_zero("approve_percent").alias("avg_approve")]
    if disapprove:
        aggs.append(mean_or_zero("disapprove_percent").alias("avg_disapprove"))
    return polls.groupBy(*keys).agg(*aggs)


def exact_affiliations(polls: DataFrame) -> DataFrame:
    """Rows whose party_affiliation is exactly one of :data:`AFFILIATIONS`."""
    return polls.where(F.col("party_affiliation").isin(*AFFILIATIONS))
