"""What goes together with a change in approval.

Posts and polls are reduced to one row per subject and month, these to one row of sums of products, and only
that row is solved, so the work beyond the two aggregations does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions.dates import month_of
from pollpulse.plans.compare import scored_subject_snapshots
from pollpulse.plans.levels import overall_readings
from pollpulse.sources.tables import read_table

#: Log number of posts, shares of positive and negative ones, and mean log of their likes.
TERMS = ("volume", "positive", "negative", "likes")

#: A term that varies less than this share of its own size, or of what the others leave open, has no effect of its own.
NO_VARIATION, NOT_UNIQUE = 1e-20, 1e-10


def solve_terms(products: np.ndarray, sizes: np.ndarray, freedom: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Least squares coefficients and their standard errors, or None if the fit is not unique.

    ``products`` holds the sums of products of all terms and, last, the outcome, each less its subject's mean;
    ``sizes`` the terms' sums of squares before that; ``freedom`` the observations less the fitted numbers.
    """
    spread = np.diag(products)[:-1]
    if freedom <= 0 or (spread <= NO_VARIATION * sizes).any():
        return None
    scale = np.sqrt(spread)
    related = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] <= NOT_UNIQUE:
        return None
    inverse = np.linalg.inv(related) / np.outer(scale, scale)
    coefficients = inverse @ products[:-1, -1]
    outcome = np.append(-coefficients, 1.0)
    error = max(outcome @ products @ outcome, 0.0) / freedom
    return coefficients, np.sqrt(error * np.diag(inverse))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for sums in batches:
        for row in sums.itertuples():
            size, found = len(TERMS) + 1, None
            if row.n_months:
                found = solve_terms(np.array(row.products).reshape(size, size), np.array(row.sizes), row.n_months - row.n_subjects - len(TERMS))
            coefficients, errors = found or ([None] * len(TERMS), [None] * len(TERMS))
            yield pd.DataFrame({"term": TERMS, "n_months": row.n_months, "coefficient": coefficients, "std_error": errors})


def approval_drivers_of(posts: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per term: how approval changes by the next month with it, the other terms and the subject held fixed.

    ``posts`` has one row per post with ``subject_id``, ``posted_at``, ``favorites`` and ``sentiment``. An observation
    is a subject and month with posts and with approval in that month and the next. ``coefficient`` and ``std_error`` are null
    where the observations cannot tell the terms apart.
    """
    approval = overall_readings(polls).groupBy("subject_id", month_of("end_date").alias("month")).agg(F.avg("approve_percent").alias("approve"))
    before = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    change = approval.join(approval.select("subject_id", before.alias("month"), F.col("approve").alias("later")), ["subject_id", "month"]) \
        .select("subject_id", "month", (F.col("later") - F.col("approve")).alias("change"))
    monthly = (posts.where(F.col("posted_at").isNotNull() & (F.col("favorites") >= 0))
               .groupBy("subject_id", month_of("posted_at").alias("month"))
               .agg(F.log(F.count(F.lit(1)).cast("double")).alias("volume"), F.avg((F.col("sentiment") == 1).cast("double")).alias("positive"),
                    F.avg((F.col("sentiment") == -1).cast("double")).alias("negative"), F.avg(F.log1p(F.col("favorites").cast("double"))).alias("likes")))

    values, own = [*TERMS, "change"], Window.partitionBy("subject_id")
    # Taking each subject's means away is the same as fitting an intercept for each.
    centred = monthly.join(change, ["subject_id", "month"]).select(
        "subject_id", *TERMS, *[(F.col(v) - F.avg(v).over(own)).alias(f"_{v}") for v in values])
    sums = centred.agg(
        F.count(F.lit(1)).alias("n_months"), F.count_distinct("subject_id").alias("n_subjects"),
        F.array(*[F.sum(F.col(f"_{a}") * F.col(f"_{b}")) for a in values for b in values]).alias("products"),
        F.array(*[F.sum(F.col(t) * F.col(t)) for t in TERMS]).alias("sizes"))
    return sums.mapInPandas(_solve, "term string, n_months long, coefficient double, std_error double")


def approval_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the volume, tone and likes of subjects' posts go together with the change in their approval by the next month."""
    return approval_drivers_of(scored_subject_snapshots(spark, tables_dir), read_table(spark, tables_dir, "polls"))
