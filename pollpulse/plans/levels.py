"""Monthly approval series, cleaned of who polled and cut into phases.

Both jobs reduce the readings to one small row per subject, month and pollster before anything is fitted,
so that a subject's fit sees as many rows as there were months and pollsters, however many polls there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.dates import month_of
from pollpulse.operators.latest import dedup_polls
from pollpulse.sources.tables import read_table

#: Populations that stand for the whole electorate.
OVERALL_POPULATIONS = ("Adults", "Registered Voters", "Likely Voters")

#: A fit of the pollsters' effects ends when its error is this small against the readings' deviations.
TOLERANCE = 1e-13

#: Cost of a phase, in units of noise times the logarithm of the series' length.
PHASE_COST = 3.0


def overall_readings(polls: DataFrame) -> DataFrame:
    """The latest version of every overall approval reading."""
    return dedup_polls(polls).where(F.col("approve_percent").isNotNull() & F.col("survey_population").isin(*OVERALL_POPULATIONS))


# --- approval without the pollsters' leanings --------------------------------------------

def solve_levels(month: np.ndarray, pollster: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The level of each month, from the number and sum of readings per month and pollster.

    Levels and pollsters' effects minimise the squared errors of all readings plus the squared effects.
    Given the effects, a level is the mean of its adjusted readings. What remains is one positive definite
    system in the effects, solved by conjugate gradients: its matrix is only ever applied, through sums over
    the given rows, so memory grows with these rows alone.
    """
    n_month, n_pollster = np.bincount(month, n), np.bincount(pollster, n)
    mean = np.bincount(month, total) / n_month

    def apply(effect: np.ndarray) -> np.ndarray:
        drawn = np.bincount(month, n * effect[pollster]) / n_month  # what the effects do to each month's mean
        return (1 + n_pollster) * effect - np.bincount(pollster, n * drawn[month])

    effect = np.zeros(len(n_pollster))
    residual = np.bincount(pollster, total - n * mean[month])
    scale = 1 / (1 + n_pollster)
    goal, direction = TOLERANCE * math.sqrt(residual @ residual), scale * residual
    strength = residual @ direction
    for _ in range(20 * len(effect)):
        if math.sqrt(residual @ residual) <= goal or not strength:
            break
        image = apply(direction)
        step = strength / (direction @ image)
        effect += step * direction
        residual -= step * image
        turned = scale * residual
        strength, before = residual @ turned, strength
        direction = turned + strength / before * direction
    return mean - np.bincount(month, n * effect[pollster]) / n_month


def house_adjusted_approval_of(polls: DataFrame) -> DataFrame:
    """Per subject and month of end date: ``n_polls``, their mean ``avg_approve``, and ``adjusted_approve``, the
    month's level once every pollster's usual distance from the others is taken out."""
    cells = (overall_readings(polls).groupBy("subject_id", month_of("end_date").alias("month"), "survey_organization")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("approve_percent").alias("total")))

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        month, months = pd.factorize(cells["month"], sort=True)
        pollster, _ = pd.factorize(cells["survey_organization"])
        n, total = cells["n"].to_numpy(), cells["total"].to_numpy()
        polls_in = np.bincount(month, n)
        return pd.DataFrame({"subject_id": cells["subject_id"].iloc[0], "month": months, "n_polls": polls_in.astype("int64"),
                             "avg_approve": np.bincount(month, total) / polls_in, "adjusted_approve": solve_levels(month, pollster, n, total)})

    return cells.groupBy("subject_id").applyInPandas(fit, "subject_id long, month string, n_polls long, avg_approve double, adjusted_approve double")


def house_adjusted_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly approval per subject that does not move when other pollsters report."""
    return house_adjusted_approval_of(read_table(spark, tables_dir, "polls"))


# --- turning points ----------------------------------------------------------------------

def phases(values: np.ndarray, cost: float) -> list[int]:
    """First positions of the consecutive phases that minimise the squared deviations from their means
    plus ``cost`` for each; of equal totals the one with fewest phases, then the earliest cuts."""
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred * centred))
    tolerance = 1e-10 * (squares[-1] + cost)  # totals this close are equal but for rounding
    # From each position on: the least total, its number of phases, and where its first phase ends.
    totals, counts, ends = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for start in range(n - 1, -1, -1):
        end = np.arange(start + 1, n + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = np.maximum(spread, 0) + cost + totals[end]
        near = np.flatnonzero(total <= total.min() + tolerance)
        first = near[np.argmin(counts[end[near]])]  # argmin takes the earliest of equals
        totals[start], counts[start], ends[start] = total[first], counts[end[first]] + 1, end[first]
    cuts, at = [], 0
    while at < n:
        cuts.append(at)
        at = int(ends[at])
    return cuts


def approval_turning_points_of(polls: DataFrame, phase_cost: float = PHASE_COST) -> DataFrame:
    """Per subject and phase of steady approval: its months, their number and mean, and the ``change`` from the phase before.

    Half the mean squared step between neighbouring months serves as noise; a new phase must explain more than
    ``phase_cost`` times the noise times the logarithm of the number of months.
    """
    monthly = overall_readings(polls).groupBy("subject_id", month_of("end_date").alias("month")).agg(F.avg("approve_percent").alias("approve"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        values, months = series["approve"].to_numpy(), series["month"].to_numpy()
        noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
        first = np.array(phases(values, phase_cost * noise * math.log(len(values))) if noise else [0])
        last = np.append(first[1:], len(values)) - 1
        means = np.add.reduceat(values, first) / (last - first + 1)
        return pd.DataFrame({"subject_id": series["subject_id"].iloc[0], "first_month": months[first], "last_month": months[last],
                             "n_months": last - first + 1, "avg_approve": means, "change": [None, *np.diff(means)]})

    return monthly.groupBy("subject_id").applyInPandas(
        cut, "subject_id long, first_month string, last_month string, n_months long, avg_approve double, change double")


def approval_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which each subject's approval moved to a lasting new level."""
    return approval_turning_points_of(read_table(spark, tables_dir, "polls"))
