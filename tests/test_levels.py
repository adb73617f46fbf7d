"""Pollsters' leanings, phases and forecasts against direct computations, on readings made up for the tests."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from pollpulse.plans.levels import approval_turning_points_of, house_adjusted_approval_of, phases
from pollpulse.plans.polls import approval_forecast, approval_forecast_backtest
from pollpulse.sources.tables import POLLS_SCHEMA


def polls_table(spark, readings):
    """Polls from (subject, pollster, end date, approval, population)."""
    published = dt.datetime(2024, 1, 1)
    rows = [(i, i, subject, pollster, "None", day, day, None, None, population, 100, approve, None, None, None, published)
            for i, (subject, pollster, day, approve, population) in enumerate(readings)]
    return spark.createDataFrame(rows, POLLS_SCHEMA)


def day(month, n=3):
    return dt.date(2020 + month // 12, month % 12 + 1, n)


@pytest.fixture(scope="module")
def readings():
    rng = np.random.default_rng(1)
    lean = {"A": 6.0, "B": -3.0, "C": 0.0, "D": 11.0}
    rows = [(1, p, day(int(m)), float(40 + 5 * math.sin(m) + lean[p] + rng.normal()), "Adults")
            for m, p in zip(rng.integers(0, 30, 160), rng.choice(list(lean), 160), strict=True)]
    rows += [(2, "A", day(m), 50.0 + m, "Likely Voters") for m in (1, 1, 2, 9)]  # a single pollster
    rows += [(3, "A", day(1), 20.0, "Adults"), (3, "B", day(2), 60.0, "Adults")]  # months without a common pollster
    return rows + [(1, "A", day(4), None, "Adults"), (1, "A", day(4), 99.0, "adults"), (1, "A", day(4), 99.0, "Adults (Democrats)"), (4, "A", day(4), None, "Adults")]


def test_levels_equal_a_direct_solution(spark, readings):
    got = {(r.subject_id, r.month): r for r in house_adjusted_approval_of(polls_table(spark, readings)).collect()}
    used = [r for r in readings if r[3] is not None and r[4] in ("Adults", "Likely Voters")]
    assert set(got) == {(s, f"{d:%Y-%m}") for s, _, d, _, _ in used}
    for subject in (1, 2, 3):
        own = [r for r in used if r[0] == subject]
        months, pollsters = sorted({f"{r[2]:%Y-%m}" for r in own}), sorted({r[1] for r in own})
        design = np.zeros((len(own) + len(pollsters), len(months) + len(pollsters)))
        for i, (_, pollster, end, _, _) in enumerate(own):
            design[i, months.index(f"{end:%Y-%m}")] = design[i, len(months) + pollsters.index(pollster)] = 1
        design[len(own):, len(months):] = np.eye(len(pollsters))  # the squares of the effects
        solution = np.linalg.lstsq(design, np.array([r[3] for r in own] + [0.0] * len(pollsters)), rcond=None)[0]
        for month, level in zip(months, solution, strict=False):
            row, approvals = got[subject, month], [r[3] for r in own if f"{r[2]:%Y-%m}" == month]
            assert row.n_polls == len(approvals) and row.avg_approve == pytest.approx(np.mean(approvals)) and row.adjusted_approve == pytest.approx(level, abs=1e-8)
            assert subject != 2 or row.adjusted_approve == pytest.approx(row.avg_approve)


def test_a_constant_moves_every_level(spark, readings):
    moved = [(s, p, d, None if y is None else y + 7, q) for s, p, d, y, q in readings]
    first, second = ({(r.subject_id, r.month): r.adjusted_approve for r in house_adjusted_approval_of(polls_table(spark, x)).collect()} for x in (readings, moved))
    assert first.keys() == second.keys() and all(second[k] == pytest.approx(first[k] + 7, abs=1e-8) for k in first)


def test_phases_equal_trying_every_cut():
    rng = np.random.default_rng(2)
    for n in range(1, 10):
        for _ in range(20):
            values, cost = rng.integers(0, 4, n).astype(float), float(rng.choice([0.5, 1, 2]))

            def total(cuts):
                return sum(((p - p.mean()) ** 2).sum() + cost for p in np.split(values, cuts[1:]))

            options = [(0, *rest) for k in range(n) for rest in itertools.combinations(range(1, n), k)]
            best = min(options, key=lambda cuts: (round(total(cuts), 7), len(cuts), cuts))
            assert phases(values, cost) == list(best)


def test_planted_turns_are_found_and_flat_series_have_none(spark):
    noise = [0.5, -0.5, 0.2, -0.2]
    rows = [(1, "A", day(m), (60 if m < 10 else 45 if m < 25 else 52) + noise[m % 4], "Adults") for m in range(36)]
    rows += [(2, "A", day(m), 50.0, "Adults") for m in range(12)] + [(3, "A", day(5), 50.0, "Adults")] + [(4, "A", day(m), 50 + noise[m % 4], "Adults") for m in range(24)]
    got = sorted(map(tuple, approval_turning_points_of(polls_table(spark, rows)).collect()))
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [
        (1, "2020-01", "2020-10", 10), (1, "2020-11", "2022-01", 15), (1, "2022-02", "2022-12", 11),
        (2, "2020-01", "2020-12", 12), (3, "2020-06", "2020-06", 1), (4, "2020-01", "2021-12", 24)]
    assert got[0][5] is None and got[1][5] == pytest.approx(-15, abs=0.2) and got[3][4:] == (50.0, None)


def test_backtest_uses_earlier_months_only(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(s, "A", day(int(m)), float(rng.integers(0, 101)), "Adults") for s in (1, 2) for m in rng.integers(0, 40, 45)]
    rows += [(3, "A", day(m), y, "Adults") for m, y in ((0, 20.0), (1, 95.0), (2, None), (9, 90.0))] + [(4, "A", day(0), 5.0, "Adults")]
    polls_table(spark, rows).write.parquet(f"{tmp_path}/all/polls.parquet")
    whole = {(r.subject_id, r.month): r for r in approval_forecast_backtest(spark, f"{tmp_path}/all").collect()}
    means = {}
    for subject, _, end, y, _ in rows:
        if y is not None:
            means.setdefault((subject, f"{end:%Y-%m}"), []).append(y)
    firsts = {min(k for k in means if k[0] == subject) for subject in (1, 2, 3, 4)}
    assert whole.keys() == means.keys() - firsts
    for key, row in whole.items():
        assert row.actual_approve == pytest.approx(np.mean(means[key])) and row.previous_approve == pytest.approx(np.mean(means[max(k for k in means if k < key)]))
        assert 0 <= row.forecast_approve <= 100
    assert whole[3, "2020-10"].forecast_approve == 100 and whole[3, "2020-02"].forecast_approve == 20
    # What is known by a month's end forecasts the next month as the backtest says.
    cut = day(20, 1)
    polls_table(spark, [r for r in rows if r[2] < cut]).write.parquet(f"{tmp_path}/early/polls.parquet")
    early = {(r.subject_id, r.month): r for r in approval_forecast_backtest(spark, f"{tmp_path}/early").collect()}
    assert len(early) > 10 and all(row == whole[key] for key, row in early.items())
    ahead = [r for r in approval_forecast(spark, f"{tmp_path}/early").collect() if (r.subject_id, r.forecast_month) in whole]
    assert ahead and all(r.forecast_approve == pytest.approx(whole[r.subject_id, r.forecast_month].forecast_approve) for r in ahead)
