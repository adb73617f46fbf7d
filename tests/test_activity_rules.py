"""Posting-gap rules on small invented posts."""

import datetime as dt
import tempfile

from pollpulse.plans.posts import posting_gaps
from pollpulse.sources.tables import POSTS_SCHEMA


def test_longest_gap_across_hours_and_days_with_ties(spark):
    t = dt.datetime
    rows = [  # made-up posts; account 1: gaps 30 min (in hour), 2 h (across hours), 2 h (tie, later), 1 day + 1 s
        ("a", 1, "x", t(2020, 1, 1, 10, 0), 1, 1, t(2020, 1, 2)),
        ("b", 1, "x", t(2020, 1, 1, 10, 30), 1, 1, t(2020, 1, 2)),
        ("b", 1, "x", t(2020, 1, 1, 10, 30), 1, 1, t(2020, 1, 2)),  # an exact repeat
        ("c", 1, "x", t(2020, 1, 1, 12, 30), 1, 1, t(2020, 1, 2)),
        ("d", 1, "x", t(2020, 1, 1, 14, 30), 1, 1, t(2020, 1, 2)),
        ("e", 1, "x", t(2020, 1, 2, 14, 30, 1), 1, 1, t(2020, 1, 3)),
        ("f", 1, "x", None, 1, 1, t(2020, 1, 3)),
        # account 2: the same two-hour gap twice; the earlier one wins
        ("g", 2, "x", t(2021, 5, 1, 23, 0), 1, 1, t(2021, 5, 3)),
        ("h", 2, "x", t(2021, 5, 2, 1, 0), 1, 1, t(2021, 5, 3)),
        ("i", 2, "x", t(2021, 5, 2, 3, 0), 1, 1, t(2021, 5, 3)),
        # account 3: one distinct time only
        ("j", 3, "x", t(2021, 5, 2, 3, 0), 1, 1, t(2021, 5, 3)),
        ("j", 3, "x", t(2021, 5, 2, 3, 0), 1, 1, t(2021, 5, 4)),
    ]
    folder = tempfile.mkdtemp(prefix="pollpulse-gaps-")
    spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    got = {r.account_id: (r.n_times, r.max_gap_seconds, r.gap_start) for r in posting_gaps(spark, folder).collect()}
    assert got == {1: (5, 86_401, t(2020, 1, 1, 14, 30)), 2: (3, 7_200, t(2021, 5, 1, 23, 0))}


def test_gaps_match_a_brute_force_scan(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2020, 3, 1)
    rows, times = [], {}
    for i in range(600):
        account = rnd.choice([1, 2, 3, 4])
        # clustered minutes near hour and day boundaries, with repeats and some nulls
        offset = rnd.choice([rnd.randint(0, 72 * 60), rnd.choice([59, 60, 61, 1439, 1440, 1441])])
        posted = None if rnd.random() < 0.03 else base + dt.timedelta(minutes=offset, seconds=rnd.choice([0, 30]))
        rows.append((f"p{i}", account, "x", posted, 1, 1, base + dt.timedelta(days=10)))
        if posted is not None:
            times.setdefault(account, set()).add(posted)
    folder = tempfile.mkdtemp(prefix="pollpulse-gaps-")
    spark.createDataFrame(rows, POSTS_SCHEMA).write.parquet(f"{folder}/posts.parquet")
    got = {r.account_id: (r.n_times, r.max_gap_seconds, r.gap_start) for r in posting_gaps(spark, folder).collect()}
    expected = {}
    for account, ts in times.items():
        ordered = sorted(ts)
        if len(ordered) < 2:
            continue
        gaps = [(int((b - a).total_seconds()), a) for a, b in zip(ordered, ordered[1:])]
        best = max(g for g, _ in gaps)
        expected[account] = (len(ordered), best, min(a for g, a in gaps if g == best))
    assert got == expected
