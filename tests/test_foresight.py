"""Approval as it was known, what goes together with its changes, and forecasts of likes."""

import datetime as dt
import math
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pollpulse.plans.drivers import TERMS, approval_drivers, approval_drivers_of
from pollpulse.plans.likes import post_likes_forecast, post_likes_forecast_of
from pollpulse.plans.polls import approval_as_known_of
from pollpulse.operators.latest import latest_post_snapshots
from pollpulse.sources.tables import POLLS_SCHEMA, POSTS_SCHEMA, read_table


def test_a_revision_moves_a_poll_to_another_month(spark):
    def poll(row, poll, end, approve, published):
        return (row, poll, 1, "P", "None", end, end, None, None, "Adults", None, approve, None, None, None, published)

    january, february = dt.date(2020, 1, 9), dt.date(2020, 2, 9)
    rows = [poll(1, 1, january, 40.0, dt.datetime(2020, 3, 1, 8)), poll(2, 1, january, 41.0, dt.datetime(2020, 3, 1, 9)),
            poll(3, 2, january, None, dt.datetime(2020, 3, 2)), poll(4, 1, february, 50.0, dt.datetime(2020, 3, 5)),
            poll(5, 2, january, None, dt.datetime(2020, 3, 6)), poll(6, 2, february, 30.0, dt.datetime(2020, 3, 7))]
    got = approval_as_known_of(spark.createDataFrame(rows + rows[:3], POLLS_SCHEMA))
    def day(d):
        return dt.date(2020, 3, d)

    assert sorted(map(tuple, got.collect()), key=lambda r: r[1:3]) == [
        (1, "2020-01", day(1), 1, 41.0), (1, "2020-01", day(2), 2, 20.5), (1, "2020-01", day(5), 1, 0.0), (1, "2020-01", day(6), 1, 0.0),
        (1, "2020-01", day(7), 0, None), (1, "2020-02", day(5), 1, 50.0), (1, "2020-02", day(7), 2, 40.0)]
    assert approval_as_known_of(spark.createDataFrame([], POLLS_SCHEMA)).count() == 0


def test_drivers_without_observations(spark):
    posts = spark.createDataFrame([], "subject_id long, posted_at timestamp_ntz, favorites long, sentiment int")
    got = approval_drivers_of(posts, spark.createDataFrame([], POLLS_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(t, 0, None, None) for t in TERMS]


def test_likes_are_foreseen_better_than_by_the_median(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    posts = latest_post_snapshots(read_table(spark, tables_dir, "posts")).where("posted_at is not null and favorites >= 0").collect()
    first = min(p.posted_at.year for p in posts)
    usual = {y: median(p.favorites for p in posts if p.posted_at.year < y) for y in range(first + 1, 1 + max(p.posted_at.year for p in posts))}
    got = {r.post_id: r for r in post_likes_forecast(spark, tables_dir).collect()}
    wanted = [p for p in posts if p.posted_at.year > first]
    assert got.keys() == {p.post_id for p in wanted} and all(r.predicted_favorites >= 0 for r in got.values())

    def error(forecast):
        return np.mean([abs(math.log1p(forecast(p)) - math.log1p(p.favorites)) for p in wanted])
    mine, plain = error(lambda p: got[p.post_id].predicted_favorites), error(lambda p: usual[p.posted_at.year])
    assert mine < 0.9 * plain, (mine, plain)


def test_likes_of_a_year_change_no_forecast_of_it(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    changed = posts.withColumn("favorites", F.when(F.year("posted_at") >= 2018, F.lit(10**6) - F.col("favorites")).otherwise(F.col("favorites")))
    upto = posts.where("posted_at < '2019-01-01'").select("post_id").distinct()
    one, other = ({r.post_id: r.predicted_favorites for r in post_likes_forecast_of(p).join(upto, "post_id").collect()} for p in (posts, changed))
    both = one.keys() & other.keys()
    assert len(both) > 50 and [one[k] for k in both] == pytest.approx([other[k] for k in both])
    assert post_likes_forecast_of(spark.createDataFrame([], POSTS_SCHEMA)).count() == 0
