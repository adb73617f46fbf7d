"""Poll grouping rules on small invented poll rows."""

import datetime as dt

import pytest

from pollpulse.plans import polls as P
from pollpulse.sources.tables import POLLS_SCHEMA


def poll(row_id, approve, *, affiliation="None", start=dt.date(2020, 3, 1), end=dt.date(2020, 3, 3),
         population="Adults", poll_id=None, published=dt.datetime(2020, 3, 5), subject=1, org="Org"):
    return (row_id, poll_id or row_id, subject, org, affiliation, start, end, "Internet", None, population,
            1000, approve, 40.0, None, None, published)


@pytest.fixture()
def make(spark):
    return lambda rows: spark.createDataFrame(rows, POLLS_SCHEMA)


def test_blank_percent_counts_as_zero(make):
    df = P.approval_by_population_of(make([poll(1, 60.0), poll(2, None)]))
    row = df.collect()[0]
    assert (row.n_polls, row.avg_approve) == (2, 30.0)


def test_only_exact_affiliations(make):
    rows = [poll(1, 50.0, affiliation="None"), poll(2, 50.0, affiliation="democrat"),
            poll(3, 50.0, affiliation="Other"), poll(4, 50.0, affiliation="None "), poll(5, 50.0, affiliation=None)]
    got = P.approval_by_affiliation_yearly_of(make(rows)).collect()
    assert [(r.party_affiliation, r.n_polls) for r in got] == [("None", 1)]


def test_poll_spanning_new_year(make):
    df = make([poll(1, 50.0, start=dt.date(2019, 12, 30), end=dt.date(2020, 1, 2))])
    assert P.approval_by_population_of(df).collect()[0].year == 2019
    assert P.approval_by_affiliation_yearly_of(df).collect()[0].year == 2020
    assert P.approval_by_affiliation_monthly_of(df).collect()[0].month == "2020-01"


def test_population_labels_are_exact(make):
    rows = [poll(1, 50.0, population="Adults"), poll(2, 70.0, population="adults"),
            poll(3, 90.0, population="Adults ")]
    assert P.approval_by_population_of(make(rows)).count() == 3


def test_latest_version_wins_ties_by_row_id(make):
    from pollpulse.operators.latest import dedup_polls
    t = dt.datetime(2020, 3, 5)
    rows = [poll(1, 40.0, poll_id=9, published=t), poll(2, 45.0, poll_id=9, published=t),
            poll(2, 45.0, poll_id=9, published=t), poll(3, 30.0, poll_id=9, published=t - dt.timedelta(days=1))]
    got = dedup_polls(make(rows)).collect()
    assert [(r.poll_row_id, r.approve_percent) for r in got] == [(2, 45.0)]


def test_hour_ignores_session_zone(spark):
    from pyspark.sql import functions as F

    from pollpulse.functions.dates import hour_of
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14 02:30:00",), ("2021-03-14",)], "t string") \
            .select(F.col("t").cast("timestamp_ntz").alias("t"))
        assert [r[0] for r in df.select(hour_of("t")).collect()] == [2, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_wall_clock_spans_ignore_daylight_saving(spark):
    from pyspark.sql import functions as F

    from pollpulse.functions.dates import instant_as_wall_clock, seconds_between, wall_clock_as_instant
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14 01:00:00", "2021-03-14 03:00:00"),
                                    ("2021-03-14 02:30:00", "2021-03-14 02:29:59.5")], "a string, b string") \
            .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        assert [r[0] for r in df.select(seconds_between("a", "b")).collect()] == [7200, 0]
        back = df.select(instant_as_wall_clock(wall_clock_as_instant("a")).alias("x"), "a").collect()
        assert all(r.x == r.a for r in back)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rolling_window_includes_exactly_thirty_days(spark):
    import tempfile

    from pollpulse.plans.polls import approval_rolling_average
    d0 = dt.date(2020, 2, 1)
    # made-up polls ending on day 0, day 29 and day 30, and a null approval on day 30
    rows = [poll(1, 10.0, end=d0, start=d0), poll(2, 20.0, end=d0 + dt.timedelta(days=29), start=d0),
            poll(3, 30.0, end=d0 + dt.timedelta(days=30), start=d0), poll(4, None, end=d0 + dt.timedelta(days=30), start=d0)]
    folder = tempfile.mkdtemp(prefix="pollpulse-rolling-")
    spark.createDataFrame(rows, POLLS_SCHEMA).write.parquet(f"{folder}/polls.parquet")
    got = {r.end_date: (r.n_polls, r.avg_approve) for r in approval_rolling_average(spark, folder).collect()}
    assert got == {d0: (1, 10.0), d0 + dt.timedelta(days=29): (2, 15.0), d0 + dt.timedelta(days=30): (3, 50.0 / 3)}
