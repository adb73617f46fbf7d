"""The forecast against a brute-force fit, and event-time windows against exact counts."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from pollpulse.plans.polls import approval_forecast
from pollpulse.sources.tables import read_table
from pollpulse.streaming import jobs


def test_forecast_matches_a_direct_least_squares_fit(spark, sf001):
    got = {r.subject_id: r for r in approval_forecast(spark, sf001).collect()}
    rows = read_table(spark, sf001, "polls").where("approve_percent IS NOT NULL").select(
        "subject_id", F.date_format("end_date", "yyyy-MM").alias("m"), F.col("approve_percent").alias("a")).collect()
    by_subject = {}
    for r in rows:
        by_subject.setdefault(r.subject_id, {}).setdefault(r.m, []).append(r.a)
    assert got.keys() == by_subject.keys()
    for subject, months in by_subject.items():
        recent = sorted(months)
        x = np.array([int(m[:4]) * 12 + int(m[5:]) for m in recent], dtype=float)
        y = np.array([np.mean(months[m]) for m in recent])
        if len(recent) > 1:
            slope, intercept = np.polyfit(x - x[-1], y, 1, w=np.sqrt(0.5 ** ((x[-1] - x) / 12)))
            expected = slope + intercept
        else:
            expected = y[0]
        r = got[subject]
        assert r.last_month == recent[-1] and r.n_months == len(recent)
        assert abs(r.forecast_approve - expected) < 1e-6
        year, month = divmod(int(recent[-1][:4]) * 12 + int(recent[-1][5:]), 12)
        assert r.forecast_month == (f"{year}-{month + 1:02d}" if month < 12 else f"{year + 1}-01")


def test_every_row_is_in_a_window_or_late_however_files_arrive(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    src = tempfile.mkdtemp(prefix="pollpulse-windows-") + "/in"
    year = F.year(F.coalesce("collected_at", F.lit("2009-01-01").cast("timestamp_ntz")))
    for first, last in ((0, 2012), (2013, 2016), (2017, 2020), (2021, 9999)):  # in the order of collection
        posts.where(year.between(first, last)).coalesce(1).write.mode("append").parquet(src)
    results = []
    for files in (1, None):
        late = tempfile.mkdtemp() + "/late"
        windows = jobs.stream_hourly_post_windows(spark, src, tempfile.mkdtemp() + "/o", late, tempfile.mkdtemp() + "/c",
                                                  max_files_per_trigger=files)
        results.append({(r.account_id, r.window_start): r.n_posts for r in windows.collect()})
        n_late = spark.read.schema(posts.schema).parquet(late).count()
    assert results[0] == results[1]
    on_time = posts.where(F.col("collected_at") <= F.col("posted_at") + F.expr("INTERVAL 7 DAYS"))
    assert n_late + on_time.count() == posts.count()
    closed_by = on_time.agg(F.max("posted_at") - F.expr("INTERVAL 7 DAYS")).first()[0]
    hour = F.date_trunc("hour", "posted_at").cast("timestamp_ntz")
    exact = on_time.where(hour + F.expr("INTERVAL 1 HOUR") <= F.lit(closed_by)).groupBy("account_id", hour.alias("w")).count()
    assert results[0] == {(r.account_id, r.w): r["count"] for r in exact.collect()}
