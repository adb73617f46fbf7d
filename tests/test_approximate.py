"""Approximate and sampled results against brute-force exact values."""

import math

from pyspark.sql import functions as F

from pollpulse.plans import polls, posts, sentiment
from pollpulse.operators.latest import latest_post_snapshots
from pollpulse.operators.sentiment import score_posts
from pollpulse.sources.tables import read_table


def within(est, exact, rel=0.02):
    return est == exact if exact < 100 else abs(est - exact) <= rel * exact


def test_distinct_accounts_by_hour(spark, odd_dir):
    got = {r.hour: r.n_accounts for r in posts.approx_distinct_accounts_by_hour(spark, odd_dir).collect()}
    exact = {r.hour: r.n for r in read_table(spark, odd_dir, "posts").where(F.col("posted_at").isNotNull())
             .groupBy(F.hour("posted_at").alias("hour")).agg(F.count_distinct("account_id").alias("n")).collect()}
    assert got.keys() == exact.keys() and all(within(got[h], exact[h]) for h in exact)


def test_distinct_posts_by_account(spark, odd_dir):
    got = {r.account_id: (r.n_rows, r.n_posts) for r in posts.approx_distinct_posts_by_account(spark, odd_dir).collect()}
    exact = {r.account_id: (r.n_rows, r.n) for r in read_table(spark, odd_dir, "posts").groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows and within(got[k][1], n)


def _rank_ok(values_sorted, value, target, slack):
    positions = [i + 1 for i, v in enumerate(values_sorted) if v == value]
    return any(abs(p - target) <= slack for p in positions)


def test_median_approval(spark, odd_dir):
    got = polls.approx_median_approval_monthly(spark, odd_dir).collect()
    groups = {}
    for r in read_table(spark, odd_dir, "polls").where(F.col("approve_percent").isNotNull()) \
            .select("subject_id", F.date_format("end_date", "yyyy-MM").alias("m"), "approve_percent").collect():
        groups.setdefault((r.subject_id, r.m), []).append(r.approve_percent)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.subject_id, r.month)])
        assert r.n_polls == len(values)
        assert _rank_ok(values, r.median_approve, math.ceil(len(values) / 2), 0.01 * len(values))


def test_favorites_quantiles(spark, sf001):
    got = sentiment.approx_favorites_quantiles_by_sentiment(spark, sf001).collect()
    snaps = latest_post_snapshots(read_table(spark, sf001, "posts")).where(F.col("favorites").isNotNull())
    scored = score_posts(snaps, read_table(spark, sf001, "opinion_words"))
    by_class = {}
    for r in scored.select("sentiment", "favorites").collect():
        by_class.setdefault(r.sentiment, []).append(r.favorites)
    for r in got:
        values = sorted(by_class[r.sentiment])
        n = len(values)
        assert r.n_posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, math.ceil(q * n), 0.01 * n)


def test_top_tokens_bounds(spark, sf001):
    got = {r.token: r.est_count for r in sentiment.approx_top_tokens(spark, sf001).collect()}
    tokens = read_table(spark, sf001, "posts").select(
        F.explode(F.split(F.lower("text"), " ", -1)).alias("t")).where(F.col("t") != "")
    exact = {r.t: r["count"] for r in tokens.groupBy("t").count().collect()}
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    assert len(got) == 100
    for tok, c in exact.items():
        if c >= c100 + 0.0002 * total:
            assert tok in got
    for tok, est in got.items():
        assert exact[tok] >= c100 - 0.0002 * total and abs(est - exact[tok]) <= 0.0001 * total


def test_sampled_shares(spark, sf001):
    got = sentiment.sampled_sentiment_shares(spark, sf001, seed=7).collect()
    all_rows = score_posts(read_table(spark, sf001, "posts"), read_table(spark, sf001, "opinion_words"))
    total = all_rows.count()
    p = {r.sentiment: r["count"] / total for r in all_rows.groupBy("sentiment").count().collect()}
    m = got[0].sample_rows
    assert abs(m - 0.01 * total) <= 4 * math.sqrt(0.01 * 0.99 * total)
    for r in got:
        assert r.sample_rows == m
        assert abs(r.share - p[r.sentiment]) <= 4 * math.sqrt(p[r.sentiment] * (1 - p[r.sentiment]) / m)
