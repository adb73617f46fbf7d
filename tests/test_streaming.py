"""Streaming jobs reach the batch results, also when stopped and restarted."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pollpulse.operators.latest import dedup_polls, latest_post_snapshots
from pollpulse.plans.posts import posts_by_hour_of
from pollpulse.plans import sentiment as S
from pollpulse.streaming import jobs
from pollpulse.sources.tables import read_table


def fresh(name):
    return tempfile.mkdtemp(prefix=f"pollpulse-stream-{name}-")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` appended file groups (a stand-in crawler)."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("post_id" if "post_id" in df.columns else "poll_row_id"), F.lit(parts)) == i) \
            .write.mode("append").parquet(folder)


def test_hour_histogram_survives_restart(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    src, table, ckpt = fresh("src") + "/in", fresh("table") + "/t", fresh("ckpt") + "/c"
    half = posts.where(F.col("collected_at") < "2016-01-01")
    land(half, src, 2)
    jobs.stream_posts_by_hour(spark, src, table, ckpt)
    land(posts.where(~(F.col("collected_at") < "2016-01-01")), src, 3)
    result = jobs.stream_posts_by_hour(spark, src, table, ckpt)
    assert same(result, posts_by_hour_of(posts))


def test_latest_snapshots_stream(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    src = fresh("src") + "/in"
    land(posts, src, 4)
    result = jobs.stream_latest_post_snapshots(spark, src, fresh("t") + "/t", fresh("c") + "/c")
    assert same(result.select("post_id", "collected_at"), latest_post_snapshots(posts).select("post_id", "collected_at"))


def test_poll_dedup_stream(spark, odd_dir):
    polls = read_table(spark, odd_dir, "polls")
    src = fresh("src") + "/in"
    land(polls, src, 3)
    result = jobs.stream_poll_dedup(spark, src, fresh("t") + "/t", fresh("c") + "/c")
    assert same(result, dedup_polls(polls))


def test_sentiment_engagement_stream(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    lexicon = read_table(spark, sf001, "opinion_words")
    src, quarantine = fresh("src") + "/in", fresh("q") + "/q"
    land(posts, src, 3)
    result = jobs.stream_sentiment_engagement(spark, src, lexicon, fresh("t") + "/t", quarantine,
                                              fresh("c") + "/c")
    assert same(result, S.sentiment_engagement(spark, sf001))
    rejected = posts.where(F.col("favorites").isNull() | F.col("retweets").isNull()).count()
    assert spark.read.parquet(quarantine).count() == rejected


def test_daily_sentiment_stream(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    lexicon = read_table(spark, sf001, "opinion_words")
    src = fresh("src") + "/in"
    land(posts, src, 3)
    result = jobs.stream_daily_sentiment_counts(spark, src, lexicon, fresh("t") + "/t", fresh("c") + "/c")
    expected = (S.score_posts(posts.where(F.col("posted_at").isNotNull()), lexicon)
                .groupBy(F.to_date("posted_at").alias("post_date"), "sentiment").agg(F.count(F.lit(1)).alias("n_posts")))
    assert same(result, expected)


def test_a_new_checkpoint_never_skips_or_resets_data(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    old, new = F.col("collected_at") < "2016-01-01", F.col("collected_at") >= "2016-01-01"
    first, second, table = fresh("a") + "/in", fresh("b") + "/in", fresh("t") + "/t"
    posts.where(old).write.parquet(first)
    posts.where(new).write.parquet(second)
    jobs.stream_latest_post_snapshots(spark, first, table, fresh("c") + "/c")
    result = jobs.stream_latest_post_snapshots(spark, second, table, fresh("c") + "/c")
    assert same(result.select("post_id", "collected_at"), latest_post_snapshots(posts.where(old | new)).select("post_id", "collected_at"))

    table = fresh("t") + "/t"
    jobs.stream_posts_by_hour(spark, first, table, fresh("c") + "/c")
    with pytest.raises(ValueError, match="another stream"):
        jobs.stream_posts_by_hour(spark, second, table, fresh("c") + "/c")


def test_upsert_streams_survive_restart(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    src, table, ckpt = fresh("src") + "/in", fresh("table") + "/t", fresh("ckpt") + "/c"
    late = F.col("collected_at") >= "2018-01-01"
    land(posts.where(late), src, 2)  # newer collections first: older ones must not overwrite them
    jobs.stream_latest_post_snapshots(spark, src, table, ckpt)
    land(posts.where(~late), src, 2)
    result = jobs.stream_latest_post_snapshots(spark, src, table, ckpt)
    assert same(result.select("post_id", "collected_at"), latest_post_snapshots(posts).select("post_id", "collected_at"))

    polls = read_table(spark, odd_dir, "polls")
    src, table, ckpt = fresh("src") + "/in", fresh("table") + "/t", fresh("ckpt") + "/c"
    recent = F.col("published_at") >= "2018-01-01"
    land(polls.where(recent), src, 2)
    jobs.stream_poll_dedup(spark, src, table, ckpt)
    land(polls.where(~recent), src, 2)
    assert same(jobs.stream_poll_dedup(spark, src, table, ckpt), dedup_polls(polls))


def test_continuous_mode_keeps_publishing(spark, data_root):
    from pollpulse.sources.versioned import ChangeLog
    posts = read_table(spark, f"{data_root}/sf0.001", "posts")
    src, table, ckpt = fresh("src") + "/in", fresh("table") + "/t", fresh("ckpt") + "/c"
    posts.limit(0).write.parquet(src)
    jobs.stream_posts_by_hour(spark, src, table, ckpt, continuous=True)
    try:
        posts.write.mode("append").parquet(src)
        for q in spark.streams.active:
            q.processAllAvailable()
        current = ChangeLog(spark, table, jobs.HOUR_COUNTS_SCHEMA, ["account_id", "hour"]).read()
        assert same(current, posts_by_hour_of(posts))
    finally:
        for q in spark.streams.active:
            q.stop()


def test_sentiment_stream_restart_counts_each_row_once(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    lexicon = read_table(spark, sf001, "opinion_words")
    src, table, quarantine, ckpt = fresh("src") + "/in", fresh("t") + "/t", fresh("q") + "/q", fresh("c") + "/c"
    early = F.col("collected_at") < "2016-01-01"
    land(posts.where(early), src, 2)
    jobs.stream_sentiment_engagement(spark, src, lexicon, table, quarantine, ckpt)
    land(posts.where(~early), src, 2)
    result = jobs.stream_sentiment_engagement(spark, src, lexicon, table, quarantine, ckpt)
    assert same(result, S.sentiment_engagement(spark, sf001))
    rejected = posts.where(F.col("favorites").isNull() | F.col("retweets").isNull())
    assert same(spark.read.parquet(quarantine).drop("reason"), rejected)


def test_daily_counts_update_past_days_for_late_rows(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    lexicon = read_table(spark, sf001, "opinion_words")
    src, table, ckpt = fresh("src") + "/in", fresh("t") + "/t", fresh("c") + "/c"
    recent = F.col("posted_at") >= "2018-01-01"
    land(posts.where(recent), src, 2)
    jobs.stream_daily_sentiment_counts(spark, src, lexicon, table, ckpt)
    land(posts.where(~recent | F.col("posted_at").isNull()), src, 2)  # older posts arrive late
    result = jobs.stream_daily_sentiment_counts(spark, src, lexicon, table, ckpt)
    expected = (S.score_posts(posts.where(F.col("posted_at").isNotNull()), lexicon)
                .groupBy(F.to_date("posted_at").alias("post_date"), "sentiment").agg(F.count(F.lit(1)).alias("n_posts")))
    assert same(result, expected)


def test_long_word_lists_are_joined(spark, odd_dir, monkeypatch):
    import pollpulse.operators.sentiment as scoring
    posts, lexicon = read_table(spark, odd_dir, "posts"), read_table(spark, odd_dir, "opinion_words")
    expected = S.sentiment_engagement(spark, odd_dir)
    src = fresh("src") + "/in"
    land(posts, src, 2)
    monkeypatch.setattr(scoring, "DEFAULT_MAX_INLINE_WORDS", 0)
    assert same(jobs.stream_sentiment_engagement(spark, src, lexicon, fresh("t") + "/t", fresh("q") + "/q", fresh("c") + "/c"), expected)
