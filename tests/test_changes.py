"""The feed of changed engagement figures, and the purge of the stored archive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pollpulse.plans import changes
from pollpulse.plans.sentiment import sentiment_engagement_latest
from pollpulse.plans.storage import archive_posts, post_archive, purge_deleted_accounts, write_archive
from pollpulse.sources.tables import POSTS_SCHEMA, read_table
from pollpulse.sources.versioned import ChangeLog


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def post(post_id, account, text, favorites, day):
    return (post_id, account, text, dt.datetime(2020, 1, 1), favorites, 1, dt.datetime(2020, 2, day))


def test_a_batch_reports_only_what_it_changed(spark, tmp_path, monkeypatch):
    words = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    batches = {1: [post("a", 1, "good", 5, 1), post("a", 1, "good", 5, 1), post("b", 1, "bad", 2, 1), post("c", 2, None, None, 1)],
               2: [post("a", 1, "good", 9, 2), post("b", 1, "bad", 2, 2), post("c", 2, None, 3, 2)],
               3: [post("a", 1, "good", None, 4), post("b", 1, "bad", 0, 1)],  # a count gets lost; an older collection comes late
               4: [post("b", 1, "bad", 2, 3)]}
    frames = {n: spark.createDataFrame(rows, POSTS_SCHEMA) for n, rows in batches.items()}
    append = ChangeLog.append

    def stop_before_posts(log, rows, stream, number):
        if log.path.endswith("/posts") and number == 2:
            raise RuntimeError("stopped")
        return append(log, rows, stream, number)

    target = str(tmp_path / "feed")
    with monkeypatch.context() as m:
        m.setattr(ChangeLog, "append", stop_before_posts)
        with pytest.raises(RuntimeError, match="stopped"):
            changes.engagement_change_feed(spark, frames, words, target)
    want = [(1, 1, -1, 1, 2, 1), (1, 1, 1, 1, 5, 1), (2, 1, 1, 1, 9, 1), (2, 2, 0, 1, 3, 1), (3, 1, 1, 0, 0, 0)]
    for _ in range(2):  # the second call finds every batch applied
        assert sorted(map(tuple, changes.engagement_change_feed(spark, frames, words, target).collect())) == want


def test_batches_sent_together_read_the_stored_posts_once(spark, tmp_path, monkeypatch):
    words = spark.createDataFrame([("good", 1)], "word string, polarity int")
    rows = {1: [post("a", 1, "good", 5, 1), post(None, 1, "good", 1, 1)], 2: [post("a", 1, "good", 7, 2), post(None, 1, "good", 1, 2)],
            3: [post("a", 2, "good", 7, 3), post("a", 1, "good", 6, 1)], 4: [], 5: [post("a", None, "x", 8, 4)], 6: [post("a", None, "x", 9, 5)]}
    frames = {n: spark.createDataFrame(r, POSTS_SCHEMA) for n, r in rows.items()}
    read, reads = ChangeLog.read, []
    monkeypatch.setattr(ChangeLog, "read", lambda log: reads.append(log.path.rpartition("/")[2]) or read(log))
    # A post without an id is a new one in every batch.
    want = [(1, 1, 1, 2, 6, 2), (2, 1, 1, 3, 9, 3), (3, 1, 1, 2, 2, 2), (3, 2, 1, 1, 7, 1), (5, 2, 1, 0, 0, 0), (5, None, 0, 1, 8, 1), (6, None, 0, 1, 9, 1)]
    together, singly = str(tmp_path / "together"), str(tmp_path / "singly")
    assert set(map(tuple, changes.engagement_change_feed(spark, frames, words, together).collect())) == set(want)
    assert sorted(reads) == ["current", "posts"]
    for n in (2, 6):
        feed = changes.engagement_change_feed(spark, {k: f for k, f in frames.items() if k <= n}, words, singly)
    assert set(map(tuple, feed.collect())) == set(want)


def test_last_changes_equal_the_batch_result(spark, odd_dir, tmp_path):
    posts, early = read_table(spark, odd_dir, "posts"), F.col("collected_at") < "2019-01-01"
    feed = changes.engagement_change_feed(spark, {1: posts.where(early), 2: posts.where(~early)}, read_table(spark, odd_dir, "opinion_words"), str(tmp_path / "feed"))
    last = feed.groupBy("account_id", "sentiment").agg(*[F.max_by(f, "batch").alias(f) for f in changes.FIGURES]).where("n_posts > 0")
    assert same(last, sentiment_engagement_latest(spark, odd_dir).select(*last.columns))


def test_purge_removes_the_rows_from_the_archive_itself(spark, tmp_path):
    rows = [post("a", 1, "x", 1, 1), post("a", 1, "x", 1, 1), post("b", 2, "RT @gone x", 1, 1), post("c", 3, "x", 1, 1), ("d", 3, None, None, None, None, dt.datetime(2020, 1, 1)),
            ("e", 1, None, None, None, None, dt.datetime(2020, 1, 1))]
    posts, accounts = spark.createDataFrame(rows, POSTS_SCHEMA), spark.createDataFrame([(1,), (2,)], "account_id long")
    kept = posts.where("account_id < 3").withColumn("posted_date", F.to_date("posted_at"))
    archive = post_archive(spark, str(tmp_path / "own"))
    write_archive(archive, posts)
    assert same(purge_deleted_accounts(archive, accounts), kept)
    assert archive.replaced() == []
    version = archive.folder()
    assert same(purge_deleted_accounts(archive, accounts), kept) and archive.folder() == version

    archive_posts(posts, str(tmp_path / "earlier"))
    later = post_archive(spark, str(tmp_path / "earlier"))
    assert same(purge_deleted_accounts(later, accounts), kept) and len(later.replaced()) == 1
