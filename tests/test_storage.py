"""Archive and batch upserts: round trips, reruns and restarts."""

import datetime as dt
import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.latest import dedup_polls, latest_post_snapshots
from pollpulse.plans import storage
from pollpulse.plans.storage import archive_posts, merge_polls, merge_posts
from pollpulse.sources import versioned
from pollpulse.sources.tables import POSTS_SCHEMA, read_table
from pollpulse.sources.versioned import ChangeLog, MonthlyTable, VersionedTable


def fresh(name):
    return tempfile.mkdtemp(prefix=f"pollpulse-{name}-") + "/t"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_round_trip_and_rerun(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    path = fresh("archive")
    expected = posts.withColumn("posted_date", F.to_date("posted_at"))
    first = archive_posts(posts, path)
    assert same(first.select(*expected.columns), expected)
    again = archive_posts(posts, path)
    assert same(again.select(*expected.columns), expected)


def _batches(df, col, n=4):
    ordered = sorted({r[0] for r in df.select(col).distinct().collect()})
    cuts = [ordered[len(ordered) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    out = {}
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) < hi)
        out[f"from {lo}"] = df.where(cond)
    return out


def test_post_upsert_equals_latest_and_reruns_change_nothing(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    batches = _batches(posts, "collected_at")
    target = fresh("posts-merge")
    # stop after two batches, then restart with all of them
    merge_posts(spark, dict(list(batches.items())[:2]), target)
    result = merge_posts(spark, batches, target)
    assert same(result, latest_post_snapshots(posts))
    assert same(merge_posts(spark, batches, target), result)


def test_post_upsert_ignores_out_of_order_batches(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    batches = dict(reversed(_batches(posts, "collected_at").items()))
    target = fresh("posts-reverse")
    merge_posts(spark, batches, target)
    result = merge_posts(spark, {"sent again": next(iter(batches.values()))}, target)
    assert result.count() == latest_post_snapshots(posts).count()
    assert same(result.select("post_id", "collected_at"), latest_post_snapshots(posts).select("post_id", "collected_at"))


def test_poll_upsert_equals_dedup(spark, odd_dir):
    polls = read_table(spark, odd_dir, "polls")
    result = merge_polls(spark, _batches(polls, "published_at"), fresh("polls-merge"))
    assert same(result, dedup_polls(polls))


def test_a_later_call_adds_its_new_batch(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts").where("post_id is not null").dropDuplicates(["post_id"])
    one, two = (posts.orderBy("post_id").limit(2).where(F.col("post_id") == r.post_id) for r in posts.orderBy("post_id").limit(2).collect())
    target = fresh("later")
    merge_posts(spark, {"monday": one}, target)
    assert merge_posts(spark, {"tuesday": two}, target).count() == 2
    assert merge_posts(spark, {"tuesday": one.limit(0)}, target).count() == 2


def test_untouched_months_keep_their_folders(spark, tmp_path):
    def posts(*rows):
        return spark.createDataFrame([(i, 1, text, None if day is None else dt.datetime(2020, *day), 1, 1, dt.datetime(2021, 1, seen)) for i, text, day, seen in rows], POSTS_SCHEMA)

    def months():
        return MonthlyTable(spark, str(tmp_path), POSTS_SCHEMA).manifest()["months"]

    merge_posts(spark, {"one": posts(("a", "x", (1, 5), 1), ("b", "x", (2, 5), 1), ("c", "x", (3, 5), 1), ("d", "x", None, 1), (None, "x", (3, 9), 1))}, str(tmp_path))
    first = months()
    assert sorted(first) == ["2020-01", "2020-02", "2020-03", "none"]
    # "b" moves from February, which is then empty, to January; "c" comes too late to change anything.
    late = posts(("b", "y", (1, 9), 2), ("d", "old", None, 1))
    result = merge_posts(spark, {"two": late}, str(tmp_path))
    second = months()
    assert sorted(second) == ["2020-01", "2020-03", "none"] and second["2020-03"] == first["2020-03"] and second["2020-01"] != first["2020-01"]
    assert sorted((r.post_id or "", r.text) for r in result.select("post_id", "text").where("post_id is null or post_id <> 'd'").collect()) == [("", "x"), ("a", "x"), ("b", "y"), ("c", "x")]
    assert result.count() == 5


def _numbered_batches(spark, *sent):
    """Batches of (post_id, posting month); those with a later number are collected later."""
    return {str(n): spark.createDataFrame([(i, 1, str(n), m and dt.datetime(2020, m, 5), 1, 1, dt.datetime(2021, 1, 1 + n)) for i, m in rows], POSTS_SCHEMA)
            for n, rows in enumerate(sent)}


def test_upsert_reads_other_months_only_if_keys_move(spark, tmp_path, monkeypatch):
    read, reads = MonthlyTable.read, []
    monkeypatch.setattr(MonthlyTable, "read", lambda table, months=None: reads.append(months) or read(table, months))
    batches = _numbered_batches(spark, [("a", 1), ("b", 2)], [("a", 1), (None, 3)], [("c", 2)])
    assert merge_posts(spark, batches, str(tmp_path)).count() == 4
    assert [months and sorted(months) for months in reads] == [["2020-01", "2020-02"], ["2020-01", "2020-03"], ["2020-02"], None]


def test_upsert_follows_keys_through_months(spark, tmp_path, monkeypatch):
    """"a" moves to another month and back, the null key moves, and "c" comes twice in one batch."""
    monkeypatch.setattr(storage, "PLANNED_BATCHES", 3)
    batches = _numbered_batches(spark, [("a", 1), ("b", 1), (None, 2), ("c", 3)], [("a", 2), ("c", 3), ("c", 3)], [], [(None, 4), ("d", None)], [("a", 1), ("d", 3)])
    result = merge_posts(spark, batches, str(tmp_path))
    assert same(result, latest_post_snapshots(reduce(DataFrame.union, batches.values())))


def test_many_batches_leave_one_manifest_and_one_folder_a_month(spark, tmp_path):
    row = [("a", 1, "x", dt.datetime(2020, 1, 1), 1, 1, dt.datetime(2021, 1, 1))]
    batches = {str(n): spark.createDataFrame(row, POSTS_SCHEMA).withColumn("collected_at", F.lit(dt.datetime(2021, 1, 1 + n)).cast("timestamp_ntz")) for n in range(12)}
    assert merge_posts(spark, batches, str(tmp_path)).count() == 1
    assert len([n for n in os.listdir(tmp_path / "_manifests") if n.startswith("v")]) == 1
    assert len([m for folder in tmp_path.glob("data-*") for m in folder.glob("_month=*")]) == 1


def test_a_stopped_upsert_is_repeated(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("a", 1, "x", None, 1, 1, dt.datetime(2021, 1, 1))], POSTS_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(MonthlyTable, "_commit", stop)
        with pytest.raises(RuntimeError):
            merge_posts(spark, {"batch": rows}, str(tmp_path))
    assert MonthlyTable(spark, str(tmp_path), POSTS_SCHEMA).read().count() == 0
    assert merge_posts(spark, {"batch": rows}, str(tmp_path)).count() == 1


PAIR = "k long, v string"


def test_versioned_table_commits_and_keeps_one_copy(spark):
    path = fresh("versions")
    table = VersionedTable(spark, path, spark.createDataFrame([], PAIR).schema)
    assert table.read().count() == 0
    assert table.publish(spark.createDataFrame([(1, "a")], PAIR), "first")
    assert table.publish(spark.createDataFrame([(1, "b"), (2, "c")], PAIR), "second")
    assert not table.publish(spark.createDataFrame([(9, "z")], PAIR), "second")  # a replay changes nothing
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "b"), (2, "c")]
    assert len([n for n in os.listdir(path) if n.startswith("v")]) == 1
    assert [c.version for c in table.commits()] == [1, 2]


def test_a_stop_before_the_commit_loses_nothing(spark, monkeypatch):
    table = VersionedTable(spark, fresh("stopped"), spark.createDataFrame([], PAIR).schema)
    rows = spark.createDataFrame([(1, "a")], PAIR)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versioned, "touch", stop)
        with pytest.raises(RuntimeError):
            table.publish(rows, "batch")
    assert table.read().count() == 0 and not table.is_applied("batch")
    assert table.publish(rows, "batch") and table.read().count() == 1


def test_versions_are_ordered_as_numbers(spark):
    path = fresh("numbers")
    for version in (999_999_999_999, 1_000_000_000_000):
        versioned.touch(spark, f"{path}/_commits/v{version}-table-{version}-x")
    table = VersionedTable(spark, path, spark.createDataFrame([], PAIR).schema)
    assert [c.version for c in table.commits()] == [999_999_999_999, 1_000_000_000_000]


def test_change_log_keeps_the_latest_row_per_key_and_compacts(spark):
    schema = "k long, n long"
    log = ChangeLog(spark, fresh("changes"), spark.createDataFrame([], schema).schema, ["k"], compact_every=3)
    assert log.read().count() == 0
    assert log.append(spark.createDataFrame([(1, 5), (2, 7)], schema), "a", 0)
    for n in range(6):
        assert log.append(spark.createDataFrame([(1, n)], schema), "b", n)
    assert not log.append(spark.createDataFrame([(1, 100)], schema), "b", 5)  # a replayed batch is skipped
    assert sorted(tuple(r) for r in log.read().collect()) == [(1, 5), (2, 7)]
    assert len(log.manifest()["folders"]) <= 4


def test_a_long_stream_leaves_few_manifests_and_folders(spark):
    schema = "k long, n long"
    log = ChangeLog(spark, fresh("long"), spark.createDataFrame([], schema).schema, ["k"], compact_every=5)
    for n in range(40):
        log.append(spark.createDataFrame([(n % 3, n)], schema), "s", n)
    assert len([x for x in versioned.list_names(spark, f"{log.path}/_manifests") if x.startswith("v")]) == log.KEEP
    assert len([x for x in versioned.list_names(spark, log.path) if x.startswith("v")]) <= 2 * 7
    assert log.manifest()["applied"] == {"s": 39}
    assert sorted(map(tuple, log.read().collect())) == [(0, 39), (1, 37), (2, 38)]
