"""Report files read in order, and the size-checked join in both of its forms."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from pollpulse.operators.joins import join_small
from pollpulse.plans.reports import hour_report


def test_hour_report_file_is_ordered_with_headings(spark, sf001):
    out = tempfile.mkdtemp(prefix="pollpulse-report-") + "/hours"
    lines = hour_report(spark, sf001, output_dir=out)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))
    written = text.splitlines()
    headings = [i for i, line in enumerate(written) if line.startswith("---- ACCOUNT ")]
    expected = lines.orderBy("account_id", "hour").collect()
    assert len(written) == len(expected) + len(headings)
    accounts = sorted({r.account_id for r in expected})
    assert [written[i] for i in headings] == [f"---- ACCOUNT {a} POSTS BY HOUR ----" for a in accounts]
    body = [line for line in written if not line.startswith("---- ")]
    assert body == [r.line for r in expected]


def test_join_small_broadcasts_only_within_the_bound(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    broadcast = join_small(big, small, ["k"], max_broadcast_rows=10)
    shuffled = join_small(big, small, ["k"], max_broadcast_rows=9)
    assert broadcast.count() == shuffled.count() == 1000
    assert "BroadcastHashJoin" in plan(broadcast)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(join_small(big, small, ["k"], max_broadcast_rows=9))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_staged_scores_keep_full_rows_only_for_rejects(spark):
    from pollpulse.operators.staging import accepted, rejected, stage_scored_posts
    from pollpulse.operators.sentiment import WordSets
    # made-up posts: one complete, one without likes, one without reposts
    posts = spark.createDataFrame([("1", 7, "good day", 3, 4), ("2", 7, "bad day", None, 1), ("3", 8, "good", 2, None)],
                                  "post_id string, account_id long, text string, favorites long, retweets long")
    path = tempfile.mkdtemp(prefix="pollpulse-stage-") + "/s"
    staged = stage_scored_posts(posts, WordSets(("good",), ("bad",)), path, narrow=["account_id", "favorites", "retweets"])
    ok = accepted(staged).collect()
    assert [(r.account_id, r.sentiment, r.text) for r in ok] == [(7, 1, None)]
    bad = {r.post_id: (r.text, r.reason) for r in rejected(staged, posts.columns).collect()}
    assert bad == {"2": ("bad day", "missing_favorites"), "3": ("good", "missing_retweets")}
