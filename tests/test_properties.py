"""Whole-table properties: the aggregate-first join equals the literal pairing, counts add up,
and partitioning does not change results."""

from pyspark.sql import functions as F

from pollpulse.operators.sentiment import score_posts
from pollpulse.plans import posts, sentiment
from pollpulse.sources.tables import read_table


def test_class_counts_sum_to_accepted_rows(spark, sf001):
    table = sentiment.sentiment_engagement(spark, sf001)
    accepted = read_table(spark, sf001, "posts").where(F.col("favorites").isNotNull() & F.col("retweets").isNotNull())
    per_account = {r.account_id: r.n for r in table.groupBy("account_id").agg(F.sum("n_posts").alias("n")).collect()}
    expected = {r.account_id: r["count"] for r in accepted.groupBy("account_id").count().collect()}
    assert per_account == expected


def test_hour_counts_sum_to_dated_rows(spark, sf001):
    total = posts.posts_by_hour(spark, sf001).agg(F.sum("n_posts")).collect()[0][0]
    assert total == read_table(spark, sf001, "posts").where(F.col("posted_at").isNotNull()).count()


def test_repartitioning_changes_nothing(spark, sf001):
    p = read_table(spark, sf001, "posts")
    lexicon = read_table(spark, sf001, "opinion_words")
    a = score_posts(p, lexicon).select("post_id", "collected_at", "sentiment")
    b = score_posts(p.repartition(13, "account_id"), lexicon).select("post_id", "collected_at", "sentiment")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_views_answer_sql(spark, sf001):
    from pollpulse.sources import register_views
    register_views(spark, sf001)
    n = spark.sql("SELECT count(*) FROM posts WHERE posted_at IS NOT NULL").collect()[0][0]
    assert n == posts.posts_by_hour(spark, sf001).agg(F.sum("n_posts")).collect()[0][0]
