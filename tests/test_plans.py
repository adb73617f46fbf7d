"""Physical plan properties that matter at scale."""

from pollpulse.plans import posts, sentiment
from pollpulse.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(posts.posts_by_hour(spark, sf001))
    assert "ReadSchema: struct<account_id:bigint,posted_at:timestamp_ntz>" in text


def test_lexicon_is_a_hash_set(spark, sf001):
    assert "INSET" in optimized(sentiment.sentiment_by_hour(spark, sf001)).upper()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(posts.ranked_by_favorites(read_table(spark, sf001, "posts"), 10))
    assert "WindowGroupLimit" in text


def test_yearly_and_monthly_affiliation_means_share_one_scan(spark, sf001):
    from pollpulse.plans.polls import approval_by_affiliation_periods_of
    text = plan(approval_by_affiliation_periods_of(read_table(spark, sf001, "polls")))
    assert text.count("FileScan parquet") == 1 and "Expand" in text


def formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_dedup_shuffle_carries_no_text(spark, sf001):
    text = formatted(sentiment.sentiment_share_monthly(spark, sf001))
    sections = text.split("\n\n")
    exchanges = [sec for sec in sections if ") Exchange" in sec and "hashpartitioning(post_id" in sec]
    assert exchanges
    for sec in exchanges:
        inputs = [line for line in sec.splitlines() if line.startswith("Input")]
        assert inputs and all("text#" not in line for line in inputs)
