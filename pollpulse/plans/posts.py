"""Analyses of posting activity and crawl behaviour.

Posts are stored once per crawl: a re-collected post repeats with a later ``collected_at``
and larger counts, and about 1% of rows are exact copies. Analyses that count *posts* start
from :func:`latest_post_snapshots`; analyses that count *rows* (the hour histogram) use the
table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions.dates import hour_of, seconds_between, weekday_of
from pollpulse.operators import latest
from pollpulse.operators.joins import join_small
from pollpulse.session import checkpoint_root, work_dir
from pollpulse.sources.sinks import split_and_write
from pollpulse.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def latest_post_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post_id: its latest collection."""
    return latest.latest_post_snapshots(_posts(spark, tables_dir))


LATEST_POST_SNAPSHOTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS rn FROM posts)
WHERE rn = 1
"""


def posts_by_hour_of(posts: DataFrame) -> DataFrame:
    """Rows per account and wall-clock hour of posted_at, in account and hour order."""
    return (posts.where(F.col("posted_at").isNotNull())
                 .groupBy("account_id", hour_of("posted_at").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n_posts"))
                 .orderBy("account_id", "hour"))


def posts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per account and wall-clock hour of posting, repeats included, in order."""
    return posts_by_hour_of(_posts(spark, tables_dir))


POSTS_BY_HOUR_SQL = """
SELECT account_id, CAST(hour(posted_at) AS INT) AS hour, count(*) AS n_posts
FROM posts WHERE posted_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def posts_by_hour_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per subject and wall-clock hour over the posts of the subject's accounts, in
    subject and hour order; rows are counted per account and hour first, so the account
    lookup joins at most 24 rows per account."""
    per_account = (_posts(spark, tables_dir).where(F.col("posted_at").isNotNull())
                   .groupBy("account_id", hour_of("posted_at").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    owners = read_table(spark, tables_dir, "accounts").where(F.col("subject_id").isNotNull()) \
        .select("account_id", "subject_id")
    return (per_account.join(owners, "account_id")
                       .groupBy("subject_id", "hour").agg(F.sum("_n").cast("long").alias("n_posts"))
                       .orderBy("subject_id", "hour"))


POSTS_BY_HOUR_BY_SUBJECT_SQL = """
SELECT a.subject_id, CAST(hour(p.posted_at) AS INT) AS hour, count(*) AS n_posts
FROM posts p JOIN accounts a ON p.account_id = a.account_id
WHERE p.posted_at IS NOT NULL AND a.subject_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def posts_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per account, ISO weekday and hour of posted_at."""
    snaps = latest.latest_post_columns(_posts(spark, tables_dir), ["account_id", "posted_at"]) \
        .where(F.col("posted_at").isNotNull())
    return (snaps.groupBy("account_id", weekday_of("posted_at").alias("weekday"),
                          hour_of("posted_at").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n_posts")))


_LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS rn FROM posts)
  WHERE rn = 1)"""

POSTS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {_LATEST_CTE}
SELECT account_id, CAST(isodow(posted_at) AS INT) AS weekday, CAST(hour(posted_at) AS INT) AS hour,
       count(*) AS n_posts
FROM latest WHERE posted_at IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and their latest total likes per account and posting date."""
    snaps = latest.latest_post_columns(_posts(spark, tables_dir), ["account_id", "posted_at", "favorites"]) \
        .where(F.col("posted_at").isNotNull())
    return (snaps.groupBy("account_id", F.to_date("posted_at").alias("post_date"))
                 .agg(F.count(F.lit(1)).alias("n_posts"),
                      F.coalesce(F.sum("favorites"), F.lit(0)).cast("long").alias("total_favorites")))


DAILY_POST_COUNTS_SQL = f"""
WITH {_LATEST_CTE}
SELECT account_id, CAST(posted_at AS DATE) AS post_date, count(*) AS n_posts,
       CAST(coalesce(sum(favorites), 0) AS BIGINT) AS total_favorites
FROM latest WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""


def engagement_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean likes and reposts per post by hour of publication, across all accounts."""
    snaps = latest.latest_post_columns(_posts(spark, tables_dir), ["posted_at", "favorites", "retweets"]).where(
        F.col("posted_at").isNotNull() & F.col("favorites").isNotNull() & F.col("retweets").isNotNull())
    return (snaps.groupBy(hour_of("posted_at").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("favorites").alias("avg_favorites"),
                      F.avg("retweets").alias("avg_retweets")))


ENGAGEMENT_BY_HOUR_SQL = f"""
WITH {_LATEST_CTE}
SELECT CAST(hour(posted_at) AS INT) AS hour, count(*) AS n_posts,
       avg(favorites) AS avg_favorites, avg(retweets) AS avg_retweets
FROM latest WHERE posted_at IS NOT NULL AND favorites IS NOT NULL AND retweets IS NOT NULL
GROUP BY 1
"""


def posting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the longest silence between consecutive distinct posting times.

    One pass, skew-safe in two levels. Distinct times are windowed per (account, posting
    hour), so no task holds more than one hour of one account; each hour is folded into a
    summary (first and last time, count, its longest inner gap). A second window runs over
    the summaries, at most one row per account and hour, to add the gap from the previous
    active hour; the account's answer is the largest gap, ties going to the earliest start.
    """
    times = (_posts(spark, tables_dir).where(F.col("posted_at").isNotNull())
             .select("account_id", "posted_at", F.to_date("posted_at").alias("_day"),
                     hour_of("posted_at").alias("_hour"))
             .distinct())
    in_hour = Window.partitionBy("account_id", "_day", "_hour").orderBy("posted_at")
    gaps = times.withColumn("_prev", F.lag("posted_at").over(in_hour)) \
        .withColumn("_gap", seconds_between("_prev", "posted_at"))
    # (-gap, start) orders candidates: the smallest is the largest gap, earliest start.
    hours = (gaps.groupBy("account_id", "_day", "_hour")
                 .agg(F.min("posted_at").alias("_first"), F.max("posted_at").alias("_last"),
                      F.count(F.lit(1)).alias("_n"),
                      F.min(F.when(F.col("_prev").isNotNull(),
                                   F.struct((-F.col("_gap")).alias("neg_gap"), F.col("_prev").alias("start"))))
                       .alias("_inner")))
    across = Window.partitionBy("account_id").orderBy("_day", "_hour")
    prev_last = F.lag("_last").over(across)
    candidates = hours.withColumn("_across", F.when(prev_last.isNotNull(), F.struct(
        (-seconds_between(prev_last, F.col("_first"))).alias("neg_gap"), prev_last.alias("start"))))
    best = (candidates.groupBy("account_id")
                      .agg(F.sum("_n").alias("n_times"),
                           F.min(F.least(F.col("_inner"), F.col("_across"))).alias("_best")))
    return best.where(F.col("n_times") >= 2).select(
        "account_id", "n_times", (-F.col("_best.neg_gap")).alias("max_gap_seconds"),
        F.col("_best.start").alias("gap_start"))


POSTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT account_id, posted_at FROM posts WHERE posted_at IS NOT NULL),
g AS (SELECT account_id, posted_at,
             lead(posted_at) OVER (PARTITION BY account_id ORDER BY posted_at) AS nxt FROM t),
c AS (SELECT account_id, count(*) AS n_times FROM t GROUP BY 1),
r AS (SELECT account_id, posted_at AS gap_start,
             CAST((epoch_us(nxt) - epoch_us(posted_at)) // 1000000 AS BIGINT) AS gap,
             row_number() OVER (PARTITION BY account_id
                                ORDER BY epoch_us(nxt) - epoch_us(posted_at) DESC, posted_at) AS rn
      FROM g WHERE nxt IS NOT NULL)
SELECT c.account_id, c.n_times, r.gap AS max_gap_seconds, r.gap_start
FROM c JOIN r ON c.account_id = r.account_id AND r.rn = 1
"""


def crawl_latency(spark: SparkSession, tables_dir: str, late_after_days: int = 30) -> DataFrame:
    """Per account: distinct posts, largest and mean first-collection delay, and posts first
    collected more than ``late_after_days`` after posting."""
    posts = _posts(spark, tables_dir).where(F.col("posted_at").isNotNull())
    per_post = (posts.groupBy("account_id", "post_id")
                     .agg(F.min("collected_at").alias("_c"), F.min("posted_at").alias("_p"))
                     .withColumn("_delay", seconds_between("_p", "_c")))
    return (per_post.groupBy("account_id")
                    .agg(F.count(F.lit(1)).alias("n_posts"), F.max("_delay").alias("max_delay_seconds"),
                         F.count_if(F.col("_delay") > late_after_days * 86_400).alias("late_posts"),
                         F.avg("_delay").alias("avg_delay_seconds")))


CRAWL_LATENCY_SQL = """
WITH p AS (SELECT account_id, post_id,
                  CAST(trunc((epoch_us(min(collected_at)) - epoch_us(min(posted_at))) / 1000000) AS BIGINT) AS d
           FROM posts WHERE posted_at IS NOT NULL GROUP BY 1, 2)
SELECT account_id, count(*) AS n_posts, max(d) AS max_delay_seconds,
       count(*) FILTER (WHERE d > 2592000) AS late_posts, avg(d) AS avg_delay_seconds
FROM p GROUP BY 1
"""


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: distinct posts, first and last posting time, active days and mean likes."""
    snaps = latest.latest_post_columns(_posts(spark, tables_dir), ["account_id", "posted_at", "favorites"])
    return (snaps.groupBy("account_id")
                 .agg(F.count(F.lit(1)).alias("n_posts"),
                      F.min("posted_at").alias("first_posted_at"), F.max("posted_at").alias("last_posted_at"),
                      F.count_distinct(F.to_date("posted_at")).alias("active_days"),
                      F.avg("favorites").alias("avg_favorites")))


ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
WITH {_LATEST_CTE}
SELECT account_id, count(*) AS n_posts, min(posted_at) AS first_posted_at,
       max(posted_at) AS last_posted_at, count(DISTINCT CAST(posted_at AS DATE)) AS active_days,
       avg(favorites) AS avg_favorites
FROM latest GROUP BY 1
"""


def repost_share_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the share of distinct posts whose text starts exactly with 'RT '."""
    is_rt = F.coalesce(F.col("text").startswith("RT "), F.lit(False)).alias("_rt")
    snaps = latest.latest_post_columns(_posts(spark, tables_dir), ["account_id", is_rt])
    return (snaps.groupBy("account_id")
                 .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("_rt")).alias("n_reposts"))
                 .withColumn("repost_share", F.col("n_reposts") / F.col("n_posts")))


REPOST_SHARE_BY_ACCOUNT_SQL = f"""
WITH {_LATEST_CTE}
SELECT account_id, count(*) AS n_posts,
       count(*) FILTER (WHERE starts_with(text, 'RT ')) AS n_reposts,
       (count(*) FILTER (WHERE starts_with(text, 'RT ')))::DOUBLE / count(*) AS repost_share
FROM latest GROUP BY 1
"""


def engagement_growth_between_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of likes and reposts between the first and last collection of each post
    collected at two or more distinct times."""
    posts = _posts(spark, tables_dir)
    return (posts.groupBy("post_id")
                 .agg(F.count_distinct("collected_at").alias("n_collections"),
                      F.min("collected_at").alias("first_collected_at"),
                      F.max("collected_at").alias("last_collected_at"),
                      (F.max_by("favorites", "collected_at") - F.min_by("favorites", "collected_at"))
                      .alias("favorites_growth"),
                      (F.max_by("retweets", "collected_at") - F.min_by("retweets", "collected_at"))
                      .alias("retweets_growth"))
                 .where(F.col("n_collections") >= 2))


ENGAGEMENT_GROWTH_BETWEEN_CRAWLS_SQL = """
SELECT post_id, count(DISTINCT collected_at) AS n_collections,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at,
       arg_max_null(favorites, collected_at) - arg_min_null(favorites, collected_at) AS favorites_growth,
       arg_max_null(retweets, collected_at) - arg_min_null(retweets, collected_at) AS retweets_growth
FROM posts GROUP BY 1 HAVING count(DISTINCT collected_at) >= 2
"""


def posts_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posts row with its account's handle, type and subject, and the subject's name
    and office; unmatched lookups give nulls and no row is lost or added.

    accounts and subjects are unique on their keys, so the left joins keep the row count.
    Spark broadcasts them when their size allows and otherwise shuffles, with adaptive
    execution splitting the partition of the most active account.
    """
    posts = _posts(spark, tables_dir).select("post_id", "account_id", "posted_at", "favorites",
                                             "retweets", "collected_at")
    accounts = read_table(spark, tables_dir, "accounts").select("account_id", "handle", "account_type",
                                                                "subject_id")
    subjects = read_table(spark, tables_dir, "subjects").select("subject_id", "full_name", "office")
    return posts.join(accounts, "account_id", "left").join(subjects, "subject_id", "left").select(
        "post_id", "account_id", "posted_at", "favorites", "retweets", "collected_at",
        "handle", "account_type", "subject_id", "full_name", "office")


POSTS_ENRICHED_SQL = """
SELECT p.post_id, p.account_id, p.posted_at, p.favorites, p.retweets, p.collected_at,
       a.handle, a.account_type, a.subject_id, s.full_name, s.office
FROM posts p LEFT JOIN accounts a ON p.account_id = a.account_id
LEFT JOIN subjects s ON a.subject_id = s.subject_id
"""


def account_reach_vs_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account with an accounts row: followers beside the distinct posts and the mean
    likes and reposts of their latest collections (nulls left out of the means), and likes
    per thousand followers. Posts are aggregated per account before the account lookup."""
    snaps = latest.latest_post_columns(_posts(spark, tables_dir), ["account_id", "favorites", "retweets"])
    per_account = snaps.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                                  F.avg("favorites").alias("avg_favorites"),
                                                  F.avg("retweets").alias("avg_retweets"))
    accounts = read_table(spark, tables_dir, "accounts").select("account_id", "followers")
    return (accounts.join(per_account, "account_id")
                    .withColumn("favorites_per_1k_followers",
                                F.when(F.col("followers") > 0, F.col("avg_favorites") * 1000 / F.col("followers"))))


ACCOUNT_REACH_VS_ENGAGEMENT_SQL = f"""
WITH {_LATEST_CTE},
p AS (SELECT account_id, count(*) AS n_posts, avg(favorites) AS avg_favorites, avg(retweets) AS avg_retweets
      FROM latest GROUP BY 1)
SELECT a.account_id, a.followers, p.n_posts, p.avg_favorites, p.avg_retweets,
       CASE WHEN a.followers > 0 THEN p.avg_favorites * 1000 / a.followers END AS favorites_per_1k_followers
FROM accounts a JOIN p ON a.account_id = p.account_id
"""


def validate_posts_of(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """All posts rows with ``valid`` and the first failing rule as ``reason``."""
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    flagged = posts.join(known, "account_id", "left")
    reason = (F.when(F.col("posted_at").isNull(), F.lit("missing_posted_at"))
               .when(F.col("favorites").isNull() | F.col("retweets").isNull(), F.lit("missing_counts"))
               .when(F.col("_known").isNull(), F.lit("unknown_account")))
    return (flagged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
                   .drop("_known"))


VALIDATE_POSTS_SQL = """
SELECT post_id, collected_at, reason IS NULL AS valid, reason FROM (
  SELECT p.*, CASE WHEN p.posted_at IS NULL THEN 'missing_posted_at'
                   WHEN p.favorites IS NULL OR p.retweets IS NULL THEN 'missing_counts'
                   WHEN a.account_id IS NULL THEN 'unknown_account' END AS reason
  FROM posts p LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a ON p.account_id = a.account_id)
"""


# --- approximate distinct counts ---------------------------------------------------------

#: log2 of the HLL sketch size: 2^16 registers give a relative standard error near 0.4%, and
#: the sketch keeps exact coupon lists while the distinct count is small.
HLL_LG_K = 16


def _approx_distinct(c: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), HLL_LG_K))


def approx_distinct_accounts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts posting in each wall-clock hour.

    Each task builds one mergeable HLL sketch per hour, so only 24 sketches per task cross
    the shuffle however many rows and accounts there are.
    """
    posts = _posts(spark, tables_dir).where(F.col("posted_at").isNotNull())
    return (posts.groupBy(hour_of("posted_at").alias("hour"))
                 .agg(_approx_distinct("account_id").alias("n_accounts")))


def approx_distinct_posts_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct post_ids per account, repeats and re-collections
    notwithstanding; the most active account costs two sketches per task, not a hot task.

    A small sketch counts exactly unless two ids meet in it, which makes it one too low. A second
    sketch over salted ids would have to fail on the same account, so the greater count is taken.
    """
    posts = _posts(spark, tables_dir).withColumn("_salted", F.concat("post_id", F.lit("#")))
    counts = posts.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_rows"), _approx_distinct("post_id").alias("_a"),
                                             _approx_distinct("_salted").alias("_b"))
    return counts.select("account_id", "n_rows", F.when(F.col("_a") < 200, F.greatest("_a", "_b")).otherwise(F.col("_a")).alias("n_posts"))


def ranked_by_favorites(posts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most-liked latest snapshots of each account, without their text. A partial group
    limit before the shuffle keeps the busiest account cheap."""
    snaps = latest.latest_post_columns(posts, ["account_id", "favorites", "posted_at"]) \
        .where(F.col("favorites").isNotNull())
    w = Window.partitionBy("account_id").orderBy(F.col("favorites").desc(),
                                                 F.col("post_id").try_cast("decimal(38,0)").asc(), F.col("post_id").asc())
    return snaps.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_posts_by_favorites(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-liked latest snapshots of each account; ties go to the smaller numeric
    post_id.

    Narrow columns are ranked and stored once; the text is then fetched for the ranked rows only,
    a join whose small side has at most ``k`` rows per account.
    """
    posts = _posts(spark, tables_dir)
    checkpoint_root(spark)
    top = ranked_by_favorites(posts, k).checkpoint()
    keys = ["post_id", "collected_at"]
    texts = join_small(posts.select(*keys, "text"), top.select(*keys), keys, "left_semi").dropDuplicates(keys)
    return (top.join(texts, ["post_id", "collected_at"], "left")
               .select("account_id", "rank", "post_id", "favorites", "posted_at", "text"))


TOP_POSTS_BY_FAVORITES_SQL = f"""
WITH {_LATEST_CTE}
SELECT * FROM (
  SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id
                          ORDER BY favorites DESC, CAST(post_id AS HUGEINT)) AS INT) AS rank,
         post_id, favorites, posted_at, text
  FROM latest WHERE favorites IS NOT NULL) WHERE rank <= 10
"""


def validate_posts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flag every posts row; write valid rows to the clean table ``<output_dir>/validated/valid=true``
    and invalid ones, with their reason, to the quarantine ``<output_dir>/validated/valid=false``,
    in one pass; return (post_id, collected_at, valid, reason)
    read back from the two written tables."""
    out = output_dir or work_dir(spark, "validated-posts")
    flagged = validate_posts_of(_posts(spark, tables_dir), read_table(spark, tables_dir, "accounts"))
    clean, quarantine = split_and_write(flagged, f"{out}/validated")
    return (clean.select("post_id", "collected_at", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
                 .unionByName(quarantine.select("post_id", "collected_at", F.lit(False).alias("valid"), "reason")))


def repost_engagement_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, mean likes of reposts (text beginning with 'RT ') against those of original posts, each post counted
    once from its latest collection; posts without a like count there are left out."""
    repost = F.coalesce(F.startswith("text", F.lit("RT ")), F.lit(False)).alias("repost")
    posts = latest.latest_post_columns(_posts(spark, tables_dir), ["account_id", "favorites", repost]).where(F.col("favorites").isNotNull())
    is_repost = F.col("repost")
    sides = posts.groupBy("account_id").agg(
        F.count_if(is_repost).alias("n_reposts"), F.count_if(~is_repost).alias("n_originals"),
        F.avg(F.when(is_repost, F.col("favorites"))).alias("avg_repost_favorites"), F.avg(F.when(~is_repost, F.col("favorites"))).alias("avg_original_favorites"))
    return sides.withColumn("gap", F.col("avg_repost_favorites") - F.col("avg_original_favorites"))


REPOST_ENGAGEMENT_GAP_SQL = """
WITH p AS (SELECT DISTINCT post_id, account_id, favorites, coalesce(text, '') LIKE 'RT %' AS repost
           FROM (SELECT *, rank() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS r FROM posts)
           WHERE r = 1 AND favorites IS NOT NULL)
SELECT account_id, count(*) FILTER (repost) AS n_reposts, count(*) FILTER (NOT repost) AS n_originals,
       avg(favorites) FILTER (repost) AS avg_repost_favorites, avg(favorites) FILTER (NOT repost) AS avg_original_favorites,
       avg(favorites) FILTER (repost) - avg(favorites) FILTER (NOT repost) AS gap
FROM p GROUP BY 1
"""
