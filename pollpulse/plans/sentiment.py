"""Lexicon sentiment analyses of posts.

Scoring (see :mod:`pollpulse.operators.sentiment`) is a per-row expression: the word lists
are loaded once per job, embedded in the plan as hash sets, and shipped to every task with
it. Engagement aggregates then run as ordinary grouped aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions.dates import hour_of, month_of
from pollpulse.functions.numbers import half_up_cents
from pollpulse.functions.text import non_empty_tokens_of
from pollpulse.operators import latest
from pollpulse.operators import sentiment as scoring
from pollpulse.operators.joins import join_small
from pollpulse.operators.sentiment import (
    WordSets, classify, lexicon_entries, load_word_sets, score_phrases, score_posts, sql_string,
)
from pollpulse.operators.staging import accepted, missing_counts, missing_reason, rejected, stage_scored_posts
from pollpulse.session import table_path, work_dir
from pollpulse.sources.lexicon import read_lexicon
from pollpulse.sources.tables import read_table
from pollpulse.sources.versioned import path_fingerprint


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "opinion_words")


_WORD_SETS: dict[tuple, WordSets | None] = {}


def table_word_sets(spark: SparkSession, tables_dir: str) -> tuple[WordSets | None, DataFrame]:
    """The opinion_words table of ``tables_dir`` and its word sets (None when too large to
    embed). The sets are loaded once per session and table version: the cache key holds
    the names, sizes and modification times of the table's files."""
    lexicon = _lexicon(spark, tables_dir)
    key = (spark.sparkContext.applicationId, table_path(tables_dir, "opinion_words"),
           path_fingerprint(spark, table_path(tables_dir, "opinion_words")), scoring.DEFAULT_MAX_INLINE_WORDS)
    if key not in _WORD_SETS:
        _WORD_SETS[key] = load_word_sets(lexicon)
    return _WORD_SETS[key], lexicon


def table_scorer(spark: SparkSession, tables_dir: str) -> WordSets | DataFrame:
    """The word lists as hash sets when they are small enough, else the lexicon table."""
    sets, lexicon = table_word_sets(spark, tables_dir)
    return sets if sets is not None else lexicon


def _scored_snapshots(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Latest collection of every post with its class, keeping ``columns``.

    Rows are scored before the de-duplicating shuffle, so only narrow columns cross it.
    """
    scored = score_posts(_posts(spark, tables_dir), table_scorer(spark, tables_dir))
    return latest.latest_post_columns(scored, [*columns, "positive_hits", "negative_hits", "sentiment"])


# --- scoring -----------------------------------------------------------------------------

def post_sentiment(spark: SparkSession, tables_dir: str,
                   word_lists: tuple[str, str] | None = None) -> DataFrame:
    """Hit counts and class for every distinct (post_id, collected_at).

    The word lists come from the opinion_words table, or from ``word_lists``, a pair of
    (positive, negative) word-list files with one entry per line.
    """
    if word_lists is not None:
        lexicon = read_lexicon(spark, *word_lists)
        sets = load_word_sets(lexicon)
        scorer = sets if sets is not None else lexicon
    else:
        scorer = table_scorer(spark, tables_dir)
    # Copies of a (post_id, collected_at) are identical, so scoring before de-duplicating
    # gives the same rows and keeps the text out of the shuffle.
    scored = score_posts(_posts(spark, tables_dir), scorer)
    return scored.select("post_id", "collected_at", "positive_hits", "negative_hits", "sentiment").distinct()


def post_phrase_sentiment_of(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """:func:`post_sentiment` for an opinion list that also holds phrases of several words."""
    return score_phrases(posts, lexicon, ["post_id", "collected_at"])


def word_like_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, how the likes of posts with it compare with their accounts' usual likes: ``n_posts``, ``n_accounts``
    and ``lift``, the mean of each post's likes over its account's mean.

    Posts are reduced to likes and distinct words before the de-duplicating exchange. Likes are made relative before they
    are spread over words, and counted per word and account first, so neither a busy account nor a common word fills a task.
    """
    posts = latest.latest_post_columns(_posts(spark, tables_dir), [
        "account_id", F.col("favorites").alias("likes"), F.array_distinct(non_empty_tokens_of("text")).alias("words")])
    path = work_dir(spark, "post-words")  # read for the accounts' means and for the words
    posts.where(F.col("likes").isNotNull()).write.parquet(path)
    posts = spark.read.parquet(path)
    usual = posts.groupBy("account_id").agg(F.avg("likes").alias("usual")).where("usual > 0")
    relative = join_small(posts, usual, ["account_id"]).select("account_id", (F.col("likes") / F.col("usual")).alias("relative"), F.explode("words").alias("word"))
    return (relative.groupBy("word", "account_id").agg(F.count(F.lit(1)).alias("n"), F.sum("relative").alias("total"))
            .groupBy("word").agg(F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_accounts"), (F.sum("total") / F.sum("n")).alias("lift")))


#: Lexicon hits in SQL: distinct tokens of the lower-cased text split at single spaces that
#: equal a stored entry of the polarity. Used by every SQL statement of a sentiment result below.
_SCORED_CTE = """pos AS (SELECT DISTINCT word FROM opinion_words WHERE polarity = 1),
neg AS (SELECT DISTINCT word FROM opinion_words WHERE polarity = -1),
toks AS (SELECT DISTINCT rid, t FROM (
           SELECT rid, unnest(string_split(lower(text), ' ')) AS t FROM src WHERE text IS NOT NULL)),
hits AS (SELECT rid,
                count(*) FILTER (WHERE t IN (SELECT word FROM pos)) AS ph,
                count(*) FILTER (WHERE t IN (SELECT word FROM neg)) AS nh
         FROM toks GROUP BY rid),
scored AS (SELECT src.*, coalesce(ph, 0) AS positive_hits, coalesce(nh, 0) AS negative_hits,
                  CAST(CASE WHEN coalesce(ph, 0) > coalesce(nh, 0) THEN 1
                            WHEN coalesce(ph, 0) < coalesce(nh, 0) THEN -1 ELSE 0 END AS INT) AS sentiment
           FROM src LEFT JOIN hits USING (rid))"""

_ALL_ROWS_SRC = "src AS (SELECT *, row_number() OVER () AS rid FROM posts)"
_LATEST_SRC = """src AS (SELECT * EXCLUDE (rn), row_number() OVER () AS rid FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) AS rn FROM posts)
  WHERE rn = 1)"""

POST_SENTIMENT_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () AS rid FROM (
               SELECT DISTINCT ON (post_id, collected_at) * FROM posts)),
{_SCORED_CTE}
SELECT post_id, collected_at, positive_hits, negative_hits, sentiment FROM scored
"""


# --- engagement per class ----------------------------------------------------------------

def engagement_by_class_of(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Post count, totals and half-up rounded means of favorites and retweets per ``keys``."""
    agg = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_posts"),
                                    F.sum("favorites").alias("total_favorites"),
                                    F.sum("retweets").alias("total_retweets"))
    return agg.select(*keys, "n_posts",
                      F.col("total_favorites").cast("long").alias("total_favorites"),
                      half_up_cents("total_favorites", "n_posts").alias("avg_favorites"),
                      F.col("total_retweets").cast("long").alias("total_retweets"),
                      half_up_cents("total_retweets", "n_posts").alias("avg_retweets"))


def staged_engagement(spark: SparkSession, tables_dir: str, source: DataFrame, *, name: str,
                      quarantine_path: str | None, scored: bool = False) -> DataFrame:
    """Score ``source`` once into a staged table and quarantine its rejected rows.

    The quarantine is the staged table's rejected partition; with ``quarantine_path`` the
    rejected rows (a small share) are also copied there.
    """
    staged = stage_scored_posts(source, None if scored else table_scorer(spark, tables_dir),
                                work_dir(spark, f"{name}-staged"), narrow=["account_id", "favorites", "retweets"],
                                score=not scored)
    if quarantine_path:
        rejected(staged, source.columns).write.mode("errorifexists").parquet(quarantine_path)
    return accepted(staged)


def sentiment_engagement(spark: SparkSession, tables_dir: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Per account and (correctly labelled) class: posts, totals and means of engagement.

    Every row with both counts counts, including repeats; rows with a missing count are
    quarantined with the reason (see :func:`staged_engagement`).
    """
    rows = staged_engagement(spark, tables_dir, _posts(spark, tables_dir), name="sentiment-engagement",
                             quarantine_path=quarantine_path)
    return engagement_by_class_of(rows, ["account_id", "sentiment"])


def sentiment_engagement_swapped(spark: SparkSession, tables_dir: str,
                                 quarantine_path: str | None = None) -> DataFrame:
    """As :func:`sentiment_engagement`, with the class comparing the hit counts the other
    way round, for comparison with figures published with the labels exchanged."""
    rows = staged_engagement(spark, tables_dir, _posts(spark, tables_dir), name="sentiment-engagement-swapped",
                             quarantine_path=quarantine_path)
    rows = rows.withColumn("sentiment", classify(F.col("negative_hits"), F.col("positive_hits")))
    return engagement_by_class_of(rows, ["account_id", "sentiment"])


def sentiment_engagement_latest(spark: SparkSession, tables_dir: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """As :func:`sentiment_engagement`, counting each post once from its latest collection."""
    # Only rows for the quarantine carry their text through the de-duplicating exchange.
    snaps = _scored_snapshots(spark, tables_dir, ["account_id", "favorites", "retweets", "posted_at",
                                                  F.when(missing_counts(), F.col("text")).alias("text")])
    rows = staged_engagement(spark, tables_dir, snaps, name="sentiment-engagement-latest",
                             quarantine_path=quarantine_path, scored=True)
    return engagement_by_class_of(rows, ["account_id", "sentiment"])


def _engagement_sql(src: str, swap: bool = False) -> str:
    cls = "sentiment" if not swap else "-sentiment"
    return f"""
WITH {src},
{_SCORED_CTE}
SELECT account_id, CAST({cls} AS INT) AS sentiment, count(*) AS n_posts,
       CAST(sum(favorites) AS BIGINT) AS total_favorites,
       ((200 * sum(favorites) + count(*)) // (2 * count(*))) / 100 AS avg_favorites,
       CAST(sum(retweets) AS BIGINT) AS total_retweets,
       ((200 * sum(retweets) + count(*)) // (2 * count(*))) / 100 AS avg_retweets
FROM scored WHERE favorites IS NOT NULL AND retweets IS NOT NULL GROUP BY 1, 2
"""


SENTIMENT_ENGAGEMENT_SQL = _engagement_sql(_ALL_ROWS_SRC)
SENTIMENT_ENGAGEMENT_SWAPPED_SQL = _engagement_sql(_ALL_ROWS_SRC, swap=True)
SENTIMENT_ENGAGEMENT_LATEST_SQL = _engagement_sql(_LATEST_SRC)


def account_sentiment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and calendar quarter of posting: distinct posts, the positive and negative
    shares, and their change from the account's previous active quarter.

    The window runs over the per-quarter aggregate, one row per account and quarter.
    """
    snaps = _scored_snapshots(spark, tables_dir, ["account_id", "posted_at"]).where(F.col("posted_at").isNotNull())
    quarter = F.concat(F.year("posted_at").cast("string"), F.lit("-Q"), F.quarter("posted_at").cast("string"))
    s = F.col("sentiment")
    per_quarter = (snaps.groupBy("account_id", quarter.alias("quarter"))
                        .agg(F.count(F.lit(1)).alias("n_posts"),
                             (F.count_if(s == 1) / F.count(F.lit(1))).alias("share_positive"),
                             (F.count_if(s == -1) / F.count(F.lit(1))).alias("share_negative")))
    w = Window.partitionBy("account_id").orderBy("quarter")
    return per_quarter.select(
        "account_id", "quarter", "n_posts", "share_positive", "share_negative",
        F.lag("quarter").over(w).alias("previous_quarter"),
        (F.col("share_positive") - F.lag("share_positive").over(w)).alias("positive_change"),
        (F.col("share_negative") - F.lag("share_negative").over(w)).alias("negative_change"))


ACCOUNT_SENTIMENT_DRIFT_SQL = f"""
WITH {_LATEST_SRC},
{_SCORED_CTE},
q AS (SELECT account_id, CAST(year(posted_at) AS VARCHAR) || '-Q' || CAST(quarter(posted_at) AS VARCHAR) AS quarter,
             count(*) AS n_posts,
             (count(*) FILTER (WHERE sentiment = 1))::DOUBLE / count(*) AS share_positive,
             (count(*) FILTER (WHERE sentiment = -1))::DOUBLE / count(*) AS share_negative
      FROM scored WHERE posted_at IS NOT NULL GROUP BY 1, 2)
SELECT account_id, quarter, n_posts, share_positive, share_negative,
       lag(quarter) OVER w AS previous_quarter,
       share_positive - lag(share_positive) OVER w AS positive_change,
       share_negative - lag(share_negative) OVER w AS negative_change
FROM q WINDOW w AS (PARTITION BY account_id ORDER BY quarter)
"""


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour of day and class, over every row with a posting time."""
    posts = _posts(spark, tables_dir).where(F.col("posted_at").isNotNull())
    return (score_posts(posts, table_scorer(spark, tables_dir))
            .groupBy(hour_of("posted_at").alias("hour"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n_posts"))
            .orderBy("hour", "sentiment"))


SENTIMENT_BY_HOUR_SQL = f"""
WITH {_ALL_ROWS_SRC},
{_SCORED_CTE}
SELECT CAST(hour(posted_at) AS INT) AS hour, sentiment, count(*) AS n_posts
FROM scored WHERE posted_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def sentiment_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shares of positive, negative and neutral posts per account."""
    snaps = _scored_snapshots(spark, tables_dir, ["account_id", "posted_at"]).where(F.col("posted_at").isNotNull())
    s = F.col("sentiment")
    return (snaps.groupBy("account_id", month_of("posted_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(s == 1).alias("_p"),
                 F.count_if(s == -1).alias("_n"), F.count_if(s == 0).alias("_z"))
            .select("account_id", "month", "n_posts",
                    (F.col("_p") / F.col("n_posts")).alias("share_positive"),
                    (F.col("_n") / F.col("n_posts")).alias("share_negative"),
                    (F.col("_z") / F.col("n_posts")).alias("share_neutral")))


SENTIMENT_SHARE_MONTHLY_SQL = f"""
WITH {_LATEST_SRC},
{_SCORED_CTE}
SELECT account_id, strftime(posted_at, '%Y-%m') AS month, count(*) AS n_posts,
       (count(*) FILTER (WHERE sentiment = 1))::DOUBLE / count(*) AS share_positive,
       (count(*) FILTER (WHERE sentiment = -1))::DOUBLE / count(*) AS share_negative,
       (count(*) FILTER (WHERE sentiment = 0))::DOUBLE / count(*) AS share_neutral
FROM scored WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""


def top_posts_by_sentiment(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-liked latest snapshots per class; ties go to the smaller numeric post_id.

    The rank filter is planned with a partial group limit before the shuffle, so each task
    sends at most ``k`` rows per class and the three classes never become hot partitions.
    """
    scored = _scored_snapshots(spark, tables_dir, ["account_id", "favorites"]).where(F.col("favorites").isNotNull())
    w = Window.partitionBy("sentiment").orderBy(F.col("favorites").desc(),
                                                F.col("post_id").try_cast("decimal(38,0)").asc(), F.col("post_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("sentiment", "rank", "post_id", "account_id", "favorites"))


TOP_POSTS_BY_SENTIMENT_SQL = f"""
WITH {_LATEST_SRC},
{_SCORED_CTE}
SELECT * FROM (
  SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment
                         ORDER BY favorites DESC, CAST(post_id AS HUGEINT)) AS INT) AS rank,
         post_id, account_id, favorites
  FROM scored WHERE favorites IS NOT NULL) WHERE rank <= 10
"""


def approx_favorites_quantiles_by_sentiment(spark: SparkSession, tables_dir: str,
                                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per class.

    ``percentile_approx`` merges per-task quantile summaries, so even a class holding most
    posts is summarised without gathering its rows; rank error is at most n / accuracy.
    """
    snaps = _scored_snapshots(spark, tables_dir, ["favorites"]).where(F.col("favorites").isNotNull())
    q = F.percentile_approx("favorites", [0.5, 0.9, 0.99], accuracy)
    return (snaps.groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
            .select("sentiment", "n_posts", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def sampled_sentiment_shares(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                             seed: int | None = None) -> DataFrame:
    """Class shares estimated from a Bernoulli sample keeping each row with ``fraction``."""
    sample = _posts(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    per_class = (score_posts(sample, table_scorer(spark, tables_dir))
                 .groupBy("sentiment").agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy()  # over at most three rows, one per class
    return per_class.select("sentiment", F.sum("_k").over(w).cast("long").alias("sample_rows"),
                            (F.col("_k") / F.sum("_k").over(w)).alias("share"))


def favorites_sentiment_regression(spark: SparkSession, tables_dir: str,
                                   min_posts: int = 30) -> DataFrame:
    """Per account with at least ``min_posts`` posts with likes: least squares of
    ln(1 + favorites) on class indicators, neutral as baseline.

    With indicator regressors the fit has a closed form: the intercept is the neutral mean of
    the log likes and each coefficient is its class mean minus the neutral mean, so the fit is
    one grouped aggregate.
    """
    snaps = _scored_snapshots(spark, tables_dir, ["account_id", "favorites"]).where(F.col("favorites").isNotNull())
    y = F.log1p(F.col("favorites").cast("double"))
    s = F.col("sentiment")
    stats = (snaps.groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("n_posts"), F.avg(F.when(s == 0, y)).alias("_m0"),
                  F.avg(F.when(s == 1, y)).alias("_m1"), F.avg(F.when(s == -1, y)).alias("_mm1"))
             .where(F.col("n_posts") >= min_posts))
    base = F.col("_m0")
    return stats.select("account_id", "n_posts", base.alias("intercept"),
                        F.when(base.isNotNull(), F.col("_m1") - base).alias("coef_positive"),
                        F.when(base.isNotNull(), F.col("_mm1") - base).alias("coef_negative"))


FAVORITES_SENTIMENT_REGRESSION_SQL = f"""
WITH {_LATEST_SRC},
{_SCORED_CTE}
SELECT account_id, count(*) AS n_posts,
       avg(ln(1 + favorites)) FILTER (WHERE sentiment = 0) AS intercept,
       avg(ln(1 + favorites)) FILTER (WHERE sentiment = 1)
         - avg(ln(1 + favorites)) FILTER (WHERE sentiment = 0) AS coef_positive,
       avg(ln(1 + favorites)) FILTER (WHERE sentiment = -1)
         - avg(ln(1 + favorites)) FILTER (WHERE sentiment = 0) AS coef_negative
FROM scored WHERE favorites IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
"""


# --- tokens and the word lists -----------------------------------------------------------

def post_tokens(posts: DataFrame, keys: list[str], keep: Column | None = None) -> DataFrame:
    """Distinct (``keys``, token) rows over every token of the post text, optionally only the
    tokens satisfying ``keep`` (an expression on the ``token`` column).

    The split text is exploded and filtered in generated code, and the de-duplication is
    partial on the map side before its exchange, so copies of a post collapse early.
    """
    rows = posts.select(*keys, F.explode(F.split(F.lower(F.col("text")), " ", -1)).alias("token"))
    if keep is not None:
        rows = rows.where(keep)
    return rows.distinct()


def _in_words(words: tuple[str, ...]) -> Column:
    return F.expr(f"token IN ({', '.join(sql_string(w) for w in words)})") if words else F.lit(False)


def _is_mention() -> Column:
    """A token that starts with '@' and has at least one more character."""
    return F.col("token").startswith("@") & (F.length("token") >= 2)


def lexicon_word_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every distinct (word, polarity), the number of distinct posts using the word.

    When the lists fit in the plan, exploded tokens are filtered against them as a hash set
    before the exchange, so only matching tokens reach the shuffle.
    """
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    sets, lexicon = table_word_sets(spark, tables_dir)
    entries = lexicon_entries(lexicon)
    if sets is not None:
        usage = post_tokens(posts, ["post_id"], _in_words(sets.all_words()))
    else:
        words = entries.select(F.col("word").alias("token")).distinct()
        usage = post_tokens(posts, ["post_id"]).join(words, "token", "left_semi")
    counts = usage.groupBy("token").agg(F.count(F.lit(1)).alias("n_posts"))
    return (entries.join(counts, entries["word"] == counts["token"], "left")
                   .select("word", "polarity", F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts")))


LEXICON_WORD_USAGE_SQL = """
WITH e AS (SELECT DISTINCT word, polarity FROM opinion_words WHERE word IS NOT NULL AND polarity IN (1, -1)),
t AS (SELECT DISTINCT post_id, unnest(string_split(lower(text), ' ')) AS token FROM posts WHERE text IS NOT NULL),
c AS (SELECT token, count(DISTINCT post_id) AS n FROM t GROUP BY 1)
SELECT e.word, e.polarity, coalesce(c.n, 0) AS n_posts FROM e LEFT JOIN c ON e.word = c.token
"""


def top_lexicon_words_by_account(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each account's ``k`` opinion words used by the most distinct posts; ties go to the
    word in binary order. polarity is 0 for a word in both lists."""
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    sets, lexicon = table_word_sets(spark, tables_dir)
    entries = lexicon_entries(lexicon)
    polarity = (entries.groupBy(F.col("word").alias("token"))
                       .agg(F.when(F.count_distinct("polarity") > 1, F.lit(0))
                             .otherwise(F.first("polarity")).cast("int").alias("polarity")))
    pairs = post_tokens(posts, ["account_id", "post_id"], _in_words(sets.all_words()) if sets is not None else None)
    if sets is None:
        pairs = pairs.join(polarity.select("token"), "token", "left_semi")
    counts = pairs.groupBy("account_id", "token").agg(F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("account_id").orderBy(F.col("n_posts").desc(), F.col("token").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .join(polarity, "token")
                  .select("account_id", "rank", F.col("token").alias("word"), "polarity", "n_posts"))


TOP_LEXICON_WORDS_BY_ACCOUNT_SQL = """
WITH e AS (SELECT word, CAST(CASE WHEN count(DISTINCT polarity) > 1 THEN 0 ELSE min(polarity) END AS INT) AS polarity
           FROM opinion_words WHERE polarity IN (1, -1) GROUP BY 1),
t AS (SELECT DISTINCT account_id, post_id, unnest(string_split(lower(text), ' ')) AS token
      FROM posts WHERE text IS NOT NULL),
c AS (SELECT account_id, token, count(DISTINCT post_id) AS n_posts FROM t
      WHERE token IN (SELECT word FROM e) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY n_posts DESC, token) AS INT) AS rank FROM c)
SELECT r.account_id, r.rank, r.token AS word, e.polarity, r.n_posts FROM r JOIN e ON r.token = e.word
WHERE r.rank <= 10
"""


def frequent_unmatched_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` non-empty tokens in no word list that occur in the most distinct posts.

    Each post's distinct texts are gathered with map-side de-duplication, so that copies cost
    nothing and no (post, token) pair is exchanged. Word-list tokens are dropped before that exchange when the lists fit
    in the plan (otherwise by an anti-join on the per-token counts), per-token counts are
    aggregated partially, and the top-k keeps ``k`` rows per task before merging.
    """
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    sets, lexicon = table_word_sets(spark, tables_dir)
    keep = F.col("token") != F.lit("")
    if sets is not None:
        keep = keep & ~_in_words(sets.all_words())
    texts = posts.groupBy("post_id").agg(F.collect_set("text").alias("texts"))
    tokens = F.array_distinct(F.flatten(F.transform("texts", lambda t: F.split(F.lower(t), " "))))
    counts = texts.select(F.explode(tokens).alias("token")).where(keep).groupBy("token").agg(F.count(F.lit(1)).alias("n_posts"))
    if sets is None:
        words = lexicon_entries(lexicon).select(F.col("word").alias("token"))
        counts = counts.join(words, "token", "left_anti")
    return _ranked(counts, "token", k)


def _ranked(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Global top ``k`` by n_posts descending, then ``key`` ascending, with a 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered operator: each task keeps its own top ``k``
    and only those rows are merged, so the ranking never sorts the full count table.
    """
    top = counts.orderBy(F.col("n_posts").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("n_posts").desc(), F.col(key).asc())  # over the k kept rows only
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "n_posts")


FREQUENT_UNMATCHED_TOKENS_SQL = """
WITH t AS (SELECT DISTINCT post_id, unnest(string_split(lower(text), ' ')) AS token FROM posts WHERE text IS NOT NULL),
c AS (SELECT token, count(DISTINCT post_id) AS n_posts FROM t
      WHERE token <> '' AND token NOT IN (SELECT word FROM opinion_words WHERE word IS NOT NULL AND polarity IN (1, -1))
      GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, token) AS INT) AS rank, token, n_posts
FROM c ORDER BY n_posts DESC, token LIMIT 100
"""


def top_mentions(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` '@' mentions (whole tokens) found in the most distinct posts."""
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    counts = (post_tokens(posts, ["post_id"], _is_mention())
              .withColumnRenamed("token", "mention")
              .groupBy("mention").agg(F.count(F.lit(1)).alias("n_posts")))
    return _ranked(counts, "mention", k)


TOP_MENTIONS_SQL = """
WITH t AS (SELECT DISTINCT post_id, unnest(string_split(lower(text), ' ')) AS token FROM posts WHERE text IS NOT NULL),
c AS (SELECT token AS mention, count(DISTINCT post_id) AS n_posts FROM t
      WHERE starts_with(token, '@') AND length(token) >= 2 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, mention) AS INT) AS rank, mention, n_posts
FROM c ORDER BY n_posts DESC, mention LIMIT 50
"""


def mention_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting account and mentioned handle (a whole '@' token, lower-cased), the number
    of distinct posts of the account that mention it.

    Only mention tokens are exploded, and (account, post, mention) triples are de-duplicated
    map-side before the exchange, so the busiest account costs partial rows per task.
    """
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    triples = post_tokens(posts, ["account_id", "post_id"], _is_mention()).withColumnRenamed("token", "mention")
    return triples.groupBy("account_id", "mention").agg(F.count(F.lit(1)).alias("n_posts"))


MENTION_NETWORK_SQL = """
WITH t AS (SELECT DISTINCT account_id, post_id, unnest(string_split(lower(text), ' ')) AS mention
           FROM posts WHERE text IS NOT NULL)
SELECT account_id, mention, count(*) AS n_posts FROM t
WHERE starts_with(mention, '@') AND length(mention) >= 2 GROUP BY 1, 2
"""


def approx_top_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens over all rows, with their counts.

    Counts are exact: a grouped count with map-side combining ships one partial count per
    distinct token and task, which is cheaper than any sketch that must stay within the
    stated error, and the counts meet every error bound trivially.
    """
    tokens = _posts(spark, tables_dir).select(F.explode(F.split(F.lower("text"), " ", -1)).alias("token")) \
        .where(F.col("token") != F.lit(""))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("token").asc()).limit(k)


def lexicon_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list entries that repeat, sit in both lists, or are not clean lower-case words."""
    lexicon = _lexicon(spark, tables_dir)
    w = F.col("word")
    cleaned = F.regexp_replace(F.lower(w), r"^\s+|\s+$", "")
    needs = (w == F.lit("")) | (w != cleaned)
    return (lexicon.groupBy("word")
                   .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("polarity") == 1).alias("n_positive"),
                        F.count_if(F.col("polarity") == -1).alias("n_negative"))
                   .withColumn("needs_cleaning", needs)
                   .where((F.col("_n") > 1) | F.col("needs_cleaning"))
                   .select("word", "n_positive", "n_negative", "needs_cleaning"))


LEXICON_CONFLICTS_SQL = r"""
SELECT word, count(*) FILTER (WHERE polarity = 1) AS n_positive,
       count(*) FILTER (WHERE polarity = -1) AS n_negative,
       (word = '' OR word <> regexp_replace(lower(word), '^\s+|\s+$', '', 'g')) AS needs_cleaning
FROM opinion_words GROUP BY word
HAVING count(*) > 1 OR word = '' OR word <> regexp_replace(lower(word), '^\s+|\s+$', '', 'g')
"""
