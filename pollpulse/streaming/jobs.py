"""Streaming jobs over folders of arriving parquet files.

Every job reads its source folder with ``readStream`` (new files are picked up as they land),
keeps its progress and state in a checkpoint folder, and publishes results to a change log
(see :class:`pollpulse.sources.versioned.ChangeLog`) from ``foreachBatch``. A micro-batch is known by
its stream and number, so one replayed after a failure is applied once, and restarts neither
lose nor double-count rows.

Posts by account and hour are a stateful streaming aggregation in ``update`` mode with no watermark, so
rows arriving arbitrarily late still update their group. Totals by sentiment score each micro-batch and add it to the
published totals, since long word lists are joined, which a streaming aggregation does not allow. Upserts (latest post collection, latest poll version) append the rows that
arrive, and readers take the latest per key. Either way publishing costs the size of the
change, not of the table. A table of running totals belongs to one checkpoint folder, since a
new stream counts from zero; upserts may go on with a new one. ``run`` returns once the data present at start is processed
(``availableNow``); ``continuous=True`` keeps the query running instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pollpulse.functions.dates import hour_of, instant_as_wall_clock, wall_clock_as_instant
from pollpulse.functions.numbers import half_up_cents
from pollpulse.operators.sentiment import WordSets, load_word_sets, score_posts
from pollpulse.plans.storage import POLL_KEY, POST_KEY, poll_order, post_order
from pollpulse.sources.tables import POLLS_SCHEMA, POSTS_SCHEMA
from pollpulse.sources.versioned import ChangeLog, stream_id

HOUR_COUNTS_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("hour", T.IntegerType()),
                                   T.StructField("n_posts", T.LongType())])
ENGAGEMENT_TOTALS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("sentiment", T.IntegerType()),
    T.StructField("n_posts", T.LongType()), T.StructField("total_favorites", T.LongType()),
    T.StructField("total_retweets", T.LongType())])
DAILY_SENTIMENT_SCHEMA = T.StructType([T.StructField("post_date", T.DateType()),
                                       T.StructField("sentiment", T.IntegerType()),
                                       T.StructField("n_posts", T.LongType())])
WINDOW_COUNTS_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()),
                                     T.StructField("window_start", T.TimestampNTZType()),
                                     T.StructField("window_end", T.TimestampNTZType()),
                                     T.StructField("n_posts", T.LongType())])


#: Files taken into one micro-batch at most; bounds the work of a batch after a backlog.
MAX_FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the parquet files of ``source_dir`` as they arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, continuous: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(availableNow=True)
    return writer.start()


def _finish(queries: list[StreamingQuery], continuous: bool) -> None:
    if not continuous:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))


def _append_changes(log: ChangeLog, stream: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, stream, batch_id)
    return publish


def _claimed_stream(log: ChangeLog, checkpoint_dir: str) -> str:
    stream = stream_id(log.spark, checkpoint_dir)
    log.claim(stream)
    return stream


def _add_scored(log: ChangeLog, checkpoint_dir: str, lexicon: DataFrame | WordSets, totals: Callable[[DataFrame], DataFrame]):
    """Score each micro-batch as a batch job does, whatever the length of the word lists, and add its ``totals`` to
    those that the log holds for the same keys."""
    stream = _claimed_stream(log, checkpoint_dir)
    scorer = lexicon if isinstance(lexicon, WordSets) else load_word_sets(lexicon) or lexicon
    counts = [f.name for f in log.schema.fields if f.name not in log.keys]

    def publish(batch: DataFrame, batch_id: int) -> None:
        if log.is_applied(stream, batch_id):
            return
        new, old = totals(score_posts(batch, scorer)).alias("new"), log.read().alias("old")
        same_group = reduce(and_, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in log.keys])
        log.append(new.join(old, same_group, "left").select(
            *[f"new.{k}" for k in log.keys], *[(F.col(f"new.{c}") + F.coalesce(f"old.{c}", F.lit(0))).alias(c) for c in counts]), stream, batch_id)
    return publish


def stream_posts_by_hour(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, *,
                         continuous: bool = False) -> DataFrame:
    """Keep the per-account posting-hour histogram (rows per account and hour) current."""
    posts = read_stream(spark, source_dir, POSTS_SCHEMA)
    counts = (posts.where(F.col("posted_at").isNotNull())
                   .groupBy("account_id", hour_of("posted_at").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("n_posts")))
    log = ChangeLog(spark, target_dir, HOUR_COUNTS_SCHEMA, ["account_id", "hour"])
    q = _start(counts.writeStream.outputMode("update").foreachBatch(_append_changes(log, _claimed_stream(log, checkpoint_dir))),
               checkpoint_dir, continuous)
    _finish([q], continuous)
    return log.read()


def stream_sentiment_engagement(spark: SparkSession, source_dir: str, lexicon: DataFrame | WordSets,
                                target_dir: str, quarantine_dir: str, checkpoint_dir: str, *,
                                continuous: bool = False) -> DataFrame:
    """Keep engagement per account and class current; rows with a missing count go to a
    quarantine file sink (exactly-once through its own checkpoint)."""
    posts = read_stream(spark, source_dir, POSTS_SCHEMA)
    missing = F.col("favorites").isNull() | F.col("retweets").isNull()
    rejected = posts.where(missing).withColumn(
        "reason", F.when(F.col("favorites").isNull(), F.lit("missing_favorites")).otherwise(F.lit("missing_retweets")))

    def sums(scored: DataFrame) -> DataFrame:
        return (scored.groupBy("account_id", "sentiment")
                      .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("favorites").alias("total_favorites"),
                           F.sum("retweets").alias("total_retweets")))

    log = ChangeLog(spark, target_dir, ENGAGEMENT_TOTALS_SCHEMA, ["account_id", "sentiment"])
    q1 = _start(posts.where(~missing).writeStream.foreachBatch(_add_scored(log, checkpoint_dir, lexicon, sums)),
                f"{checkpoint_dir}/engagement", continuous)
    q2 = _start(rejected.writeStream.format("parquet").outputMode("append").option("path", quarantine_dir),
                f"{checkpoint_dir}/quarantine", continuous)
    _finish([q1, q2], continuous)
    totals = log.read()
    return totals.select("account_id", "sentiment", "n_posts", "total_favorites",
                         half_up_cents("total_favorites", "n_posts").alias("avg_favorites"),
                         "total_retweets", half_up_cents("total_retweets", "n_posts").alias("avg_retweets"))


def stream_daily_sentiment_counts(spark: SparkSession, source_dir: str, lexicon: DataFrame | WordSets,
                                  target_dir: str, checkpoint_dir: str, *, continuous: bool = False) -> DataFrame:
    """Keep rows per posting date and class current, late rows included."""
    posts = read_stream(spark, source_dir, POSTS_SCHEMA).where(F.col("posted_at").isNotNull())

    def counts(scored: DataFrame) -> DataFrame:
        return scored.groupBy(F.to_date("posted_at").alias("post_date"), "sentiment").agg(F.count(F.lit(1)).alias("n_posts"))

    log = ChangeLog(spark, target_dir, DAILY_SENTIMENT_SCHEMA, ["post_date", "sentiment"])
    q = _start(posts.writeStream.foreachBatch(_add_scored(log, checkpoint_dir, lexicon, counts)),
               checkpoint_dir, continuous)
    _finish([q], continuous)
    return log.read()


def _upsert_stream(spark: SparkSession, source: DataFrame, target_dir: str, checkpoint_dir: str,
                   schema: T.StructType, key, order, continuous: bool) -> DataFrame:
    log = ChangeLog(spark, target_dir, schema, list(key), list(order))
    q = _start(source.writeStream.foreachBatch(_append_changes(log, stream_id(spark, checkpoint_dir))), checkpoint_dir, continuous)
    _finish([q], continuous)
    return log.read()


def stream_latest_post_snapshots(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, *,
                                 continuous: bool = False) -> DataFrame:
    """Upsert streamed post collections by post_id; an older collection never overwrites a
    newer one, whatever the arrival order."""
    return _upsert_stream(spark, read_stream(spark, source_dir, POSTS_SCHEMA), target_dir, checkpoint_dir,
                          POSTS_SCHEMA, POST_KEY, post_order(), continuous)


def stream_poll_dedup(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, *,
                      continuous: bool = False) -> DataFrame:
    """Keep the latest published version of each (poll_id, survey_population) row."""
    return _upsert_stream(spark, read_stream(spark, source_dir, POLLS_SCHEMA), target_dir, checkpoint_dir,
                          POLLS_SCHEMA, POLL_KEY, poll_order(), continuous)


def stream_hourly_post_windows(spark: SparkSession, source_dir: str, output_dir: str, late_dir: str, checkpoint_dir: str, *,
                               lateness_days: int = 7, continuous: bool = False,
                               max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Posts per account in one-hour event-time windows of posted_at, each emitted once it closes.

    Posts collected within ``lateness_days`` of posting go to the windows; all others, and those
    without either time, are written to ``late_dir``. A window closes when a post newer than its end
    by that lateness has come. As files arrive in the order of collection, no row of the first kind
    can come after that, so every row is in a closed window, in a window that is still open, or in
    ``late_dir``, however the files are grouped into batches.
    """
    posts = read_stream(spark, source_dir, POSTS_SCHEMA, max_files_per_trigger)
    on_time = F.coalesce(F.col("collected_at") <= F.col("posted_at") + F.make_dt_interval(F.lit(lateness_days)), F.lit(False))
    windows = (posts.where(on_time).withColumn("_event_time", wall_clock_as_instant("posted_at"))
                    .withWatermark("_event_time", f"{lateness_days} days")
                    .groupBy("account_id", F.window("_event_time", "1 hour"))
                    .agg(F.count(F.lit(1)).alias("n_posts"))
                    .select("account_id", instant_as_wall_clock(F.col("window.start")).alias("window_start"),
                            instant_as_wall_clock(F.col("window.end")).alias("window_end"), "n_posts"))
    q1 = _start(windows.writeStream.format("parquet").outputMode("append").option("path", output_dir),
                f"{checkpoint_dir}/windows", continuous)
    q2 = _start(posts.where(~on_time).writeStream.format("parquet").outputMode("append").option("path", late_dir),
                f"{checkpoint_dir}/late", continuous)
    _finish([q1, q2], continuous)
    return spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(output_dir)
