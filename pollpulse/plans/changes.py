"""Engagement per account and sentiment, kept current batch by batch, with a feed of what each batch changed.

Three tables lie under one folder: ``posts`` has the latest collection of every post in a few narrow columns, ``current`` the
engagement figures, and ``feed`` the figures that each batch changed. A batch touches only the posts that it holds: what
they counted for before is taken back, and what they count for now is added.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollpulse.operators.latest import latest_post_columns
from pollpulse.operators.sentiment import WordSets, load_word_sets, score_posts
from pollpulse.session import checkpoint_root, work_dir
from pollpulse.sources.versioned import ChangeLog, MonthlyTable

GROUP, FIGURES = ["account_id", "sentiment"], ["n_posts", "total_favorites", "total_retweets"]

_GROUP_FIELDS = [T.StructField("account_id", T.LongType()), T.StructField("sentiment", T.IntegerType())]
CURRENT_SCHEMA = T.StructType([*_GROUP_FIELDS, *[T.StructField(f, T.LongType()) for f in FIGURES]])
FEED_SCHEMA = T.StructType([T.StructField("batch", T.IntegerType()), *CURRENT_SCHEMA])
STATE_SCHEMA = T.StructType([T.StructField("post_id", T.StringType()), T.StructField("collected_at", T.TimestampNTZType()), *_GROUP_FIELDS,
                             T.StructField("favorites", T.LongType()), T.StructField("retweets", T.LongType())])

#: Name under which the tables record the last batch applied.
STREAM = "batches"

#: Batches compared with the stored posts together, which bounds the size of that query.
COMPARED_BATCHES = 50


def _changed(before: DataFrame, incoming: DataFrame, current: DataFrame) -> DataFrame:
    """The new figures of every group that each ``batch`` of ``incoming`` posts changes, given the state and figures before the first."""
    row = F.struct(*STATE_SCHEMA.fieldNames()[1:])  # the collection time comes first, so the greatest is the latest
    touched = before.join(incoming.select("post_id"), "post_id", "left_semi").withColumn("batch", F.lit(None).cast("int"))
    # The state has no batch and so sorts first. Posts without an id are new ones in every batch.
    earlier = (Window.partitionBy("post_id", F.when(F.col("post_id").isNull(), F.col("batch"))).orderBy("batch")
               .rowsBetween(Window.unboundedPreceding, -1))
    posts = (touched.unionByName(incoming).select("batch", row.alias("row"), F.max(row).over(earlier).alias("then"))
             .where("batch is not null").withColumn("now", F.greatest("row", "then")))
    counted = (posts.select("batch", F.explode(F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("p")), F.struct(F.lit(-1).alias("n"), F.col("then").alias("p")))).alias("c"))
               .where("c.p.favorites is not null and c.p.retweets is not null"))
    changes = (counted.groupBy("batch", "c.p.account_id", "c.p.sentiment")
               .agg(F.sum("c.n").alias("n_posts"), F.sum(F.expr("c.n * c.p.favorites")).alias("total_favorites"), F.sum(F.expr("c.n * c.p.retweets")).alias("total_retweets"))
               .where(" or ".join(f"{f} != 0" for f in FIGURES)))
    so_far = Window.partitionBy(*GROUP).orderBy("batch")
    summed = changes.select("batch", *GROUP, *[F.sum(f).over(so_far).alias(f) for f in FIGURES]).alias("new")
    same_group = F.col("new.account_id").eqNullSafe(F.col("old.account_id")) & (F.col("new.sentiment") == F.col("old.sentiment"))
    return summed.join(current.alias("old"), same_group, "left").select(
        "batch", *[f"new.{g}" for g in GROUP], *[(F.col(f"new.{f}") + F.coalesce(f"old.{f}", F.lit(0))).alias(f) for f in FIGURES])


def engagement_change_feed(spark: SparkSession, batches: Mapping[int, DataFrame], lexicon: DataFrame | WordSets, target_dir: str) -> DataFrame:
    """Apply ``batches`` of crawled posts (number to rows, in the order of their numbers) and return the whole feed.

    The feed has one row per ``batch``, account and sentiment whose number of posts or totals the batch changed, with the
    new figures, which are 0 once a group has no posts left. Each post counts with its latest collection, and not at all if
    that lacks favorites or retweets. A number up to the last one applied is skipped, and a batch that stopped halfway is completed.
    """
    checkpoint_root(spark)
    posts = ChangeLog(spark, f"{target_dir}/posts", STATE_SCHEMA, ["post_id"], [F.col("collected_at").desc()])
    current = ChangeLog(spark, f"{target_dir}/current", CURRENT_SCHEMA, GROUP)
    feed = MonthlyTable(spark, f"{target_dir}/feed", FEED_SCHEMA)  # one folder per batch
    scorer = lexicon if isinstance(lexicon, WordSets) else load_word_sets(lexicon) or lexicon

    def latest(number: int) -> DataFrame:
        return latest_post_columns(score_posts(batches[number], scorer), ["account_id", "sentiment", "favorites", "retweets"])

    # The posts are recorded last: until then a repeated batch finds the state that it started from.
    pending = [number for number in sorted(batches) if not posts.is_applied(STREAM, number)]
    counted = [number for number in pending if current.is_applied(STREAM, number)]
    for number in counted:
        posts.append(latest(number), STREAM, number)
    for start in range(len(counted), len(pending), COMPARED_BATCHES):
        incoming = {number: latest(number).checkpoint() for number in pending[start:start + COMPARED_BATCHES]}
        numbered = reduce(DataFrame.union, [rows.withColumn("batch", F.lit(number)) for number, rows in incoming.items()])
        staged = work_dir(spark, "engagement-changes")
        _changed(posts.read(), numbered, current.read()).repartitionByRange("batch", "account_id").write.partitionBy("batch").parquet(staged)
        changed = spark.read.schema(FEED_SCHEMA).parquet(staged)
        for number, rows in incoming.items():
            of_batch = changed.where(F.col("batch") == number)
            feed.replace(of_batch, F.lit(str(number)), [str(number)], str(number))
            current.append(of_batch, STREAM, number)
            posts.append(rows, STREAM, number)
    return feed.read()
