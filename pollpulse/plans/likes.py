"""Forecasts of the likes of single posts, to learn how far likes can be foreseen.

Likes are heavy-tailed, so they are modelled on a log scale: an account's usual level, and what posts of a style and
hour usually get beyond their accounts' levels. Every year is forecast from earlier years alone. All that the
forecasts need are counts and sums per year, account and style, so the posts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.dates import hour_of, year_of
from pollpulse.operators.latest import latest_post_columns
from pollpulse.session import checkpoint_root
from pollpulse.sources.tables import read_table

#: An account or style counts as if it had this many more posts at the usual level.
ACCOUNT_PRIOR, STYLE_PRIOR = 2.0, 50.0


def post_style() -> Column:
    """What a post is (a repost, or one with a link, a mention or neither), whether it is long, and its quarter of the day."""
    text = F.coalesce("text", F.lit(""))
    kind = (F.when(text.startswith("RT "), "repost").when(text.contains("http"), "link").when(text.contains("@"), "mention").otherwise("plain"))
    return F.concat_ws(" ", kind, F.when(F.length(text) > 140, "long").otherwise("short"), F.floor(hour_of("posted_at") / 6).cast("string"))


def post_likes_forecast_of(posts: DataFrame) -> DataFrame:
    """One row per post with a posting time and likes, but for those of the first year: ``favorites`` and ``predicted_favorites``.

    Each post counts once, with its latest collection. An account without earlier posts is forecast at the level of the usual account.
    """
    checkpoint_root(posts.sparkSession)
    latest = latest_post_columns(posts, ["account_id", "favorites", year_of("posted_at").alias("year"), post_style().alias("style")])
    latest = latest.where(F.col("year").isNotNull() & (F.col("favorites") >= 0)).drop("collected_at").checkpoint()

    cells = latest.groupBy("year", "account_id", "style").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log1p(F.col("favorites").cast("double"))).alias("total"))
    years = sorted(r.year for r in latest.select("year").distinct().collect())  # calendar years: a handful
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y > F.col("year"))
    past = (cells.select(F.explode(later).alias("year"), "account_id", "style", "n", "total")
            .groupBy("year", "account_id", "style").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))

    accounts = past.groupBy("year", "account_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    weight = F.col("n") + ACCOUNT_PRIOR
    # The usual account: a busy one counts hardly more than others.
    usual = accounts.groupBy("year").agg((F.sum(F.col("total") / weight) / F.sum(F.col("n") / weight)).alias("usual"))
    levels = accounts.join(usual, "year").select("year", "account_id", ((F.col("total") + ACCOUNT_PRIOR * F.col("usual")) / weight).alias("level"))
    styles = (past.join(levels, ["year", "account_id"]).groupBy("year", "style")
              .agg((F.sum(F.col("total") - F.col("n") * F.col("level")) / (F.sum("n") + STYLE_PRIOR)).alias("beyond")))

    found = latest.join(usual, "year").join(levels, ["year", "account_id"], "left").join(styles, ["year", "style"], "left")
    forecast = F.expm1(F.coalesce("level", "usual") + F.coalesce("beyond", F.lit(0.0)))
    return found.select("post_id", "account_id", "favorites", F.greatest(F.lit(0.0), forecast).alias("predicted_favorites"))


def post_likes_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many likes every post was to be expected to get, judging by earlier years."""
    return post_likes_forecast_of(read_table(spark, tables_dir, "posts"))
