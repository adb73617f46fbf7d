"""The approval, posting-hour and sentiment analyses straight from each subject's exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.dates import hour_of, month_of, year_of
from pollpulse.functions.numbers import half_up_cents
from pollpulse.operators.aggregates import AFFILIATIONS, approval_means
from pollpulse.operators.sentiment import score_posts
from pollpulse.sources.exports import read_poll_exports, read_post_exports


def poll_export_analysis(spark: SparkSession, exports: Mapping[str, int]) -> DataFrame:
    """Mean approval per subject by surveyed population and start year (``population``), and by pollster affiliation and end
    year or month (``affiliation_year``, ``affiliation_month``), from poll exports (file or folder: subject).

    Every record joins up to three groups, so one scan and one partially aggregated exchange serve all analyses.
    """
    def group(analysis: str, category: str, period: Column) -> Column:
        return F.struct(F.lit(analysis).alias("analysis"), F.col(category).alias("category"), period.cast("string").alias("period"))

    groups = F.array(group("population", "survey_population", year_of("start_date")), group("affiliation_year", "party_affiliation", year_of("end_date")),
                     group("affiliation_month", "party_affiliation", month_of("end_date")))
    wanted = F.filter(groups, lambda g: (g["analysis"] == "population") | g["category"].isin(*AFFILIATIONS))
    rows = read_poll_exports(spark, exports).select("subject_id", "approve_percent", "disapprove_percent", F.explode(wanted).alias("g"))
    return approval_means(rows.select("subject_id", "g.*", "approve_percent", "disapprove_percent"), ["subject_id", "analysis", "category", "period"])


def post_export_analysis(spark: SparkSession, exports: Mapping[str, int], lexicon: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Records per subject and hour of day (``hour``), and records, likes and reposts per subject and sentiment class
    (``sentiment``), from post exports (file or folder: subject) and the opinion words.

    Records with an empty or malformed count are quarantined and left out of ``sentiment``, those without a date out of ``hour``.
    """
    posts = score_posts(read_post_exports(spark, exports, quarantine_path), lexicon)
    none = F.lit(None).cast("long")

    def bucket(analysis: str, value: Column, favorites: Column, retweets: Column) -> Column:
        return F.struct(F.lit(analysis).alias("analysis"), value.cast("int").alias("bucket"), favorites.alias("favorites"), retweets.alias("retweets"))

    counted = F.col("favorites").isNotNull() & F.col("retweets").isNotNull()
    buckets = F.array(F.when(F.col("posted_at").isNotNull(), bucket("hour", hour_of("posted_at"), none, none)),
                      F.when(counted, bucket("sentiment", F.col("sentiment"), F.col("favorites"), F.col("retweets"))))
    rows = posts.select("subject_id", F.explode(F.filter(buckets, lambda b: b.isNotNull())).alias("b")).select("subject_id", "b.*")
    sums = rows.groupBy("subject_id", "analysis", "bucket").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("favorites").alias("total_favorites"), F.sum("retweets").alias("total_retweets"))
    return sums.select("subject_id", "analysis", "bucket", "n_posts", "total_favorites", half_up_cents("total_favorites", "n_posts").alias("avg_favorites"),
                       "total_retweets", half_up_cents("total_retweets", "n_posts").alias("avg_retweets"))
