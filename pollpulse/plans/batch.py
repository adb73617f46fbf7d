"""The full batch run: every report for every subject in one job.

Usage::

    spark-submit --py-files pollpulse.zip pollpulse/plans/batch.py --tables <tables_dir> --output <output_dir>
    python -m pollpulse.plans.batch --tables <tables_dir> --output <output_dir>

Each input is read once. The first pass over posts scores every row against the word lists
and writes a narrow staged table (account, hour, class, counts) to the output folder; the
full row is kept only for rows rejected for a missing count, which also form the quarantine.
Polls are staged the same way. The reports are then aggregates over the staged tables, each
written to its own folder: ``population``, ``affiliation``, ``hour``, ``sentiment`` and
``quarantine``. Staging to files also cuts the lineage: a lost executor recomputes from the
staged table, not from the raw inputs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.dates import hour_of
from pollpulse.plans.polls import approval_by_affiliation_periods_of, approval_by_population_of
from pollpulse.plans.sentiment import table_scorer
from pollpulse.operators.staging import accepted, rejected, stage_scored_posts
from pollpulse.plans.reports import (
    affiliation_lines, hour_lines, population_lines, sentiment_lines, stored, write_affiliation_report,
    write_hour_report, write_population_report, write_sentiment_report,
)
from pollpulse.session import work_dir
from pollpulse.sources.tables import POSTS_SCHEMA, read_table

REPORTS = ("population", "affiliation", "hour", "sentiment")


def _stage_posts(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    return stage_scored_posts(read_table(spark, tables_dir, "posts"), table_scorer(spark, tables_dir), path,
                              narrow=["account_id", hour_of("posted_at").alias("hour"), "favorites", "retweets"])


def _stage_polls(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    polls = read_table(spark, tables_dir, "polls")
    polls.select("subject_id", "survey_population", "party_affiliation", "start_date", "end_date",
                 "approve_percent", "disapprove_percent") \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _keyed(df: DataFrame, report: str, keys: list[str]) -> DataFrame:
    return df.select(F.lit(report).alias("report"),
                     F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("group_key"), "line")


def run_reports(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write all reports under ``output_dir`` and return their lines as
    (report, group_key, line)."""
    posts = _stage_posts(spark, tables_dir, f"{output_dir}/_staged/posts")
    polls = _stage_polls(spark, tables_dir, f"{output_dir}/_staged/polls")

    rejected(posts, POSTS_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(f"{output_dir}/quarantine")

    population = population_lines(approval_by_population_of(polls))
    affiliation = affiliation_lines(approval_by_affiliation_periods_of(polls))
    hours = hour_lines(posts.where(F.col("hour").isNotNull()).groupBy("account_id", "hour")
                       .agg(F.count(F.lit(1)).alias("n_posts")))
    sentiment = sentiment_lines(accepted(posts))

    population, affiliation, hours, sentiment = (stored(lines) for lines in (population, affiliation, hours, sentiment))
    write_population_report(population, f"{output_dir}/population")
    write_affiliation_report(affiliation, f"{output_dir}/affiliation")
    write_hour_report(hours, f"{output_dir}/hour")
    write_sentiment_report(sentiment, f"{output_dir}/sentiment")

    return (_keyed(population, "population", ["subject_id", "survey_population", "year"])
            .unionByName(_keyed(affiliation, "affiliation",
                                ["subject_id", "party_affiliation", "period_kind", "period"]))
            .unionByName(_keyed(hours, "hour", ["account_id", "hour"]))
            .unionByName(_keyed(sentiment, "sentiment", ["account_id", "sentiment"])))


def approval_analysis_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run every report; the output folder defaults to a new one under the checkpoint folder."""
    return run_reports(spark, tables_dir, output_dir or work_dir(spark, "approval-reports"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write every approval and post report.")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder to write the reports to")
    args = parser.parse_args(argv)
    from pollpulse.session import build_session
    spark = build_session("pollpulse-reports")
    lines = run_reports(spark, args.tables, args.output)
    counts = lines.groupBy("report").count().orderBy("report").collect()  # at most four rows
    for row in counts:
        print(f"{row['report']}: {row['count']} lines")


if __name__ == "__main__":
    main()
