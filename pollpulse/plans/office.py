"""Approval by the subjects' terms in office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions.numbers import mean_or_zero
from pollpulse.sources.tables import read_table


def _in_term() -> Column:
    """Whether a reading ended while its subject was in office; a term without an end is still open."""
    return (F.col("end_date") >= F.col("term_start")) & (F.col("term_end").isNull() | (F.col("end_date") <= F.col("term_end")))


def approval_by_month_in_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's approval by calendar months since the term began, beside the mean of the other holders
    of the same office at that point of their terms.

    Readings are reduced to one row per subject and month in office before holders are compared, and a peer's
    mean is the group's sum without the subject's own, so no two subjects are ever paired.
    """
    subjects = read_table(spark, tables_dir, "subjects").select("subject_id", "office", "term_start", "term_end")
    months = (F.year("end_date") - F.year("term_start")) * 12 + F.month("end_date") - F.month("term_start")
    own = (read_table(spark, tables_dir, "polls").join(subjects, "subject_id").where(_in_term())
           .groupBy("subject_id", months.alias("month_in_office"), "office")
           .agg(F.count(F.lit(1)).alias("n_polls"), mean_or_zero("approve_percent").alias("avg_approve")))
    holders = Window.partitionBy("office", "month_in_office")
    peers = F.count(F.lit(1)).over(holders) - 1
    return own.withColumn("n_peers", peers).withColumn(
        "peer_avg_approve", F.when(F.col("n_peers") > 0, (F.sum("avg_approve").over(holders) - F.col("avg_approve")) / F.col("n_peers")))


APPROVAL_BY_MONTH_IN_OFFICE_SQL = """
WITH own AS (
  SELECT subject_id, CAST(datediff('month', term_start, end_date) AS INT) AS month_in_office, office,
         count(*) AS n_polls, sum(coalesce(approve_percent, 0)) / count(*) AS avg_approve
  FROM polls JOIN subjects USING (subject_id)
  WHERE end_date >= term_start AND (term_end IS NULL OR end_date <= term_end) GROUP BY ALL)
SELECT o.*, count(p.subject_id) AS n_peers, avg(p.avg_approve) AS peer_avg_approve
FROM own o LEFT JOIN own p ON p.office = o.office AND p.month_in_office = o.month_in_office AND p.subject_id <> o.subject_id
GROUP BY ALL
"""


def subject_term_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, the readings during the term in office against all others, from current and archived polls.

    One grouped pass over both tables; the subjects are joined to the sums afterwards, so every subject has a row.
    """
    subjects = read_table(spark, tables_dir, "subjects").select("subject_id", "term_start", "term_end")
    columns = ["subject_id", "end_date", "approve_percent"]
    readings = read_table(spark, tables_dir, "polls").select(*columns).unionByName(read_table(spark, tables_dir, "archive_polls").select(*columns))
    approve = F.coalesce("approve_percent", F.lit(0.0))
    inside = F.coalesce(_in_term(), F.lit(False))
    sides = (readings.join(subjects, "subject_id").groupBy("subject_id")
             .agg(F.count_if(inside).alias("n_in_term"), F.count_if(~inside).alias("n_out_of_term"),
                  F.avg(F.when(inside, approve)).alias("avg_in_term"), F.avg(F.when(~inside, approve)).alias("avg_out_of_term")))
    none = F.lit(0).cast("long")
    return (subjects.select("subject_id").join(sides, "subject_id", "left")
            .select("subject_id", F.coalesce("n_in_term", none).alias("n_in_term"), F.coalesce("n_out_of_term", none).alias("n_out_of_term"),
                    "avg_in_term", "avg_out_of_term", (F.col("avg_in_term") - F.col("avg_out_of_term")).alias("gap")))


SUBJECT_TERM_APPROVAL_SQL = """
WITH r AS (SELECT subject_id, end_date, coalesce(approve_percent, 0) AS y FROM polls
           UNION ALL SELECT subject_id, end_date, coalesce(approve_percent, 0) FROM archive_polls),
j AS (SELECT s.subject_id, y, end_date >= term_start AND end_date <= coalesce(term_end, DATE '9999-12-31') AS inside
      FROM subjects s LEFT JOIN r USING (subject_id))
SELECT subject_id, count(y) FILTER (inside) AS n_in_term, count(y) FILTER (NOT inside) AS n_out_of_term,
       avg(y) FILTER (inside) AS avg_in_term, avg(y) FILTER (NOT inside) AS avg_out_of_term,
       avg(y) FILTER (inside) - avg(y) FILTER (NOT inside) AS gap
FROM j GROUP BY 1
"""
