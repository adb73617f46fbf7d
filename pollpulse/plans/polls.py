"""Analyses of approval polls.

Each ``*_of`` function works on a polls DataFrame; the job of the same name without the
suffix reads the polls table from ``tables_dir``. The ``*_SQL`` constants state each result
in plain SQL over a ``polls`` view; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.functions.dates import month_of, year_of
from pollpulse.functions.numbers import mean_or_zero
from pollpulse.operators.aggregates import approval_means, exact_affiliations
from pollpulse.operators.latest import dedup_polls as latest_poll_rows
from pollpulse.operators.latest import latest_by
from pollpulse.session import work_dir
from pollpulse.sources.csv import read_polls_csv
from pollpulse.sources.sinks import split_and_write
from pollpulse.sources.tables import read_table


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "polls")


# --- approval by population --------------------------------------------------------------

def approval_by_population_of(polls: DataFrame) -> DataFrame:
    """Mean approve and disapprove per subject, population as stored and start-date year."""
    return approval_means(polls, ["subject_id", "survey_population",
                                  year_of("start_date").alias("year")])


def approval_by_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approve and disapprove per subject, population as stored and start-date year."""
    return approval_by_population_of(_polls(spark, tables_dir))


def approval_by_population_csv(spark: SparkSession, csv_paths: str | list[str]) -> DataFrame:
    """:func:`approval_by_population` over poll CSV exports: columns are bound by header
    name, an empty percentage counts as 0 and a malformed one fails the job."""
    return approval_by_population_of(read_polls_csv(spark, csv_paths))


APPROVAL_BY_POPULATION_SQL = """
SELECT subject_id, survey_population, CAST(year(start_date) AS INT) AS year,
       count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove
FROM polls GROUP BY 1, 2, 3
"""


# --- approval by affiliation --------------------------------------------------------------

def approval_by_affiliation_yearly_of(polls: DataFrame) -> DataFrame:
    """Mean approval per subject, exact affiliation and end-date year, in period order.

    One grouped aggregate covers all three affiliations, so the table is read once.
    """
    return (approval_means(exact_affiliations(polls),
                           ["subject_id", "party_affiliation", year_of("end_date").alias("year")])
            .orderBy("subject_id", "party_affiliation", "year"))


def approval_by_affiliation_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval per subject, exact affiliation and end-date year, in period order."""
    return approval_by_affiliation_yearly_of(_polls(spark, tables_dir))


APPROVAL_BY_AFFILIATION_YEARLY_SQL = """
SELECT subject_id, party_affiliation, CAST(year(end_date) AS INT) AS year,
       count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove
FROM polls WHERE party_affiliation IN ('Democrat', 'Republican', 'None')
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def approval_by_affiliation_monthly_of(polls: DataFrame) -> DataFrame:
    """Mean approval per subject, exact affiliation and end-date month, in period order."""
    return (approval_means(exact_affiliations(polls),
                           ["subject_id", "party_affiliation", month_of("end_date").alias("month")])
            .orderBy("subject_id", "party_affiliation", "month"))


def approval_by_affiliation_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval per subject, exact affiliation and end-date month, in period order."""
    return approval_by_affiliation_monthly_of(_polls(spark, tables_dir))


APPROVAL_BY_AFFILIATION_MONTHLY_SQL = """
SELECT subject_id, party_affiliation, strftime(end_date, '%Y-%m') AS month,
       count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove
FROM polls WHERE party_affiliation IN ('Democrat', 'Republican', 'None')
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def approval_by_affiliation_periods_of(polls: DataFrame) -> DataFrame:
    """Yearly and monthly means per subject and exact affiliation from one scan and one
    shuffle: a grouping-sets aggregate expands each row into its year and its month group.
    ``period_kind`` is 'year' or 'month' and ``period`` is '2017' or '2017-01'."""
    rows = exact_affiliations(polls).select(
        "subject_id", "party_affiliation", year_of("end_date").cast("string").alias("_year"),
        month_of("end_date").alias("_month"), "approve_percent", "disapprove_percent")
    keys = ["subject_id", "party_affiliation"]
    grouped = rows.groupingSets([[*keys, "_year"], [*keys, "_month"]], *keys, "_year", "_month").agg(
        F.count(F.lit(1)).alias("n_polls"), mean_or_zero("approve_percent").alias("avg_approve"),
        mean_or_zero("disapprove_percent").alias("avg_disapprove"), F.grouping("_month").alias("_by_year"))
    is_year = F.col("_by_year") == 1
    return grouped.select(*keys, F.when(is_year, F.lit("year")).otherwise(F.lit("month")).alias("period_kind"),
                          F.when(is_year, F.col("_year")).otherwise(F.col("_month")).alias("period"),
                          "n_polls", "avg_approve", "avg_disapprove")


# --- other groupings ---------------------------------------------------------------------

def approval_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval per subject, survey method (null is its own group) and end-date year."""
    return approval_means(_polls(spark, tables_dir),
                          ["subject_id", "survey_method", year_of("end_date").alias("year")])


APPROVAL_BY_METHOD_SQL = """
SELECT subject_id, survey_method, CAST(year(end_date) AS INT) AS year, count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove
FROM polls GROUP BY 1, 2, 3
"""


def approval_by_pollster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval per subject, organization as stored and end-date year."""
    return (approval_means(_polls(spark, tables_dir),
                           ["subject_id", "survey_organization", year_of("end_date").alias("year")])
            .orderBy("subject_id", "survey_organization", "year"))


APPROVAL_BY_POLLSTER_SQL = """
SELECT subject_id, survey_organization, CAST(year(end_date) AS INT) AS year, count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove
FROM polls GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def approval_by_population_affiliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval per subject, population, affiliation (as stored) and start-date year."""
    return approval_means(_polls(spark, tables_dir),
                          ["subject_id", "survey_population", "party_affiliation",
                           year_of("start_date").alias("year")])


APPROVAL_BY_POPULATION_AFFILIATION_SQL = """
SELECT subject_id, survey_population, party_affiliation, CAST(year(start_date) AS INT) AS year,
       count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove
FROM polls GROUP BY 1, 2, 3, 4
"""


def net_approval_monthly_of(polls: DataFrame) -> DataFrame:
    """Mean approve, disapprove and their difference per subject and end-date month."""
    return (approval_means(polls, ["subject_id", month_of("end_date").alias("month")])
            .withColumn("avg_net", F.col("avg_approve") - F.col("avg_disapprove"))
            .orderBy("subject_id", "month"))


def net_approval_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approve, disapprove and net approval per subject and end-date month."""
    return net_approval_monthly_of(_polls(spark, tables_dir))


NET_APPROVAL_MONTHLY_SQL = """
SELECT subject_id, strftime(end_date, '%Y-%m') AS month, count(*) AS n_polls,
       avg(coalesce(approve_percent, 0)) AS avg_approve,
       avg(coalesce(disapprove_percent, 0)) AS avg_disapprove,
       avg(coalesce(approve_percent, 0)) - avg(coalesce(disapprove_percent, 0)) AS avg_net
FROM polls GROUP BY 1, 2 ORDER BY 1, 2
"""


def partisan_gap_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean approval of Republican subgroups minus that of Democrat subgroups, per subject
    and end-date year, where both exist."""
    polls = _polls(spark, tables_dir)
    pop = F.col("survey_population")
    is_rep, is_dem = pop.endswith("(Republicans)"), pop.endswith("(Democrats)")
    approve = F.coalesce(F.col("approve_percent"), F.lit(0.0))
    return (polls.where(is_rep | is_dem)
                 .groupBy("subject_id", year_of("end_date").alias("year"))
                 .agg(F.count_if(is_rep).alias("n_rep"), F.count_if(is_dem).alias("n_dem"),
                      F.sum(F.when(is_rep, approve)).alias("_rep_sum"),
                      F.sum(F.when(is_dem, approve)).alias("_dem_sum"))
                 .where((F.col("n_rep") > 0) & (F.col("n_dem") > 0))
                 .select("subject_id", "year", "n_rep", "n_dem",
                         (F.col("_rep_sum") / F.col("n_rep") - F.col("_dem_sum") / F.col("n_dem")).alias("gap")))


PARTISAN_GAP_YEARLY_SQL = """
SELECT subject_id, CAST(year(end_date) AS INT) AS year,
       count(*) FILTER (WHERE ends_with(survey_population, '(Republicans)')) AS n_rep,
       count(*) FILTER (WHERE ends_with(survey_population, '(Democrats)')) AS n_dem,
       avg(coalesce(approve_percent, 0)) FILTER (WHERE ends_with(survey_population, '(Republicans)'))
     - avg(coalesce(approve_percent, 0)) FILTER (WHERE ends_with(survey_population, '(Democrats)')) AS gap
FROM polls GROUP BY 1, 2
HAVING n_rep > 0 AND n_dem > 0
"""


def sample_weighted_approval_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval per subject and end-date month weighted by respondents."""
    polls = _polls(spark, tables_dir)
    used = polls.where(F.col("survey_sample").isNotNull() & F.col("approve_percent").isNotNull()
                       & (F.col("survey_sample") > 0))
    return (used.groupBy("subject_id", month_of("end_date").alias("month"))
                .agg(F.sum("survey_sample").alias("total_sample"),
                     F.sum(F.col("approve_percent") * F.col("survey_sample")).alias("_w"))
                .select("subject_id", "month", "total_sample",
                        (F.col("_w") / F.col("total_sample")).alias("weighted_approve")))


SAMPLE_WEIGHTED_APPROVAL_MONTHLY_SQL = """
SELECT subject_id, strftime(end_date, '%Y-%m') AS month,
       CAST(sum(survey_sample) AS BIGINT) AS total_sample,
       sum(approve_percent * survey_sample) / sum(survey_sample) AS weighted_approve
FROM polls
WHERE survey_sample IS NOT NULL AND approve_percent IS NOT NULL AND survey_sample > 0
GROUP BY 1, 2
"""


def approval_by_population_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, population as stored and start-date year: the mean approval weighted by
    each row's respondents, beside the unweighted mean over the same rows.

    Rows need a positive sample and a non-null approval; every such row counts.
    """
    polls = _polls(spark, tables_dir).where(F.col("survey_sample").isNotNull() & (F.col("survey_sample") > 0)
                                            & F.col("approve_percent").isNotNull())
    return (polls.groupBy("subject_id", "survey_population", year_of("start_date").alias("year"))
                 .agg(F.count(F.lit(1)).alias("n_polls"), F.sum("survey_sample").alias("total_sample"),
                      F.avg("approve_percent").alias("avg_approve"),
                      F.sum(F.col("approve_percent") * F.col("survey_sample")).alias("_w"))
                 .select("subject_id", "survey_population", "year", "n_polls", "total_sample", "avg_approve",
                         (F.col("_w") / F.col("total_sample")).alias("weighted_approve")))


APPROVAL_BY_POPULATION_WEIGHTED_SQL = """
SELECT subject_id, survey_population, CAST(year(start_date) AS INT) AS year, count(*) AS n_polls,
       CAST(sum(survey_sample) AS BIGINT) AS total_sample, avg(approve_percent) AS avg_approve,
       sum(approve_percent * survey_sample) / sum(survey_sample) AS weighted_approve
FROM polls WHERE survey_sample IS NOT NULL AND survey_sample > 0 AND approve_percent IS NOT NULL
GROUP BY 1, 2, 3
"""


def poll_field_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pollster (as stored): rows with a valid fieldwork period (end on or after start),
    the mean and longest fieldwork in days (end minus start), and the Pearson correlation
    between fieldwork length and approve_percent over rows with an approval (null with fewer
    than three such rows or a constant series)."""
    polls = _polls(spark, tables_dir).where(F.col("end_date") >= F.col("start_date"))
    days = F.datediff("end_date", "start_date").cast("double")
    with_approve = F.col("approve_percent").isNotNull()
    x, y = F.when(with_approve, days), F.col("approve_percent")
    stats = polls.groupBy("survey_organization").agg(
        F.count(F.lit(1)).alias("n_polls"), F.avg(days).alias("avg_field_days"),
        F.max(days).cast("int").alias("max_field_days"), F.count_if(with_approve).alias("_m"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"), F.covar_pop(x, y).alias("_c"))
    ok = (F.col("_m") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("survey_organization", "n_polls", "avg_field_days", "max_field_days",
                        F.when(ok, F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("days_approve_correlation"))


POLL_FIELD_PERIOD_SQL = """
WITH v AS (SELECT survey_organization, CAST(end_date - start_date AS DOUBLE) AS d, approve_percent AS a
           FROM polls WHERE end_date >= start_date)
SELECT survey_organization, count(*) AS n_polls, avg(d) AS avg_field_days, CAST(max(d) AS INT) AS max_field_days,
       CASE WHEN count(a) >= 3 AND var_pop(d) FILTER (WHERE a IS NOT NULL) > 0 AND var_pop(a) > 0
            THEN covar_pop(d, a) / sqrt(var_pop(d) FILTER (WHERE a IS NOT NULL) * var_pop(a)) END
         AS days_approve_correlation
FROM v GROUP BY 1
"""


def poll_coverage_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct polls and pollsters, rows and respondents per subject and end-date month.

    Exact copies share a poll_row_id, so the rows are first collapsed per row id (a
    map-side-combined aggregate) and the sample is summed once per row id.
    """
    polls = _polls(spark, tables_dir)
    per_row = (polls.groupBy("subject_id", month_of("end_date").alias("month"), "poll_row_id",
                             "poll_id", "survey_organization")
                    .agg(F.count(F.lit(1)).alias("_copies"), F.max("survey_sample").alias("_sample")))
    return (per_row.groupBy("subject_id", "month")
                   .agg(F.count_distinct("poll_id").alias("n_polls"),
                        F.count_distinct("survey_organization").alias("n_organizations"),
                        F.sum("_copies").alias("n_rows"),
                        F.coalesce(F.sum("_sample"), F.lit(0)).cast("long").alias("total_sample")))


POLL_COVERAGE_MONTHLY_SQL = """
WITH per_row AS (
  SELECT DISTINCT subject_id, strftime(end_date, '%Y-%m') AS month, poll_row_id, survey_sample
  FROM polls)
SELECT p.subject_id, p.month, p.n_polls, p.n_organizations, p.n_rows,
       coalesce(CAST(s.total AS BIGINT), 0) AS total_sample
FROM (SELECT subject_id, strftime(end_date, '%Y-%m') AS month,
             count(DISTINCT poll_id) AS n_polls,
             count(DISTINCT survey_organization) AS n_organizations,
             count(*) AS n_rows
      FROM polls GROUP BY 1, 2) p
JOIN (SELECT subject_id, month, sum(survey_sample) AS total FROM per_row GROUP BY 1, 2) s
  USING (subject_id, month)
"""


# --- time-series views -------------------------------------------------------------------

def monthly_approval_of(polls: DataFrame) -> DataFrame:
    """Mean approve per subject and end-date month over every row (null counts as 0)."""
    return (polls.groupBy("subject_id", month_of("end_date").alias("month"))
                 .agg(mean_or_zero("approve_percent").alias("avg_approve")))


def approval_month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in monthly mean approval from the subject's previous polled month.

    The window runs over the monthly aggregate, at most one row per subject and month, so
    even the most-polled subject's partition stays small.
    """
    monthly = monthly_approval_of(_polls(spark, tables_dir))
    w = Window.partitionBy("subject_id").orderBy("month")
    return (monthly.withColumn("previous_month", F.lag("month").over(w))
                   .withColumn("change", F.col("avg_approve") - F.lag("avg_approve").over(w))
                   .select("subject_id", "month", "avg_approve", "previous_month", "change"))


APPROVAL_MONTH_OVER_MONTH_CHANGE_SQL = """
WITH m AS (SELECT subject_id, strftime(end_date, '%Y-%m') AS month,
                  avg(coalesce(approve_percent, 0)) AS avg_approve
           FROM polls GROUP BY 1, 2)
SELECT subject_id, month, avg_approve,
       lag(month) OVER (PARTITION BY subject_id ORDER BY month) AS previous_month,
       avg_approve - lag(avg_approve) OVER (PARTITION BY subject_id ORDER BY month) AS change
FROM m
"""


def approval_extremes(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each subject's ``k`` best ('high') and worst ('low') months by mean approval;
    ties go to the earlier month. Both rankings come from one pass over the monthly means."""
    monthly = monthly_approval_of(_polls(spark, tables_dir))
    high = Window.partitionBy("subject_id").orderBy(F.col("avg_approve").desc(), "month")
    low = Window.partitionBy("subject_id").orderBy(F.col("avg_approve").asc(), "month")
    ranked = (monthly.withColumn("_hi", F.row_number().over(high))
                     .withColumn("_lo", F.row_number().over(low))
                     .where((F.col("_hi") <= k) | (F.col("_lo") <= k)))
    entries = F.array(F.when(F.col("_hi") <= k, F.struct(F.lit("high").alias("kind"), F.col("_hi").alias("rank"))),
                      F.when(F.col("_lo") <= k, F.struct(F.lit("low").alias("kind"), F.col("_lo").alias("rank"))))
    return (ranked.select("subject_id", "month", "avg_approve", F.explode(entries).alias("_e"))
                  .where(F.col("_e").isNotNull())
                  .select("subject_id", F.col("_e.kind").alias("kind"), F.col("_e.rank").cast("int").alias("rank"),
                          "month", "avg_approve"))


APPROVAL_EXTREMES_SQL = """
WITH m AS (SELECT subject_id, strftime(end_date, '%Y-%m') AS month,
                  avg(coalesce(approve_percent, 0)) AS avg_approve
           FROM polls GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY avg_approve DESC, month) AS INT) AS hi,
                CAST(row_number() OVER (PARTITION BY subject_id ORDER BY avg_approve ASC, month) AS INT) AS lo
      FROM m)
SELECT subject_id, 'high' AS kind, hi AS rank, month, avg_approve FROM r WHERE hi <= 3
UNION ALL
SELECT subject_id, 'low' AS kind, lo AS rank, month, avg_approve FROM r WHERE lo <= 3
"""


def approval_rolling_average(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day mean approval per subject on every date a poll ended.

    Rows are first summed per (subject, end date); the range window then slides over daily
    sums, so a partition holds at most one row per calendar day of the subject.
    """
    polls = _polls(spark, tables_dir)
    daily = (polls.groupBy("subject_id", "end_date")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.sum(F.coalesce(F.col("approve_percent"), F.lit(0.0))).alias("_s"))
                  .withColumn("_day", F.unix_date("end_date")))
    w = Window.partitionBy("subject_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return (daily.select("subject_id", "end_date",
                         F.sum("_n").over(w).alias("n_polls"),
                         (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("avg_approve")))


APPROVAL_ROLLING_AVERAGE_SQL = """
WITH d AS (SELECT DISTINCT subject_id, end_date FROM polls)
SELECT d.subject_id, d.end_date, count(*) AS n_polls, avg(coalesce(p.approve_percent, 0)) AS avg_approve
FROM d JOIN polls p ON p.subject_id = d.subject_id
  AND p.end_date BETWEEN d.end_date - INTERVAL 29 DAY AND d.end_date
GROUP BY 1, 2
"""


def _house_effect(polls: DataFrame, keys: list[str]) -> DataFrame:
    """Mean deviation from the subject's monthly mean, per ``keys`` (which include the
    organization), in one scan.

    Rows are summed per (subject, month, ``keys``) first; a window over that aggregate (one
    row per organization active in the subject-month) gives each month's mean, and the mean
    deviation of a group is (sum of approvals - sum of count x month mean) / count.
    """
    used = polls.where(F.col("approve_percent").isNotNull())
    extra = [k for k in keys if k != "subject_id"]
    parts = (used.groupBy("subject_id", month_of("end_date").alias("_month"), *extra)
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("approve_percent").alias("_s")))
    month = Window.partitionBy("subject_id", "_month")
    parts = parts.withColumn("_mean", F.sum("_s").over(month) / F.sum("_n").over(month))
    return (parts.groupBy("subject_id", *extra)
                 .agg(F.sum("_n").alias("n_polls"),
                      ((F.sum("_s") - F.sum(F.col("_n") * F.col("_mean"))) / F.sum("_n")).alias("house_effect")))


def pollster_house_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean deviation of each pollster's readings from the subject's monthly mean.

    Computed from per-(subject, month, pollster) sums, so no step gathers the rows of a
    subject-month, however many there are, into one task.
    """
    return _house_effect(_polls(spark, tables_dir), ["subject_id", "survey_organization"])


def pollster_house_effect_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pollster_house_effect` per end-date year, to see whether a pollster's lean drifts."""
    polls = _polls(spark, tables_dir).withColumn("year", year_of("end_date"))
    return _house_effect(polls, ["subject_id", "survey_organization", "year"])


POLLSTER_HOUSE_EFFECT_YEARLY_SQL = """
WITH u AS (SELECT *, strftime(end_date, '%Y-%m') AS month FROM polls WHERE approve_percent IS NOT NULL),
m AS (SELECT subject_id, month, avg(approve_percent) AS mm FROM u GROUP BY 1, 2)
SELECT subject_id, survey_organization, CAST(year(end_date) AS INT) AS year, count(*) AS n_polls,
       avg(approve_percent - mm) AS house_effect
FROM u JOIN m USING (subject_id, month) GROUP BY 1, 2, 3
"""

POLLSTER_HOUSE_EFFECT_SQL = """
WITH u AS (SELECT *, strftime(end_date, '%Y-%m') AS month FROM polls WHERE approve_percent IS NOT NULL),
m AS (SELECT subject_id, month, avg(approve_percent) AS mm FROM u GROUP BY 1, 2)
SELECT subject_id, survey_organization, count(*) AS n_polls, avg(approve_percent - mm) AS house_effect
FROM u JOIN m USING (subject_id, month) GROUP BY 1, 2
"""


def approval_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, ordinary least squares of approve_percent on days since 2009-01-01.

    Uses Spark's mergeable central-moment aggregates (``covar_pop``/``var_pop``), which are
    numerically stable at any row count and combine partially on the map side.
    """
    polls = _polls(spark, tables_dir).where(F.col("approve_percent").isNotNull())
    x = F.datediff(F.col("end_date"), F.to_date(F.lit("2009-01-01"))).cast("double")
    y = F.col("approve_percent")
    stats = (polls.groupBy("subject_id")
                  .agg(F.count(F.lit(1)).alias("n_polls"),
                       F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
                       F.covar_pop(x, y).alias("_cxy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my")))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return stats.select(
        "subject_id", "n_polls",
        (slope * F.lit(365.25)).alias("slope_per_year"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_vy") > 0,
               F.when(F.col("_vx") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
                .otherwise(F.lit(0.0))).alias("r2"),
    )


APPROVAL_LINEAR_TREND_SQL = """
WITH u AS (SELECT subject_id, CAST(end_date - DATE '2009-01-01' AS DOUBLE) AS x, approve_percent AS y
           FROM polls WHERE approve_percent IS NOT NULL),
s AS (SELECT subject_id, count(*) AS n_polls, var_pop(x) AS vx, var_pop(y) AS vy,
             covar_pop(x, y) AS cxy, avg(x) AS mx, avg(y) AS my FROM u GROUP BY 1)
SELECT subject_id, n_polls,
       CASE WHEN vx > 0 THEN cxy / vx * 365.25 END AS slope_per_year,
       CASE WHEN vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN vy > 0 THEN (CASE WHEN vx > 0 THEN cxy * cxy / (vx * vy) ELSE 0 END) END AS r2
FROM s
"""


def approx_median_approval_monthly(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median approve_percent per subject and end-date month.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so partial results
    combine across tasks; its rank error is at most ``n / accuracy``, which makes groups of
    fewer than ``accuracy`` rows exact (the lower median).
    """
    polls = _polls(spark, tables_dir).where(F.col("approve_percent").isNotNull())
    return (polls.groupBy("subject_id", month_of("end_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n_polls"),
                      F.percentile_approx("approve_percent", 0.5, accuracy).alias("median_approve")))


def _polled_months(polls: DataFrame) -> DataFrame:
    """Mean approve per subject and end-date month over the rows that have one, as ``approve``."""
    return (polls.where(F.col("approve_percent").isNotNull()).groupBy("subject_id", month_of("end_date").alias("month"))
                 .agg(F.avg("approve_percent").alias("approve")))


def _with_forecasts(monthly: DataFrame, half_life_months: float) -> DataFrame:
    """``monthly`` with a forecast for each of its months from the subject's earlier months alone: their number
    ``n_months``, the latest of them (``last_month``, ``last_approve``), ``forecast_approve`` and ``trend_per_month``.

    Earlier months are fitted with a least squares line in which a month counts half as much as one
    ``half_life_months`` later. Running sums hold all that the fits need, so one pass gives every month its own.
    """
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    in_order = Window.partitionBy("subject_id").orderBy("month")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    index = F.year(first_day) * 12 + F.month(first_day)
    # Only the ratio of weights matters, so they can grow from a subject's first month on.
    rows = (monthly.withColumn("_i", index).withColumn("_x", (F.col("_i") - F.first("_i").over(in_order)).cast("double"))
            .withColumn("_w", F.pow(F.lit(2.0), F.col("_x") / half_life_months)))
    x, y, w = F.col("_x"), F.col("approve"), F.col("_w")
    sums = {"_sw": w, "_sx": w * x, "_sy": w * y, "_sxx": w * x * x, "_sxy": w * x * y}
    rows = rows.withColumns({name: F.sum(term).over(earlier) for name, term in sums.items()} | {
        "n_months": F.count("month").over(earlier), "last_month": F.lag("month").over(in_order), "last_approve": F.lag("approve").over(in_order)})
    spread = F.col("_sw") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(F.col("n_months") > 1, (F.col("_sw") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / spread).otherwise(F.lit(0.0))
    line = (F.col("_sy") - F.col("trend_per_month") * F.col("_sx")) / F.col("_sw") + F.col("trend_per_month") * x
    return (rows.withColumn("trend_per_month", slope).where("n_months > 0")
            .withColumn("forecast_approve", F.greatest(F.lit(0.0), F.least(F.lit(100.0), line)))
            .drop("_i", "_x", "_w", *sums))


def approval_forecast(spark: SparkSession, tables_dir: str, half_life_months: float = 12.0) -> DataFrame:
    """Forecast next month's mean approval per subject from its whole poll history.

    The forecast is the value of the line through the monthly means (see :func:`_with_forecasts`) one month after
    the last polled month, within 0 to 100. With a single month it is that month's mean.
    """
    monthly = _polled_months(_polls(spark, tables_dir))
    following = F.date_format(F.add_months(F.to_date(F.concat(F.max("month"), F.lit("-01"))), 1), "yyyy-MM")
    ahead = monthly.groupBy("subject_id").agg(following.alias("month")).withColumn("approve", F.lit(None).cast("double"))
    forecasts = _with_forecasts(monthly.unionByName(ahead), half_life_months).where(F.col("approve").isNull())
    return forecasts.select("subject_id", "last_month", F.col("month").alias("forecast_month"), "n_months",
                            F.col("last_approve").alias("last_avg_approve"), "forecast_approve", "trend_per_month")


def approval_forecast_backtest(spark: SparkSession, tables_dir: str, half_life_months: float = 12.0) -> DataFrame:
    """What :func:`approval_forecast` would have said about every polled month but a subject's first, from the months
    before it, beside what the polls then said and what they had said last."""
    forecasts = _with_forecasts(_polled_months(_polls(spark, tables_dir)), half_life_months)
    return forecasts.select("subject_id", "month", F.col("approve").alias("actual_approve"), F.col("last_approve").alias("previous_approve"), "forecast_approve")


# --- versions and revisions --------------------------------------------------------------

def dedup_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest published version of each (poll_id, survey_population) row."""
    return latest_poll_rows(_polls(spark, tables_dir))


DEDUP_POLLS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id, survey_population
                               ORDER BY published_at DESC, poll_row_id DESC) AS rn
  FROM polls) WHERE rn = 1
"""


def poll_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last published versions of every (poll_id, population) revised at least once."""
    polls = _polls(spark, tables_dir)
    order = F.struct("published_at", "poll_row_id")
    return (polls.groupBy("poll_id", "survey_population")
                 .agg(F.count_distinct("poll_row_id").alias("n_versions"),
                      F.min_by("approve_percent", order).alias("first_approve"),
                      F.max_by("approve_percent", order).alias("last_approve"),
                      F.min("published_at").alias("first_published_at"),
                      F.max("published_at").alias("last_published_at"))
                 .where(F.col("n_versions") > 1))


POLL_REVISIONS_SQL = """
SELECT poll_id, survey_population, count(DISTINCT poll_row_id) AS n_versions,
       arg_min_null(approve_percent, (published_at, poll_row_id)) AS first_approve,
       arg_max_null(approve_percent, (published_at, poll_row_id)) AS last_approve,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM polls GROUP BY 1, 2 HAVING count(DISTINCT poll_row_id) > 1
"""

def approval_as_known_of(polls: DataFrame) -> DataFrame:
    """Per subject, month of end date and day on which its known readings changed: their number ``n_polls`` and
    mean ``avg_approve`` at the end of that day.

    The known reading of a poll and population is the latest version published by then. A day's new version
    enters its month and takes the one before it out of the month that held it, so running sums over these
    changes give every state; the table is never looked at as of each day. A missing percentage counts as 0,
    and rows without a publication time are never known.
    """
    key = ["poll_id", "survey_population"]
    order = [F.col("published_at").desc(), F.col("poll_row_id").desc()]
    dated = polls.where(F.col("published_at").isNotNull()).select(
        *key, "published_at", "poll_row_id", F.to_date("published_at").alias("known_on"),
        F.struct("subject_id", month_of("end_date").alias("month"), F.coalesce("approve_percent", F.lit(0.0)).alias("approve")).alias("reading"))
    daily = latest_by(dated, [*key, "known_on"], order).withColumn("replaced", F.lag("reading").over(Window.partitionBy(*key).orderBy("known_on")))
    changes = (daily.select("known_on", F.explode(F.array(F.struct(F.lit(1).alias("n"), F.col("reading").alias("r")),
                                                          F.struct(F.lit(-1).alias("n"), F.col("replaced").alias("r")))).alias("c"))
               .where(F.col("c.r").isNotNull())
               .groupBy("c.r.subject_id", "c.r.month", "known_on")
               .agg(F.sum("c.n").alias("more"), F.sum(F.col("c.n") * F.col("c.r.approve")).alias("change")))
    so_far = Window.partitionBy("subject_id", "month").orderBy("known_on")
    n_polls = F.sum("more").over(so_far)
    return changes.select("subject_id", "month", "known_on", n_polls.alias("n_polls"),
                          F.when(n_polls > 0, F.sum("change").over(so_far) / n_polls).alias("avg_approve"))


def approval_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a subject's monthly approval has had, as polls were published late or revised."""
    return approval_as_known_of(_polls(spark, tables_dir))


#: The same from the whole table as it stood at the end of every day.
APPROVAL_AS_KNOWN_SQL = """
WITH days AS (SELECT DISTINCT CAST(published_at AS DATE) AS known_on FROM polls),
known AS (
  SELECT known_on, subject_id, strftime(end_date, '%Y-%m') AS month, poll_row_id, coalesce(approve_percent, 0) AS approve
  FROM days JOIN polls ON CAST(published_at AS DATE) <= known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, poll_id, survey_population ORDER BY published_at DESC, poll_row_id DESC) = 1),
months AS (SELECT DISTINCT subject_id, month FROM known),
states AS (
  SELECT m.subject_id, m.month, d.known_on, count(k.poll_row_id) AS n_polls, avg(k.approve) AS avg_approve,
         coalesce(list(k.poll_row_id ORDER BY k.poll_row_id) FILTER (k.poll_row_id IS NOT NULL), []) AS versions
  FROM months m CROSS JOIN days d
  LEFT JOIN known k ON k.known_on = d.known_on AND k.subject_id = m.subject_id AND k.month = m.month GROUP BY ALL)
SELECT subject_id, month, known_on, n_polls, avg_approve FROM states
QUALIFY versions <> lag(versions, 1, []) OVER (PARTITION BY subject_id, month ORDER BY known_on)
"""


#: Base populations and partisan subgroups of the subgroup labels, 'Base (Group)'.
BASE_POPULATIONS = ("Adults", "Registered Voters", "Likely Voters")
SUBGROUPS = ("Democrats", "Independents", "Republicans")


def subgroup_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partisan subgroup's approval minus its poll's overall approval for the same base
    population, on the latest version of every row.

    One pass: the latest rows are labelled with their base population and group, and a window
    over each (poll, base population), at most four rows, attaches the overall row's approval.
    """
    latest = latest_poll_rows(_polls(spark, tables_dir)).select(
        "poll_id", "survey_population", "approve_percent")
    pattern = r"^(" + "|".join(BASE_POPULATIONS) + r") \((" + "|".join(SUBGROUPS) + r")\)$"
    label = F.col("survey_population")
    is_overall = label.isin(*BASE_POPULATIONS)
    is_subgroup = label.isin(*[f"{base} ({group})" for base in BASE_POPULATIONS for group in SUBGROUPS])
    rows = (latest.where(is_overall | is_subgroup)
                  .select("poll_id", "approve_percent", is_overall.alias("_overall"),
                          F.when(is_overall, label).otherwise(F.regexp_extract(label, pattern, 1))
                           .alias("base_population"),
                          F.when(is_overall, F.lit(None).cast("string"))
                           .otherwise(F.regexp_extract(label, pattern, 2)).alias("subgroup")))
    same_base = Window.partitionBy("poll_id", "base_population")
    with_overall = (rows.withColumn("_has_overall", F.max(F.col("_overall").cast("int")).over(same_base))
                        .withColumn("overall_approve",
                                    F.max(F.when(F.col("_overall"), F.col("approve_percent"))).over(same_base)))
    return (with_overall.where(~F.col("_overall") & (F.col("_has_overall") == 1))
                        .select("poll_id", "base_population", "subgroup",
                                F.col("approve_percent").alias("subgroup_approve"), "overall_approve",
                                (F.col("approve_percent") - F.col("overall_approve")).alias("gap")))


def validate_polls_of(polls: DataFrame) -> DataFrame:
    """All poll rows with ``valid`` and the first failing rule as ``reason``."""
    def out_of_range(c):
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 100))

    reason = (F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
               .when(out_of_range("approve_percent") | out_of_range("disapprove_percent")
                     | out_of_range("undecided_percent"), F.lit("percent_out_of_range")))
    return polls.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


VALIDATE_POLLS_SQL = """
SELECT poll_row_id, published_at, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN end_date < start_date THEN 'end_before_start'
                 WHEN (approve_percent IS NOT NULL AND (approve_percent < 0 OR approve_percent > 100))
                   OR (disapprove_percent IS NOT NULL AND (disapprove_percent < 0 OR disapprove_percent > 100))
                   OR (undecided_percent IS NOT NULL AND (undecided_percent < 0 OR undecided_percent > 100))
                 THEN 'percent_out_of_range' END AS reason
  FROM polls)
"""


def validate_polls(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flag every polls row; write valid rows to the clean table ``<output_dir>/validated/valid=true``
    and invalid ones, with their reason, to the quarantine ``<output_dir>/validated/valid=false``,
    in one pass; return (poll_row_id, published_at, valid,
    reason) read back from the two written tables."""
    out = output_dir or work_dir(spark, "validated-polls")
    clean, quarantine = split_and_write(validate_polls_of(_polls(spark, tables_dir)), f"{out}/validated")
    return (clean.select("poll_row_id", "published_at", F.lit(True).alias("valid"),
                         F.lit(None).cast("string").alias("reason"))
                 .unionByName(quarantine.select("poll_row_id", "published_at", F.lit(False).alias("valid"), "reason")))


SUBGROUP_GAP_SQL = r"""
WITH d AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY poll_id, survey_population
                                          ORDER BY published_at DESC, poll_row_id DESC) AS rn
             FROM polls) WHERE rn = 1),
s AS (SELECT poll_id,
             regexp_extract(survey_population, '^(Adults|Registered Voters|Likely Voters) \((Democrats|Independents|Republicans)\)$', 1) AS base_population,
             regexp_extract(survey_population, '^(Adults|Registered Voters|Likely Voters) \((Democrats|Independents|Republicans)\)$', 2) AS subgroup,
             approve_percent AS subgroup_approve
      FROM d WHERE regexp_full_match(survey_population, '(Adults|Registered Voters|Likely Voters) \((Democrats|Independents|Republicans)\)')),
o AS (SELECT poll_id, survey_population AS base_population, approve_percent AS overall_approve
      FROM d WHERE survey_population IN ('Adults', 'Registered Voters', 'Likely Voters'))
SELECT s.poll_id, s.base_population, s.subgroup, s.subgroup_approve, o.overall_approve,
       s.subgroup_approve - o.overall_approve AS gap
FROM s JOIN o ON s.poll_id = o.poll_id AND s.base_population = o.base_population
"""
