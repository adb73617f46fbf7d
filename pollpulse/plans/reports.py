"""Plain-text reports in fixed line formats.

Each ``*_lines`` function turns an aggregate into typed rows plus a ``line`` column; each
job writes the lines as a text report (a globally sorted Spark write, with headings where
the format has them) and returns the line table.

Line formats:

* population  ``((<population>,<year>),(<approve>,<disapprove>))``
* affiliation ``(<period>,(<approve>,<disapprove>))``
* hour        ``(<HH>,<n>)``
* sentiment   ``Total <Label> Tweets: <n>`` + line feed +
  ``[Average Favorites: <af> Total Favorites: <tf> Average Retweets: <ar> Total Retweets: <tr>]``

Poll means print with at most three decimals, half-even, with digit grouping; engagement
means print as the shortest decimal with at least one fractional digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.functions.numbers import format_grouped_3, half_up_cents_units, shortest_cents_text
from pollpulse.operators.sentiment import sentiment_label
from pollpulse.plans import polls as poll_plans
from pollpulse.plans import posts as post_plans
from pollpulse.operators.staging import accepted, rejected, stage_scored_posts
from pollpulse.plans.sentiment import table_scorer
from pollpulse.session import checkpoint_root, work_dir
from pollpulse.sources.sinks import write_text_report
from pollpulse.sources.tables import read_table


def population_lines(by_population: DataFrame) -> DataFrame:
    line = F.concat(F.lit("(("), F.col("survey_population"), F.lit(","), F.col("year").cast("string"),
                    F.lit("),("), format_grouped_3("avg_approve"), F.lit(","),
                    format_grouped_3("avg_disapprove"), F.lit("))"))
    return by_population.select("subject_id", "survey_population", "year", line.alias("line"))


def affiliation_lines(by_period: DataFrame) -> DataFrame:
    """Lines from :func:`pollpulse.plans.polls.approval_by_affiliation_periods_of`."""
    line = F.concat(F.lit("("), F.col("period"), F.lit(",("), format_grouped_3("avg_approve"), F.lit(","),
                    format_grouped_3("avg_disapprove"), F.lit("))"))
    return by_period.select("subject_id", "party_affiliation", "period_kind", "period", line.alias("line"))


def hour_lines(by_hour: DataFrame) -> DataFrame:
    line = F.concat(F.lit("("), F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(","),
                    F.col("n_posts").cast("string"), F.lit(")"))
    return by_hour.select("account_id", "hour", line.alias("line"))


def sentiment_lines(scored_accepted: DataFrame) -> DataFrame:
    """Report lines per (account_id, sentiment) from scored rows with both counts."""
    agg = (scored_accepted.groupBy("account_id", "sentiment")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("favorites").alias("tf"), F.sum("retweets").alias("tr")))
    line = F.concat(
        F.lit("Total "), sentiment_label(F.col("sentiment")), F.lit(" Tweets: "), F.col("n").cast("string"),
        F.lit("\n[Average Favorites: "), shortest_cents_text(half_up_cents_units("tf", "n")),
        F.lit(" Total Favorites: "), F.col("tf").cast("long").cast("string"),
        F.lit(" Average Retweets: "), shortest_cents_text(half_up_cents_units("tr", "n")),
        F.lit(" Total Retweets: "), F.col("tr").cast("long").cast("string"), F.lit("]"))
    return agg.select("account_id", "sentiment", line.alias("line"))


def stored(lines: DataFrame) -> DataFrame:
    """Compute a line table once and keep it in the session's shared checkpoint folder.

    A report reads its lines twice (headings and body) and the job returns them as well;
    without this the aggregate behind the lines, and the scan of its input, would run for
    every use.
    """
    checkpoint_root(lines.sparkSession)
    return lines.checkpoint(eager=True)


def write_population_report(lines: DataFrame, path: str) -> None:
    """One section per subject, lines in population and year order."""
    heading = F.concat(F.lit("---- SUBJECT "), F.col("subject_id").cast("string"), F.lit(" BY POPULATION ----"))
    write_text_report(lines, path, order=["survey_population", "year"], heading=heading, section=["subject_id"])


def write_affiliation_report(lines: DataFrame, path: str) -> None:
    """One section per subject, affiliation and period kind, lines in period order."""
    heading = F.concat(F.lit("---- SUBJECT "), F.col("subject_id").cast("string"), F.lit(" "),
                       F.upper(F.col("party_affiliation")), F.lit(" POLLSTERS, BY "),
                       F.upper(F.col("period_kind")), F.lit(" ----"))
    write_text_report(lines, path, order=["period"], heading=heading,
                      section=["subject_id", "party_affiliation", "period_kind"])


def write_hour_report(lines: DataFrame, path: str) -> None:
    """One section per account, lines in hour order."""
    heading = F.concat(F.lit("---- ACCOUNT "), F.col("account_id").cast("string"), F.lit(" POSTS BY HOUR ----"))
    write_text_report(lines, path, order=["hour"], heading=heading, section=["account_id"])


def write_sentiment_report(lines: DataFrame, path: str) -> None:
    """One section per account, headed by the account, lines in class order."""
    heading = F.concat(F.lit("Account "), F.col("account_id").cast("string"), F.lit(" engagement by sentiment"))
    write_text_report(lines, path, order=["sentiment"], heading=heading, section=["account_id"])


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or work_dir(spark, name)


def population_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return one line per subject, population and start year."""
    lines = stored(population_lines(poll_plans.approval_by_population(spark, tables_dir)))
    write_population_report(lines, _out(spark, output_dir, "population-report"))
    return lines


def affiliation_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return yearly and monthly lines per subject and affiliation; the text report
    has one section, with a heading, per subject, affiliation and period kind."""
    lines = stored(affiliation_lines(
        poll_plans.approval_by_affiliation_periods_of(read_table(spark, tables_dir, "polls"))))
    write_affiliation_report(lines, _out(spark, output_dir, "affiliation-report"))
    return lines.orderBy("subject_id", "party_affiliation", "period_kind", "period")


def hour_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the posting-hour histogram lines, by account then hour."""
    lines = stored(hour_lines(post_plans.posts_by_hour(spark, tables_dir)))
    write_hour_report(lines, _out(spark, output_dir, "hour-report"))
    return lines.orderBy("account_id", "hour")


def sentiment_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return one engagement line per account and class, with a heading naming
    the account; rows with a missing count are quarantined under ``output_dir``."""
    out = _out(spark, output_dir, "sentiment-report")
    posts = read_table(spark, tables_dir, "posts")
    staged = stage_scored_posts(posts, table_scorer(spark, tables_dir), f"{out}/staged",
                                narrow=["account_id", "favorites", "retweets"])
    rejected(staged, posts.columns).write.mode("errorifexists").parquet(f"{out}/quarantine")
    lines = stored(sentiment_lines(accepted(staged)))
    write_sentiment_report(lines, f"{out}/report")
    return lines


# --- the results in plain SQL ---------------------------------------------------------

def _fmt3_sql(x: str) -> str:
    """At most three decimals, grouped digits, trailing zeros dropped, in DuckDB SQL."""
    return f"rtrim(rtrim(format('{{:,.3f}}', {x}), '0'), '.')"


def _cents_text_sql(total: str, n: str) -> str:
    cents = f"((200 * {total} + {n}) // (2 * {n}))"
    return (f"regexp_replace(CAST({cents} // 100 AS VARCHAR) || '.' || lpad(CAST({cents} % 100 AS VARCHAR), 2, '0'),"
            f" '(\\.\\d)0$', '\\1')")


POPULATION_REPORT_SQL = f"""
WITH g AS (SELECT subject_id, survey_population, CAST(year(start_date) AS INT) AS year,
                  avg(coalesce(approve_percent, 0)) AS a, avg(coalesce(disapprove_percent, 0)) AS d
           FROM polls GROUP BY 1, 2, 3)
SELECT subject_id, survey_population, year,
       '((' || survey_population || ',' || year || '),(' || {_fmt3_sql('a')} || ',' || {_fmt3_sql('d')} || '))' AS line
FROM g
"""

AFFILIATION_REPORT_SQL = f"""
WITH e AS (SELECT * FROM polls WHERE party_affiliation IN ('Democrat', 'Republican', 'None')),
g AS (SELECT subject_id, party_affiliation, 'year' AS period_kind, CAST(year(end_date) AS VARCHAR) AS period,
             avg(coalesce(approve_percent, 0)) AS a, avg(coalesce(disapprove_percent, 0)) AS d
      FROM e GROUP BY 1, 2, 3, 4
      UNION ALL
      SELECT subject_id, party_affiliation, 'month', strftime(end_date, '%Y-%m'),
             avg(coalesce(approve_percent, 0)), avg(coalesce(disapprove_percent, 0))
      FROM e GROUP BY 1, 2, 3, 4)
SELECT subject_id, party_affiliation, period_kind, period,
       '(' || period || ',(' || {_fmt3_sql('a')} || ',' || {_fmt3_sql('d')} || '))' AS line
FROM g
"""

HOUR_REPORT_SQL = """
SELECT account_id, hour, '(' || lpad(CAST(hour AS VARCHAR), 2, '0') || ',' || count(*) || ')' AS line
FROM (SELECT account_id, CAST(hour(posted_at) AS INT) AS hour FROM posts WHERE posted_at IS NOT NULL)
GROUP BY 1, 2
"""


def _sentiment_report_sql() -> str:
    from pollpulse.plans.sentiment import _ALL_ROWS_SRC, _SCORED_CTE
    return f"""
WITH {_ALL_ROWS_SRC},
{_SCORED_CTE},
g AS (SELECT account_id, sentiment, count(*) AS n, sum(favorites) AS tf, sum(retweets) AS tr
      FROM scored WHERE favorites IS NOT NULL AND retweets IS NOT NULL GROUP BY 1, 2)
SELECT account_id, sentiment,
       'Total ' || CASE sentiment WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END
       || ' Tweets: ' || n || chr(10) || '[Average Favorites: ' || {_cents_text_sql('tf', 'n')}
       || ' Total Favorites: ' || CAST(tf AS BIGINT) || ' Average Retweets: ' || {_cents_text_sql('tr', 'n')}
       || ' Total Retweets: ' || CAST(tr AS BIGINT) || ']' AS line
FROM g
"""


SENTIMENT_REPORT_SQL = _sentiment_report_sql()

APPROVAL_ANALYSIS_REPORTS_SQL = f"""
SELECT 'population' AS report, concat_ws('|', subject_id, survey_population, year) AS group_key, line
FROM ({POPULATION_REPORT_SQL})
UNION ALL
SELECT 'affiliation', concat_ws('|', subject_id, party_affiliation, period_kind, period), line
FROM ({AFFILIATION_REPORT_SQL})
UNION ALL
SELECT 'hour', concat_ws('|', account_id, hour), line FROM ({HOUR_REPORT_SQL})
UNION ALL
SELECT 'sentiment', concat_ws('|', account_id, sentiment), line FROM ({SENTIMENT_REPORT_SQL})
"""
