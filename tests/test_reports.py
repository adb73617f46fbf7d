"""The text files and quarantines that the report jobs write."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from pollpulse.plans import reports
from pollpulse.plans.batch import run_reports
from pollpulse.plans.sentiment import sentiment_engagement
from pollpulse.sources.tables import read_table
from tests.helpers import as_multiset


def new_folder():
    return tempfile.mkdtemp(prefix="pollpulse-reports-") + "/out"


def text_of(folder):
    """The report's lines, its part files read in order."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as file:
            lines += file.read().splitlines()
    return lines


def missing_counts(spark, tables_dir):
    return read_table(spark, tables_dir, "posts").where(F.col("favorites").isNull() | F.col("retweets").isNull())


def assert_sections(lines, folder, keys, order, headings):
    """Every section is its heading and then its lines in order."""
    sections = {}
    for row in sorted(lines.collect(), key=lambda r: [(r[k] is not None, r[k]) for k in order]):
        sections.setdefault(tuple(row[k] for k in keys), []).extend(row.line.splitlines())
    text = text_of(folder)
    assert len(text) == len(sections) + sum(map(len, sections.values()))
    for key, body in sections.items():
        at = text.index(headings(*key))
        assert text[at + 1:at + 1 + len(body)] == body


def test_batch_run_writes_every_report_and_the_quarantine(spark, odd_dir):
    out = new_folder()
    lines = run_reports(spark, odd_dir, out)
    for report in ("population", "affiliation", "hour", "sentiment"):
        written = text_of(f"{out}/{report}")
        expected = [part for row in lines.where(F.col("report") == report).collect() for part in row.line.splitlines()]
        assert expected and set(expected) <= set(written)
    rejected = missing_counts(spark, odd_dir)
    assert rejected.count() > 0
    stored = spark.read.parquet(f"{out}/quarantine").drop("reason").select(*rejected.columns)
    assert as_multiset(stored.collect()) == as_multiset(rejected.collect())


def test_report_files_have_a_heading_for_each_section(spark, sf001):
    out = new_folder()
    lines = reports.population_report(spark, sf001, out)
    assert_sections(lines, out, ["subject_id"], ["subject_id", "survey_population", "year"], "---- SUBJECT {} BY POPULATION ----".format)

    out = new_folder()
    lines = reports.affiliation_report(spark, sf001, out)
    assert_sections(lines, out, ["subject_id", "party_affiliation", "period_kind"], ["subject_id", "party_affiliation", "period_kind", "period"],
                    lambda subject, party, kind: f"---- SUBJECT {subject} {party.upper()} POLLSTERS, BY {kind.upper()} ----")

    out = new_folder()
    lines = reports.sentiment_report(spark, sf001, out)
    assert_sections(lines, f"{out}/report", ["account_id"], ["account_id", "sentiment"], "Account {} engagement by sentiment".format)


def test_engagement_quarantine_holds_rows_with_missing_counts(spark, odd_dir):
    out = new_folder()
    sentiment_engagement(spark, odd_dir, quarantine_path=out).collect()
    rejected = missing_counts(spark, odd_dir)
    assert as_multiset(spark.read.parquet(out).select(*rejected.columns).collect()) == as_multiset(rejected.collect())
