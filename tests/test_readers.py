"""CSV and word-list readers: binding by header name, quoting, blanks and failures."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pollpulse.plans.posts import posts_by_hour_of
from pollpulse.sources.csv import read_polls_csv, read_posts_csv, read_posts_csv_strict
from pollpulse.sources.exports import read_exports
from pollpulse.sources.lexicon import read_lexicon


def write(text, name="part.csv"):
    folder = tempfile.mkdtemp(prefix="pollpulse-reader-")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return folder


# Made-up post exports for the test, headers in a different order from the usual export.
POSTS_CSV = ('Retweets,Tweet ID,Date,Text,Favorites\n'
             '12,123456789012345678,2016-11-08 13:05:00,"He said ""win"", twice\nthen left  ",7\n'
             ',123456789012345679,2016-11-08 20:00:00,plain,\n'
             '3,123456789012345680,2016-11-09 00:00:00,"",4\n')


def test_posts_lenient_binds_by_name_and_defaults_blanks(spark):
    rows = {r.post_id: r for r in read_posts_csv(spark, write(POSTS_CSV)).collect()}
    first = rows["123456789012345678"]
    assert first.text == 'He said "win", twice\nthen left  '
    assert (first.favorites, first.retweets) == (7, 12)
    assert str(first.posted_at) == "2016-11-08 13:05:00"
    second = rows["123456789012345679"]
    assert (second.favorites, second.retweets) == (0, 0)
    assert rows["123456789012345680"].text is None


def test_posts_strict_quarantines_blank_and_malformed(spark):
    text = POSTS_CSV + '5,123456789012345681,2016-11-09 01:00:00,x,abc\n'
    quarantine = tempfile.mkdtemp(prefix="pollpulse-quarantine-") + "/q"
    kept = read_posts_csv_strict(spark, write(text), quarantine)
    assert sorted(r.post_id for r in kept.collect()) == ["123456789012345678", "123456789012345680"]
    rejected = {r["Tweet ID"]: (r.offending_field, r.problem) for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {"123456789012345679": ("Favorites", "empty"),
                        "123456789012345681": ("Favorites", "not_an_integer")}


def test_posts_lenient_fails_on_malformed_count(spark):
    text = 'Text,Date,Favorites,Retweets,Tweet ID\nx,2016-11-09 01:00:00,abc,1,1\n'
    with pytest.raises(Exception):
        read_posts_csv(spark, write(text)).collect()


def test_missing_id_header_gives_null_ids(spark):
    text = 'Text,Date,Favorites,Retweets\nx,2016-11-09 01:00:00,1,1\n'
    assert read_posts_csv(spark, write(text)).collect()[0].post_id is None


POLL_HEADER = ("poll_row_id,poll_id,subject_id,survey_organization,party_affiliation,start_date,end_date,"
               "survey_method,survey_question,survey_population,survey_sample,approve_percent,"
               "disapprove_percent,undecided_percent,margin_of_error,published_at")


def test_polls_missing_required_column_fails(spark):
    header = POLL_HEADER.replace("party_affiliation,", "")
    row = "1,1,1,Org,2020-01-01,2020-01-02,Internet,,Adults,100,50,40,,,2020-01-03 00:00:00"
    with pytest.raises(AnalysisException):
        read_polls_csv(spark, write(header + "\n" + row + "\n")).collect()


def test_polls_keep_text_exactly(spark):
    # A made-up poll row with a quoted comma, doubled quotes, a line break and an accent.
    row = ('1,2,3," Org, Inc. ",None,2020-01-01,2020-01-02,Internet,"Do you ""approve""?\nÉtat",'
           'Adults (Democrats),,50.5,40,,,2020-01-03 10:00:00.25')
    got = read_polls_csv(spark, write(POLL_HEADER + "\n" + row + "\n")).collect()[0]
    assert got.survey_organization == " Org, Inc. "
    assert got.survey_question == 'Do you "approve"?\nÉtat'
    assert got.survey_sample is None and got.approve_percent == 50.5
    assert str(got.published_at) == "2020-01-03 10:00:00.250000"


def test_word_lists_are_taken_line_by_line(spark):
    pos = write("good\n\ngood\nNice \n", "positive.txt")
    neg = write("bad\n", "negative.txt")
    rows = sorted((r.word, r.polarity) for r in read_lexicon(spark, pos, neg).collect())
    assert rows == [("", 1), ("Nice ", 1), ("bad", -1), ("good", 1), ("good", 1)]


def test_malformed_values_fail_without_ansi_mode(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        bad_count = 'Text,Date,Favorites,Retweets,Tweet ID\nx,2016-11-09 01:00:00,abc,1,1\n'
        with pytest.raises(Exception):
            read_posts_csv(spark, write(bad_count)).collect()
        bad_date = 'Text,Date,Favorites,Retweets,Tweet ID\nx,yesterday,1,1,1\n'
        with pytest.raises(Exception):
            read_posts_csv(spark, write(bad_date)).collect()
        row = "1,1,1,Org,None,2020-01-01,2020-01-02,Internet,,Adults,many,50,40,,,2020-01-03 00:00:00"
        with pytest.raises(Exception):
            read_polls_csv(spark, write(POLL_HEADER + "\n" + row + "\n")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_posts_strict_can_fail_instead(spark):
    with pytest.raises(Exception):
        read_posts_csv_strict(spark, write(POSTS_CSV), on_reject="fail").collect()
    clean = 'Text,Date,Favorites,Retweets,Tweet ID\nx,2016-11-09 01:00:00,3,4,1\n'
    assert read_posts_csv_strict(spark, write(clean), on_reject="fail").collect()[0].favorites == 3


# A made-up header of exports about one subject.
SUBJECT_HEADER = ("survey_organization,party_affiliation,start_date,end_date,survey_method,survey_question,survey_population,"
               "survey_sample,approve_percent,disapprove_percent,undecided_percent,margin_of_error\n")


def test_polls_about_one_subject_need_no_ids(spark):
    path = write(SUBJECT_HEADER + "Acme,None,2020-01-02,2020-01-04,Phone,,Adults,900,41.5,50,,3\n")
    row = read_polls_csv(spark, path, subject_id=7).first()
    assert (row.subject_id, row.poll_id, row.approve_percent, str(row.end_date)) == (7, None, 41.5, "2020-01-04")


@pytest.mark.parametrize("date, percent", [("2020-01-02 junk", "41"), ("2016", "41"), ("2020-01-02", "NaN"), ("2020-01-02", "50d"), ("2020-13-02", "41")])
def test_malformed_poll_values_fail(spark, date, percent):
    path = write(SUBJECT_HEADER + f"Acme,None,{date},2020-01-04,Phone,,Adults,900,{percent},50,,3\n")
    with pytest.raises(Exception, match="malformed"):
        read_polls_csv(spark, path, subject_id=7).collect()


def test_post_exports_feed_the_hour_histogram(spark):
    path = write("Text,Date,Favorites,Retweets\nhello,2020-01-02 10:30:00,1,2\n")
    posts = read_posts_csv(spark, path, account_id=5)
    assert [tuple(r) for r in posts_by_hour_of(posts).collect()] == [(5, 10, 1)]
    with pytest.raises(Exception, match="malformed"):
        read_posts_csv(spark, write("Text,Date,Favorites,Retweets\nhello,2020-01-02 10:30:00+05:00,1,2\n")).collect()


def test_files_with_another_column_order_fail(spark):
    paths = [write("Text,Date,Favorites,Retweets\na,2020-01-02,1,2\n"), write("Text,Date,Retweets,Favorites\nb,2020-01-02,2,1\n")]
    with pytest.raises(Exception, match="header"):
        read_posts_csv(spark, paths).collect()


@pytest.fixture
def small_blocks(spark):
    """Files are split into blocks far smaller than those of the tests below."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def n_tasks(rows):
    return rows.select(F.spark_partition_id()).distinct().count()


# Made-up texts of posts with line breaks, doubled quotes and stray ones.
TEXTS = ['a\n"b", c\r\n\nd', 'plain', '"\n"', 'x,\n,"', '5" wide', 'é\n' * 40, ',"\n1,2', 'tail\r'] * 5
QUOTED = ['"' + t.replace('"', '""') + '"' if set(t) & set('\n\r,') or t[0] == '"' else t for t in TEXTS]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_split_inside_quoted_fields(spark, small_blocks, end):
    path = write(end + end.join(["Date,Text,Favorites,Retweets", *(f"2020-01-02,{t},{i}," for i, t in enumerate(QUOTED))]))
    posts = read_posts_csv(spark, path)
    assert sorted((r.favorites, r.text, r.retweets) for r in posts.collect()) == [(i, t, 0) for i, t in enumerate(TEXTS)]
    assert n_tasks(posts) > 2


def test_strict_posts_of_large_files_are_split(spark, small_blocks):
    path = write("\n".join(["Retweets,Date,Text,Favorites", *(f"{i if i % 3 else ''},2020-01-02,{t},{i}" for i, t in enumerate(QUOTED))]))
    quarantine = tempfile.mkdtemp(prefix="pollpulse-quarantine-") + "/q"
    posts = read_posts_csv_strict(spark, path, quarantine)
    assert sorted((r.favorites, r.text, r.retweets) for r in posts.collect()) == [(i, t, i) for i, t in enumerate(TEXTS) if i % 3]
    assert sorted((int(r.Favorites), r.Text) for r in spark.read.parquet(quarantine).collect()) == [(i, t) for i, t in enumerate(TEXTS) if i % 3 == 0]
    assert n_tasks(posts) > 2


def test_large_exports_are_split(spark, small_blocks):
    path = write("\n".join(["Retweets,Date,Text,Favorites", *(f",2020-01-02,{t},{i}" for i, t in enumerate(QUOTED))]))
    records = read_exports(spark, {path: 7}, ["Text", "Favorites", "Tweet ID", "Date", "Retweets"], ["Text"])
    assert sorted((int(r.Favorites), r.Text, r.subject_id, r["Tweet ID"]) for r in records.collect()) == [(i, t, 7, None) for i, t in enumerate(TEXTS)]
    assert n_tasks(records) > 2
