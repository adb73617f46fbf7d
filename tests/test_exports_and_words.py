"""Exports with columns in any order, opinion phrases and topics, on rows made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pollpulse.operators import sentiment
from pollpulse.operators.sentiment import score_phrases, score_posts
from pollpulse.operators.latest import latest_post_snapshots
from pollpulse.plans.exports import poll_export_analysis, post_export_analysis
from pollpulse.plans.sentiment import word_like_lift
from pollpulse.sources.tables import  read_table


@pytest.fixture
def poll_files(tmp_path):
    (tmp_path / "of two").mkdir()
    (tmp_path / "one.csv").write_text(
        'survey_organization,party_affiliation,start_date,end_date,survey_population,approve_percent,disapprove_percent,survey_question\n'
        'Org,Democrat,2019-12-30,2020-01-02,Adults,50,40,"Do you ""approve"",\nor not?"\nOrg,None,2020-01-05,2020-01-06,Adults,,30,\n')
    (tmp_path / "of two" / "a.csv").write_text(
        'end_date,approve_percent,survey_population,party_affiliation,disapprove_percent,start_date,survey_organization\n'
        '2020-02-02,10.5,adults ,None ,20,2020-02-01,Org\n')
    (tmp_path / "of two" / "b.csv").write_text(
        'party_affiliation,survey_organization,survey_population,start_date,end_date,disapprove_percent,approve_percent\n'
        'Republican,Org,Adults,2020-02-01,2020-02-02,1,3\nRepublican,Org,Adults,2020-02-01,2020-02-02,1,3\n')
    return {str(tmp_path / "one.csv"): 1, str(tmp_path / "of two"): 2}


def test_poll_exports_bind_columns_by_their_own_header(spark, poll_files):
    assert sorted(map(tuple, poll_export_analysis(spark, poll_files).collect())) == [
        (1, "affiliation_month", "Democrat", "2020-01", 1, 50.0, 40.0), (1, "affiliation_month", "None", "2020-01", 1, 0.0, 30.0),
        (1, "affiliation_year", "Democrat", "2020", 1, 50.0, 40.0), (1, "affiliation_year", "None", "2020", 1, 0.0, 30.0),
        (1, "population", "Adults", "2019", 1, 50.0, 40.0), (1, "population", "Adults", "2020", 1, 0.0, 30.0),
        (2, "affiliation_month", "Republican", "2020-02", 2, 3.0, 1.0), (2, "affiliation_year", "Republican", "2020", 2, 3.0, 1.0),
        (2, "population", "Adults", "2020", 2, 3.0, 1.0), (2, "population", "adults ", "2020", 1, 10.5, 20.0)]


@pytest.mark.parametrize("old, new", [("party_affiliation", "party"), ("end_date", "ended"), ("10.5", "10,5"), ("2020-02-02", "02.02.2020"), ("10.5", "x")])
def test_bad_poll_exports_fail(spark, poll_files, old, new):
    file = next(p for p in poll_files if p.endswith("of two")) + "/a.csv"
    text = open(file).read()
    with open(file, "w") as out:
        out.write(text.replace(old, new))
    with pytest.raises(Exception, match="lacks|malformed|unknown"):
        poll_export_analysis(spark, poll_files).collect()


def test_post_exports(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Text,Date,Favorites,Retweets,Tweet ID\n"good, good\nday",2020-01-01 05:06:07,3,1,12345678901234567890\nbad,2020-01-01 23:00:00,,1,2\ngood,,4,2,3\n')
    (tmp_path / "b.csv").write_text('Retweets,Tweet ID,Favorites,Date,Text\n7,1,many,2020-01-01 00:00:00,bad\n1,1,5,2020-01-01 00:00:00,\n')
    words = spark.createDataFrame([("good,", 1), ("good", 1), ("bad", -1)], "word string, polarity int")
    rejected = str(tmp_path / "rejected")
    rows = post_export_analysis(spark, {str(tmp_path / "a.csv"): 1, str(tmp_path / "b.csv"): 2}, words, rejected).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "hour", 23, 1, None, None, None, None), (1, "hour", 5, 1, None, None, None, None), (1, "sentiment", 1, 2, 7, 3.5, 3, 1.5),
        (2, "hour", 0, 2, None, None, None, None), (2, "sentiment", 0, 1, 5, 5.0, 1, 1.0)]
    assert sorted((r.offending_field, r.problem) for r in spark.read.parquet(rejected).collect()) == [("Favorites", "empty"), ("Favorites", "not_an_integer")]


def test_phrases_match_a_plain_scan(spark):
    entries = [("good", 1), ("good", 1), ("not good", -1), ("to the  top", 1), ("to", -1), ("", -1), ("Good", 1), ("a b c d e", 1), ("not", 1), ("not", -1), ("top ", 1)]
    texts = [None, "", "good", "not good", "NOT GOOD not good", "to the  top", "to the top", "a b c d e f", "x a b c d", " good ", "top ", "good\nnot good", "nothing"]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "post_id int, text string")
    lexicon = spark.createDataFrame(entries, "word string, polarity int")

    def hits(text, polarity):
        tokens = None if text is None else text.lower().split(" ")
        found = {w for w, p in entries if p == polarity and tokens and any(tokens[i:i + len(w.split(" "))] == w.split(" ") for i in range(len(tokens)))}
        return len(found)

    want = {i: (hits(t, 1), hits(t, -1)) for i, t in enumerate(texts)}
    got = {r.post_id: r for r in score_phrases(posts, lexicon, ["post_id"]).collect()}
    assert {i: (r.positive_hits, r.negative_hits) for i, r in got.items()} == want
    assert all(r.sentiment == (r.positive_hits > r.negative_hits) - (r.positive_hits < r.negative_hits) for r in got.values())
    single = lexicon.where("word not like '% %'")
    assert sorted(map(tuple, score_phrases(posts, single, ["post_id"]).collect())) == sorted(
        (r.post_id, r.positive_hits, r.negative_hits, r.sentiment) for r in score_posts(posts, single).distinct().collect())


def test_phrases_are_looked_up_only_where_an_entry_can_end(spark, monkeypatch):
    lexicon = spark.createDataFrame([("good", 1), ("not good", -1), ("it's", 1), (None, 1), ("x", 0)], "word string, polarity int")
    posts = spark.createDataFrame([("a", "not good good"), ("a", "it's"), (None, "good"), (None, None), ("b", None), ("c", "x"), ("d", "not")], "post_id string, text string")
    # Rows with the same key, also a null one, count together.
    want = {("a", 2, 1, 1), (None, 1, 0, 1), ("b", 0, 0, 0), ("c", 0, 0, 0), ("d", 0, 0, 0)}
    for most, filtered in ((2, True), (1, False)):
        monkeypatch.setattr(sentiment, "DEFAULT_MAX_INLINE_WORDS", most)
        scored = score_phrases(posts, lexicon, ["post_id"])
        assert bool(re.search(r"_pp_end#\d+ IN", scored._jdf.queryExecution().optimizedPlan().toString())) == filtered
        assert len(rows := scored.collect()) == 5 and set(map(tuple, rows)) == want
    assert {tuple(r)[1:] for r in score_phrases(posts, lexicon.limit(0), ["post_id"]).collect()} == {(0, 0, 0)}


def test_word_lift_equals_a_plain_count(spark, odd_dir):
    posts = latest_post_snapshots(read_table(spark, odd_dir, "posts")).where(F.col("favorites").isNotNull()).collect()
    likes, words = {}, {}
    for p in posts:
        likes.setdefault(p.account_id, []).append(p.favorites)
    usual = {account: sum(all_likes) / len(all_likes) for account, all_likes in likes.items()}
    for p in posts:
        for word in set((p.text or "").lower().split(" ")) - {""} if usual[p.account_id] > 0 else ():
            words.setdefault(word, []).append((p.account_id, p.favorites / usual[p.account_id]))
    got = {r.word: (r.n_posts, r.n_accounts, r.lift) for r in word_like_lift(spark, odd_dir).collect()}
    assert got.keys() == words.keys()
    for word, found in words.items():
        assert got[word] == (len(found), len({a for a, _ in found}), pytest.approx(sum(x for _, x in found) / len(found)))
