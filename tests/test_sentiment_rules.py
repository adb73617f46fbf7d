"""Lexicon scoring rules on small invented posts and word lists."""

import pytest
from pyspark.sql import functions as F

from pollpulse.operators.sentiment import load_word_sets, score_posts

POSITIVE = ["good", "win", "a+", "envious"]
NEGATIVE = ["bad", "wrong", "envious"]

# (text, positive hits, negative hits, class); the texts are made up for the test.
CASES = [
    ("Good good GOOD", 1, 0, 1),
    ("good, bad", 0, 1, -1),
    ("good bad", 1, 1, 0),
    (None, 0, 0, 0),
    ("good\nbad", 0, 0, 0),
    (" win  a+ bad ", 2, 1, 1),
    ("envious", 1, 1, 0),
    ("", 0, 0, 0),
]


@pytest.fixture()
def lexicon(spark):
    rows = [(w, 1) for w in POSITIVE] + [(w, -1) for w in NEGATIVE]
    return spark.createDataFrame(rows, "word string, polarity int")


@pytest.fixture()
def posts(spark):
    return spark.createDataFrame([(str(i), t) for i, (t, *_) in enumerate(CASES)], "post_id string, text string")


@pytest.mark.parametrize("max_inline", [200_000, 0])
def test_hits_and_classes(posts, lexicon, max_inline):
    got = {r.post_id: (r.positive_hits, r.negative_hits, r.sentiment)
           for r in score_posts(posts, lexicon, max_inline_words=max_inline).collect()}
    for i, (_, pos, neg, cls) in enumerate(CASES):
        assert got[str(i)] == (pos, neg, cls), CASES[i]


def test_swap_exchanges_only_non_neutral(posts, lexicon):
    plain = {r.post_id: r.sentiment for r in score_posts(posts, lexicon).collect()}
    swapped = {r.post_id: r.sentiment for r in score_posts(posts, lexicon, swap_polarity=True).collect()}
    assert swapped == {k: -v for k, v in plain.items()}


def test_exchanging_the_lists_mirrors_the_hits(posts, lexicon):
    mirrored = lexicon.withColumn("polarity", -F.col("polarity"))
    a = {r.post_id: (r.positive_hits, r.negative_hits) for r in score_posts(posts, lexicon).collect()}
    b = {r.post_id: (r.negative_hits, r.positive_hits) for r in score_posts(posts, mirrored).collect()}
    assert a == b


def test_empty_entry_matches_empty_tokens(spark):
    lexicon = spark.createDataFrame([("", -1), ("ok", 1)], "word string, polarity int")
    posts = spark.createDataFrame([("1", "ok  ok"), ("2", "ok"), ("3", "")], "post_id string, text string")
    got = {r.post_id: (r.positive_hits, r.negative_hits) for r in score_posts(posts, lexicon).collect()}
    assert got == {"1": (1, 1), "2": (1, 0), "3": (0, 1)}


def test_capitalised_and_padded_entries_never_match(spark):
    lexicon = spark.createDataFrame([("Great", 1), ("sad ", -1)], "word string, polarity int")
    posts = spark.createDataFrame([("1", "great sad GREAT")], "post_id string, text string")
    row = score_posts(posts, lexicon).collect()[0]
    assert (row.positive_hits, row.negative_hits, row.sentiment) == (0, 0, 0)


def test_size_check_switches_to_join_form(spark, lexicon):
    assert load_word_sets(lexicon, max_words=100) is not None
    assert load_word_sets(lexicon, max_words=3) is None


def test_forms_agree_on_real_posts(spark, sf001):
    from pollpulse.sources.tables import read_table
    posts = read_table(spark, sf001, "posts").select("post_id", "collected_at", "text")
    lexicon = read_table(spark, sf001, "opinion_words")
    inline = score_posts(posts, lexicon).select("post_id", "collected_at", "positive_hits", "negative_hits")
    joined = score_posts(posts, lexicon, max_inline_words=0).select(
        "post_id", "collected_at", "positive_hits", "negative_hits")
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_scoring_matches_a_brute_force_scorer(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    words = st.text(alphabet="abAB+-!@", min_size=0, max_size=3)
    cases = []

    @settings(max_examples=200, deadline=None, derandomize=True)
    @given(st.lists(st.text(alphabet="abAB+-!@ \n", max_size=30) | st.none(), min_size=1, max_size=5),
           st.lists(words, max_size=6), st.lists(words, max_size=6))
    def collect(texts, positive, negative):
        cases.append((texts, positive, negative))

    collect()
    for i, (texts, positive, negative) in enumerate(cases[:40]):
        lexicon = spark.createDataFrame([(w, 1) for w in positive] + [(w, -1) for w in negative],
                                        "word string, polarity int")
        posts = spark.createDataFrame([(str(j), t) for j, t in enumerate(texts)], "post_id string, text string")
        for max_inline in (None, 0):
            got = {r.post_id: (r.positive_hits, r.negative_hits, r.sentiment)
                   for r in score_posts(posts, lexicon, max_inline_words=max_inline).collect()}
            for j, t in enumerate(texts):
                tokens = set(t.lower().split(" ")) if t is not None else set()
                p, n = len(tokens & set(positive)), len(tokens & set(negative))
                assert got[str(j)] == (p, n, (p > n) - (p < n)), (t, positive, negative, max_inline)
