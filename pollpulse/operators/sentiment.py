"""Lexicon sentiment scoring of posts.

A post's tokens are its lower-cased text split at single spaces. ``positive_hits`` is the
number of *distinct* tokens equal, exactly as stored, to an entry of polarity 1, and
``negative_hits`` likewise for -1. A word in both lists counts on both sides and a repeated
entry counts once. The class is 1 when positive hits exceed negative hits, -1 when fewer,
and 0 otherwise (ties and posts without hits are neutral).

Two physical forms give the same hits:

* **inline** (default): the word lists become hash sets inside the plan. Each post's text is
  split once, the distinct tokens found in either list are kept
  (``array_distinct(filter(tokens, t -> t IN all_words))``, one lookup per token), and each
  polarity is counted on that short array. No shuffle, no row key, and the lists reach every
  task with the plan itself. Used when the lists hold at most ``max_inline_words`` distinct
  entries, which is checked with a bounded collect first.
* **join**: for a larger lexicon, the distinct texts are exploded into distinct tokens,
  joined to the lexicon table, counted per text and joined back. Spark chooses broadcast or
  shuffle joins by size, and adaptive execution splits skewed tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.functions.text import tokens_of

#: Largest number of distinct (word, polarity) entries embedded in a plan as hash sets.
DEFAULT_MAX_INLINE_WORDS = 20_000


@dataclass(frozen=True)
class WordSets:
    """The distinct entries of each polarity, exactly as stored."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    def all_words(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.positive) | set(self.negative)))


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, polarity) pairs with a polarity of 1 or -1."""
    return (lexicon.select("word", F.col("polarity").cast("int").alias("polarity"))
                   .where(F.col("word").isNotNull() & F.col("polarity").isin(1, -1))
                   .distinct())


def load_word_sets(lexicon: DataFrame, max_words: int | None = None) -> WordSets | None:
    """Bring the word lists to the driver if, and only if, they hold at most ``max_words``
    (default :data:`DEFAULT_MAX_INLINE_WORDS`) distinct entries; otherwise return None so
    callers take the join form."""
    if max_words is None:
        max_words = DEFAULT_MAX_INLINE_WORDS
    if max_words <= 0:
        return None
    # One bounded job: at most max_words + 1 rows ever reach the driver.
    rows = lexicon_entries(lexicon).limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    pos, neg = [], []
    for row in rows:
        (pos if row.polarity == 1 else neg).append(row.word)
    return WordSets(tuple(sorted(pos)), tuple(sorted(neg)))


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_sql(value_sql: str, words: Sequence[str]) -> str:
    return f"{value_sql} IN ({', '.join(sql_string(w) for w in words)})" if words else "false"


def _filtered_tokens_sql(tokens_sql: str, words: tuple[str, ...]) -> str:
    return f"filter({tokens_sql}, t -> {_in_sql('t', words)})"


def _tokens_sql(text_col: str) -> str:
    return f"coalesce(split(lower(`{text_col}`), ' ', -1), cast(array() as array<string>))"


def matching_tokens(text_col: str, words: tuple[str, ...]) -> Column:
    """The distinct tokens of ``text_col`` that are in ``words``."""
    return F.expr(f"array_distinct({_filtered_tokens_sql(_tokens_sql(text_col), words)})")


def classify(positive: Column, negative: Column) -> Column:
    """1 if positive > negative, -1 if fewer, else 0."""
    return (F.when(positive > negative, F.lit(1))
             .when(positive < negative, F.lit(-1))
             .otherwise(F.lit(0))).cast("int")


def _hits_by_join(df: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    texts = df.select(F.col(text_col).alias("_pp_text")).where(F.col("_pp_text").isNotNull()).distinct()
    tokens = texts.select("_pp_text", F.explode(F.array_distinct(tokens_of("_pp_text"))).alias("_pp_tok"))
    entries = lexicon_entries(lexicon).withColumnRenamed("word", "_pp_tok")
    hits = (tokens.join(entries, "_pp_tok")
                  .groupBy("_pp_text")
                  .agg(F.count_if(F.col("polarity") == 1).alias("_pp_pos"),
                       F.count_if(F.col("polarity") == -1).alias("_pp_neg")))
    joined = df.join(hits, df[text_col] == hits["_pp_text"], "left").drop("_pp_text")
    return (joined.withColumn("positive_hits", F.coalesce(F.col("_pp_pos"), F.lit(0)).cast("long"))
                  .withColumn("negative_hits", F.coalesce(F.col("_pp_neg"), F.lit(0)).cast("long"))
                  .drop("_pp_pos", "_pp_neg"))


def score_posts(df: DataFrame, lexicon: DataFrame | WordSets, *, text_col: str = "text",
                swap_polarity: bool = False,
                max_inline_words: int | None = None) -> DataFrame:
    """Add ``positive_hits``, ``negative_hits`` and ``sentiment`` to every row of ``df``.

    ``lexicon`` is a (word, polarity) DataFrame or already-loaded :class:`WordSets`.
    With ``swap_polarity`` the class compares the two counts the other way round, which
    reproduces reports that printed positive and negative under each other's label.
    """
    sets = lexicon if isinstance(lexicon, WordSets) else load_word_sets(lexicon, max_inline_words)
    if sets is not None:
        # Split once, keep the distinct tokens found in either list (one hash lookup per
        # token), then count each polarity on that short array.
        matched = df.withColumn("_pp_matched", matching_tokens(text_col, sets.all_words()))
        scored = matched.withColumns({
            "positive_hits": F.expr(f"CAST(size({_filtered_tokens_sql('_pp_matched', sets.positive)}) AS BIGINT)"),
            "negative_hits": F.expr(f"CAST(size({_filtered_tokens_sql('_pp_matched', sets.negative)}) AS BIGINT)"),
        }).drop("_pp_matched")
    else:
        scored = _hits_by_join(df, lexicon, text_col)
    pos, neg = F.col("positive_hits"), F.col("negative_hits")
    return scored.withColumn("sentiment", classify(neg, pos) if swap_polarity else classify(pos, neg))


def score_phrases(df: DataFrame, lexicon: DataFrame, keys: list[str], *, text_col: str = "text") -> DataFrame:
    """Hits and class per distinct ``keys``, for a ``lexicon`` whose entries may hold several words.

    An entry is found where all its tokens follow one another; single words count as in :func:`score_posts`, also inside
    a phrase. Rows with equal keys must be copies. Only at tokens that end some entry, runs of tokens as long as some entry are
    looked up, each as one term. So a post meets only the entries that it holds, however many end with the same word, and
    only hits are exchanged. If more than :data:`DEFAULT_MAX_INLINE_WORDS` tokens end entries, the runs at every token are looked up.
    """
    entries, parts = lexicon_entries(lexicon), F.split("word", " ", -1)
    lengths = [r.n for r in entries.select(F.size(parts).alias("n")).distinct().collect()]  # a few small numbers
    last = [r.token for r in entries.select(F.element_at(parts, -1).alias("token")).distinct().limit(DEFAULT_MAX_INLINE_WORDS + 1).collect()]

    # The leading null stands for the post itself, so that one without hits keeps its row.
    none = F.lit(None).cast("string")
    ends = (df.select(*keys, tokens_of(text_col).alias("_pp_tokens"))
            .select(*keys, "_pp_tokens", F.posexplode(F.concat(F.array(none), "_pp_tokens")).alias("_pp_at", "_pp_end")))
    if len(last) <= DEFAULT_MAX_INLINE_WORDS:
        ends = ends.where(f"_pp_end IS NULL OR {_in_sql('_pp_end', last)}")
    at = F.col("_pp_at")
    runs = [F.when(at >= n, F.array_join(F.slice("_pp_tokens", at - n + 1, n), " ")) for n in sorted(lengths)]
    found = (ends.select(*keys, F.explode(F.array(*runs or [none])).alias("word"))
             .join(entries, "word", "left").where(F.col("word").isNull() | F.col("polarity").isNotNull()).distinct())
    hits = found.groupBy(*keys).agg(F.count_if(F.col("polarity") == 1).alias("positive_hits"), F.count_if(F.col("polarity") == -1).alias("negative_hits"))
    return hits.withColumn("sentiment", classify(F.col("positive_hits"), F.col("negative_hits")))


def sentiment_label(sentiment: Column) -> Column:
    """'Positive', 'Negative' or 'Neutral' for 1, -1 or 0."""
    return (F.when(sentiment == 1, F.lit("Positive"))
             .when(sentiment == -1, F.lit("Negative"))
             .otherwise(F.lit("Neutral")))
