"""Line-first text cleaning.

Every line of a document is judged on its own: it must hold a punctuated sentence, must not be a
navigation bar and must not be boilerplate or symbol noise. Failing lines are removed, and a
document that loses too much of its text this way is rejected as a whole, as is one that is
too short or repeats itself. Everything is a column expression over the document's own row:
no shuffle and no Python on the executors, whatever the sizes and sources of the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.llm.common import let, words_of

#: Characters that mark noise when they pile up.
SYMBOLS = "#*$%&|<>"

#: Marks that separate the entries of a navigation bar.
NAVIGATION_MARKS = "|»›•·"

#: Phrases of page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service",
               "terms of use", "enable javascript", "lorem ipsum", "skip to content", "back to top",
               "click here to", "subscribe to our newsletter", "share on facebook", "powered by wordpress")

#: A longer line that holds such a phrase is an article about it, not furniture.
FURNITURE_CHARS = 200

#: The end of a sentence: its mark, closing quotes or brackets, then a space or the line's end.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(?:\s|$)"""

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

#: Least share of a document's characters that its passing lines must hold.
MIN_KEPT_SHARE = 0.5


def _count_of(text: Column, characters: str) -> Column:
    left = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return F.length(text) - F.length(left)


def _repeated_words(words: Column) -> Column:
    """Number of words inside ``WINDOW``-word windows that occur at least twice in ``words``."""
    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    single = F.transform(words, lambda w: F.xxhash64(w))
    eights = joined(joined(joined(single, 1), 2), 4)  # windows of 2, 4 and 8 words

    def covered(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        again = let(ranked, lambda r: F.filter(r, lambda e, i: (e["h"] == F.get(r, i + 1)["h"])
                                               | ((i > 0) & (e["h"] == F.get(r, F.greatest(i - 1, F.lit(0)))["h"]))))
        starts = F.array_sort(F.transform(again, lambda e: e["at"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def count(n_windows: Column) -> Column:
        return let(F.slice(eights, 1, n_windows), lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), F.coalesce(covered(w), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")))

    return F.when(F.size(words) > WINDOW, count(F.size(words) - (WINDOW - 1))).otherwise(F.lit(0).cast("long"))


def _passes(line: Column) -> Column:
    """True for a line of prose."""
    furniture = let(F.lower(line), lambda low: reduce(lambda a, b: a | b, [F.contains(low, F.lit(p)) for p in BOILERPLATE]))
    return (line.rlike(SENTENCE_END) & (_count_of(line, SYMBOLS + "!") * 20 <= F.length(line))
            & (_count_of(line, NAVIGATION_MARKS) < 3) & ~((F.length(line) < FURNITURE_CHARS) & furniture))


def judge_lines(docs: DataFrame, *, text_col: str = "text", min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """``docs`` with a struct column ``quality`` holding the measures, verdict and cleaned text.

    Its fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short, or too much of it in repeated eight-word windows), ``clean_text``
    (the passing lines, or the text as it is if all pass) and ``kept``. A null text counts as an empty one and is rejected. Ties
    and repeated rows are judged alike, row by row. A column that is already called ``quality``
    is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def judged(words: Column, lines: Column) -> Column:
        n_words = F.size(words).cast("long")
        word_chars = F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w))
        return F.struct(
            n_words.alias("n_words"), word_chars.alias("word_chars"), _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            let(F.filter(lines, _passes), lambda good: F.when(F.size(good) == F.size(lines), text)
                .otherwise(F.array_join(good, "\n"))).alias("clean_text"),
            F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + F.length(line)).alias("line_chars"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        enough = F.length(m["clean_text"]) >= min_kept_share * m["line_chars"]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), (~failed & enough).alias("kept"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = let(words_of(text), lambda w: let(lines, lambda x: judged(w, x)))
    return docs.withColumn("quality", let(measures, verdict))
