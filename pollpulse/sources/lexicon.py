"""Reader for opinion word lists: one entry per line, one file (or folder) per polarity.

Lines are taken exactly: no trimming, case folding or comment handling, so an empty line is
the empty word and repeated lines stay repeated. Only a line feed ends a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").option("encoding", "UTF-8").text(paths)


def read_lexicon(spark: SparkSession, positive: str | Sequence[str], negative: str | Sequence[str]) -> DataFrame:
    """(word, polarity) rows: polarity 1 for lines of ``positive``, -1 for ``negative``."""
    pos = _lines(spark, positive).select(F.col("value").alias("word"), F.lit(1).alias("polarity"))
    neg = _lines(spark, negative).select(F.col("value").alias("word"), F.lit(-1).alias("polarity"))
    return pos.unionByName(neg)


def write_word_list(words: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of entries as a word-list folder, one entry per line."""
    words.select(F.col(words.columns[0]).alias("value")).write.mode("errorifexists") \
        .option("lineSep", "\n").text(path)
