"""From raw documents to packed training sequences.

The stages clean documents, drop near duplicates, cut repeated passages and pack what is left.
Each stage takes the documents that the one before kept, as a stored table, and all but the last
return documents with the same columns. Run it with ``run(spark, folder_of_documents)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm import line_quality, packing, repeats, simhash
from pollpulse.llm.common import freeze, read_corpus
from pollpulse.llm.queries import END_OF_TEXT


def _apart(docs: DataFrame) -> DataFrame:
    """The ``text`` of ``docs`` beside the whole row as ``doc``, so that no column clashes with an operator's."""
    return docs.select("text", F.struct(*docs.columns).alias("doc"))


def _with_text(judged: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``columns`` of each ``doc`` with the new ``text`` and its length."""
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return judged.select(*[new.get(c, F.col("doc")[c].alias(c)) for c in columns])


def clean_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole.

    A null or empty text fails; equal rows are judged alike; an empty table stays empty.
    """
    judged = line_quality.judge_lines(_apart(docs))
    # An array of one, exploded, keeps Spark from judging each text once for the filter and once more for the result.
    kept = judged.select("doc", F.explode(F.array("quality")).alias("quality")).where("quality.kept")
    return _with_text(kept, F.col("quality.clean_text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, stored first.

    Documents without words, also those with a null text, form one group; an empty table stays empty.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes.

    So does one with a null or empty text. Of equal rows the one stored first keeps its text.
    """
    cut = repeats.remove_repeats(docs.select("text", "doc_id", F.struct(*docs.columns).alias("doc")))
    return _with_text(cut.where("octet_length(repeats.kept) > 0"), F.col("repeats.kept").cast("string"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in training sequences. Only ``doc_id`` and ``text`` are read;
    a null text holds only the end token; equal rows are packed one by one."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, vocabulary, end_id=END_OF_TEXT["<|endoftext|>"])


STAGES = [
    ("clean lines", clean_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("pack sequences", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``corpus_dir``; each result but the last is stored."""
    docs = read_corpus(spark, corpus_dir, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, corpus_dir)
        if i < len(STAGES):
            docs = freeze(docs, name.replace(" ", "-"))
    return docs
