"""Ready-made corpus jobs over the tables of one folder, with production settings.

Each function takes the session and the folder that holds ``documents``, ``embeddings`` and
``pages``, and applies one operator to the whole table. Token jobs find their vocabulary in
``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm import best_fit, fill_in_middle, licenses, line_quality, merge_replay, packing, repeats, sharding, simhash, token_counts, url_rules, vectors
from pollpulse.llm.common import read_corpus

END_OF_TEXT = {"<|endoftext|>": 50_256}


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal byte size."""
    shards = sharding.shard_by_bytes(read_corpus(spark, corpus_dir, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its component of near duplicates."""
    found = simhash.find_near_duplicates(read_corpus(spark, corpus_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many near vectors of its label every embedding has, and their component."""
    return vectors.find_near_vectors(read_corpus(spark, corpus_dir, "embeddings"))


def line_quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality measures of every document and whether line-first cleaning keeps it."""
    judged = line_quality.judge_lines(read_corpus(spark, corpus_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality.{name}" for name in names])


def bpe_round_trip(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    encoded = merge_replay.encode_documents(read_corpus(spark, corpus_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of up to 2048 tokens."""
    pieces = packing.pack_documents(read_corpus(spark, corpus_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir),
                                    end_id=1, special_tokens=END_OF_TEXT)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Licenses that every document mentions or carries."""
    found = licenses.scan_licenses(read_corpus(spark, corpus_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["exact"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["first"])).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, by site rules and rules mined from them."""
    return url_rules.filter_urls(read_corpus(spark, corpus_dir, "pages"))


def document_token_counts(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    counts = token_counts.count_tokens(read_corpus(spark, corpus_dir, "documents"), _vocabulary("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that also start earlier are removed."""
    cleaned = repeats.remove_repeats(read_corpus(spark, corpus_dir, "documents").select("doc_id", "text"), whole_characters=False)
    return cleaned.select("doc_id", "repeats.n_bytes", (F.col("repeats.n_bytes") - F.octet_length("repeats.kept")).alias("n_removed"),
                          F.size("repeats.runs").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Form, cuts and digest of every document rearranged for fill-in-the-middle training, and the digest of
    the text restored from it."""
    restored = fill_in_middle.restore_documents(fill_in_middle.arrange_documents(read_corpus(spark, corpus_dir, "documents")))
    return restored.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def fewest_sequences(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in as few sequences of 4096 tokens as possible, cutting only longer documents."""
    pieces = best_fit.pack_best_fit(read_corpus(spark, corpus_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
