"""License mentions and notices in running text, found by diagonal voting.

Every document is cut into rolling three-word hashes, which are joined with the positions of
the same hashes in a short list of phrases and notices. Hits that lie on one diagonal
(document position minus template position) belong to one copy of the template, so votes are
counted per diagonal. A phrase counts where its diagonal is complete. A notice may have lost or
gained words, which shifts it to neighbouring diagonals; those are merged into one span, whose
coverage and length are then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollpulse.llm.common import let, lower_ascii, words_of

#: What separates words here: every ASCII character but letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Exact phrases and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Openings of well-known license notices and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}

GRAM = 3

#: Diagonals this many words apart, or closer, can belong to one edited copy of a notice.
MAX_SHIFT = 8

#: Least share of a notice's three-word sequences that a copy must hold.
MIN_COVERAGE = 0.6


def _grams(words: Column) -> Column:
    """Hashes of all runs of ``GRAM`` words, by position."""
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, GRAM)])))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per three-word hash and position of every template."""
    rows = [(i, text, label, exact) for i, (text, label, exact) in enumerate(
        [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()])]
    table = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    return (table.withColumn("grams", _grams(words_of(F.col("text"), NOT_WORD)))
            .select("template", "label", "exact", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram")))


def scan_licenses(docs: DataFrame, *, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``matches``.

    ``matches`` is an array of (label, exact, first, last, coverage): a phrase or notice and the
    positions of its first and last word, in order. It is empty where nothing is found, also
    for a null or empty text. Repeated rows and repeated or null ids are scanned one by one.
    Phrases need at least three words. Other columns of ``docs`` are not read.
    """
    # The template table is as long as the phrases and notices given, whatever the corpus.
    templates = F.broadcast(template_positions(docs.sparkSession, phrases, notices))
    words = words_of(lower_ascii(F.col(text_col)), NOT_WORD)
    parts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), let(
        words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _grams(w).alias("grams"))).alias("d"))
    # The leading null stands for the document itself, so that one without hits keeps its row.
    hits = (parts.select("id", "row", "d.n_words", F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "d.grams")).alias("pos", "gram"))
            .join(templates, "gram", "left").where(F.col("template").isNotNull() | (F.col("pos") == 0))
            .withColumn("pos", F.col("pos") - 1)
            .repartition("row"))

    diagonals = (hits.groupBy("row", "template", (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                      F.first("exact").alias("exact"), F.first("n_grams").alias("n_grams"), F.count("at").alias("votes"),
                      F.min("pos").alias("start"), F.max("pos").alias("end"))
                 .where(F.col("template").isNull() | ~F.col("exact") | (F.col("votes") == F.col("n_grams"))))

    # Copies of a notice lie a notice's length apart at least, edits within one only a few diagonals.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy("row", "template", "span")
             .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                  F.first("exact").alias("exact"), F.first("n_grams").alias("n_grams"), F.sum("votes").alias("votes"),
                  F.min("start").alias("first"), (F.max("end") + GRAM - 1).alias("last")))

    coverage = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    verified = F.col("exact") | ((coverage >= MIN_COVERAGE) & (F.col("last") - F.col("first") < 1.5 * (F.col("n_grams") + GRAM)))
    match = F.when(verified, F.struct("first", "last", "label", "exact", coverage.alias("coverage")))
    return (spans.groupBy("row").agg(F.first("id").alias(id_col), F.first("n_words").alias("n_words"),
                                     F.array_sort(F.collect_list(match)).alias("matches"))
            .drop("row"))
