"""Token counts of whole documents, by looking up the lengths of their space-separated parts.

A piece of the vocabulary never continues past a space, so a document has as many tokens as
its parts have together. The corpus's most frequent parts and their lengths are broadcast as
one compact table of fixed size; every worker encodes what the table lacks, once, into a cache
of its own. No part is ever shuffled to find its length, so frequent words cannot skew a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollpulse.llm.common import text_blocks

#: Entries of the broadcast table. It decides how often workers encode, never a count.
TABLE_SIZE = 8_192

#: A worker forgets its cache beyond so many entries, and never keeps parts longer than this.
CACHE_SIZE, LONGEST_CACHED = 500_000, 64

#: Characters looked up at once, which bounds a worker's memory.
BLOCK_CHARS = 4_000_000

_RUNS = re.compile(" +[^ ]*")


@lru_cache(maxsize=2)
def _model(proto: bytes):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def parts_of(text: str) -> list[str]:
    """The text cut before every run of spaces, without the first space of each run. (The model
    puts a space before the text itself, and writes spaces as U+2581, so that sign counts as one.)"""
    text = text.replace("\u2581", " ")
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [run[1:] for run in _RUNS.findall(" " + text)]
    return text.split(" ")


def _lengths(model, parts: list[str]) -> Iterator[tuple[str, int]]:
    """An empty part is a lone space: one token, though the model gives none for an empty text."""
    return zip(parts, (len(ids) or 1 for ids in model.encode(parts, num_threads=1)), strict=True)


def frequent_parts(docs: DataFrame, *, text_col: str = "text", size: int = TABLE_SIZE) -> list[str]:
    """The ``size`` most frequent parts of the corpus. All texts are counted; each task passes on
    its own ``2 * size`` most frequent parts, so what is gathered has a fixed bound per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_CHARS):
                for text in block:
                    seen.update(parts_of(text))
                if len(seen) > 8 * size:
                    seen = Counter(dict(seen.most_common(4 * size)))
        top = [(part, n) for part, n in seen.most_common(2 * size) if n > 1 and len(part) <= LONGEST_CACHED]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["part", "n"])

    counted = docs.select(text_col).mapInArrow(count, "part string, n long")
    top = counted.groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(size)
    return [row.part for row in top.collect()]  # at most ``size`` short words


def count_tokens(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or end tokens.

    ``model_path`` is a SentencePiece model whose pieces hold spaces only at their start. It is
    read here and sent to the workers. A null text counts as an empty one, with no tokens.
    Repeated rows and repeated or null ids are counted one by one; other columns are not read.
    """
    with open(model_path, "rb") as file:
        proto = file.read()
    model = _model(proto)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("this model has pieces that continue past a space")
    table = docs.sparkSession.sparkContext.broadcast((proto, dict(_lengths(model, frequent_parts(docs, text_col=text_col)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, frequent = table.value
        model, known = _model(proto), dict(frequent)
        for batch in batches:
            counts: list[int] = []
            for block in text_blocks(batch.column(1), BLOCK_CHARS):
                parts = [parts_of(text) for text in block]
                missing = list({part for some in parts for part in some if part not in known})
                known.update(_lengths(model, missing))
                counts += [sum(map(known.__getitem__, some)) for some in parts]
                for part in missing:
                    if len(part) > LONGEST_CACHED:
                        del known[part]
                if len(known) > CACHE_SIZE:
                    known = dict(frequent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(F.col(id_col), F.col(text_col), n_bytes.alias("n_bytes")).mapInArrow(count, schema)
