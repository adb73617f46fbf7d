"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``MAX_BITS`` bits agree in at least
``8 - MAX_BITS`` of their eight bytes, each at its own position. Distinct fingerprints are
indexed by positional bytes, three at a time: any four of eight positions hold one of the
``POSTINGS`` below, so twenty narrow postings find every pair with enough shared bytes. In a
posting the shared bytes of each pair are tallied, pairs below the guaranteed minimum are
dropped and the rest verified bit by bit. Only links that join something new leave a task, so
a large group of near copies gives about as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollpulse.llm.common import freeze, number_rows, split_groups
from pollpulse.llm.components import connected_components

SHINGLE_WORDS, SEED = 4, 42
MAX_BITS = 4

#: Fingerprints of one posting that are compared at once.
BLOCK = 4_096

#: Positions 0-2, 3-5 and 6-7 form a ring of three classes. Triples inside a class, or with two
#: positions in one class and one in the next, leave no four positions without a triple.
_CLASS = (0, 0, 0, 1, 1, 1, 2, 2)
POSTINGS = [p for p in combinations(range(8), 3)
            if len({_CLASS[i] for i in p}) == 1
            or any([_CLASS[i] for i in p].count(c) == 2 and [_CLASS[i] for i in p].count((c + 1) % 3) == 1 for c in range(3))]


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles: words in a row, A to Z lower-cased, joined by one space.
    A shorter text is one shingle; a text without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = [joined[a:b] for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for lo in range(0, n, 65_536):
        bits = np.unpackbits(hashes[lo:lo + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(2)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["id", "row", "fingerprint"])


def joining_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of the distinct ``prints`` within ``max_bits`` of each other, and no more."""
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            differing = rest ^ at
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            if near.any():
                found = rest[near]
                yield np.full(len(found), at), found
                reached.extend(found)
                rest = rest[~near]


def find_near_duplicates(docs: DataFrame, *, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text",
                         row_col: str | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``row``, ``fingerprint`` (long), ``component_id`` and ``kept``.

    Documents whose fingerprints differ in at most ``max_bits`` (up to 4) bits are linked;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks one document of each
    component: the first stored with that id. ``row`` is the document's number, taken from ``row_col``
    or else counted in this read of ``docs``, so that only a given one can be joined back.
    A null text counts as an empty one, and all texts without words share one fingerprint. Null ids
    come last: a component has one only if all its ids are null. Other columns are not read.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the postings find pairs of up to 4 differing bits")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("row", T.LongType()), T.StructField("fingerprint", T.LongType())])
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    prints = freeze(docs.select(F.col(id_col).alias("id"), row.alias("row"), F.col(text_col).cast("binary").alias("text"))
                    .mapInArrow(_fingerprints, schema), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row")).alias("first")
    distinct = freeze(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")

    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = [F.lit(n << 24) + byte[a] * 65_536 + byte[b] * 256 + byte[c] for n, (a, b, c) in enumerate(POSTINGS)]
    postings = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = postings.groupBy("key").count().where(F.col("count") > BLOCK)
    groups = (split_groups(postings, "key", "fingerprint", sizes, BLOCK)
              .groupBy("key", "part").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for group in batch.column(0) for pair in joining_links(group.values.to_numpy().view(np.uint64), max_bits)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found, strict=True)], ["src", "dst"])

    components = connected_components(groups.select("prints").mapInArrow(link, "src long, dst long"))
    named = distinct.join(components, distinct.fingerprint == components.node, "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    of_print = named.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")
    return (prints.join(of_print, "fingerprint")
            .select(F.col("id").alias(id_col), "row", "fingerprint", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, *, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component that :func:`find_near_duplicates` finds."""
    stored = number_rows(docs)
    texts = stored.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    kept = find_near_duplicates(texts, max_bits=max_bits, id_col="id", text_col="text", row_col="row").where("kept").select("row")
    return stored.join(kept, "row", "left_semi").select("doc.*")
