"""Packing of tokenised documents into as few sequences as possible, planned on piece lengths alone.

Which pieces share a sequence depends only on how many pieces of each length there are. Those counts,
one per possible length however large the corpus is, are planned at once:

* a sequence starts with the longest piece left, and its gap is looked up among the lengths, the sums
  of two lengths and the sums of three lengths that are still available, so that it ends up full;
* where no such combination exists, the longest piece that fits goes in, and the search is repeated;
* the pattern found is used as often as the counts allow, which uses up at least one length soon, so
  the plan stays short.

Every piece then finds its place by its number among the pieces of its length. The numbers come from
counts per task, so no length is gathered in one task, however common it is.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollpulse.llm.common import freeze, text_blocks

#: A worker forgets its words beyond so many, and never keeps longer ones.
CACHE_SIZE, LONGEST_CACHED = 500_000, 64

#: Characters that a task encodes and hands on at a time.
BLOCK_CHARS = 2_000_000

#: Bits for the number of a piece among those of its length.
RANK_BITS = 44


class Cache(dict):
    """Results of ``compute`` by text. Long texts are not kept, and all go when there are too many."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        result = self.compute(text)
        if len(text) <= LONGEST_CACHED:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[text] = result
        return result


class WordEncoder:
    """Encodes texts word by word and remembers the ids of short words.

    For tokenizers that lower-case, drop white space, and never join characters across it, so that a text's
    ids are those of its space-separated words together. Western words are also cut into runs of letters and
    of other characters, which such a tokenizer keeps apart too, but for the apostrophe in "it's".
    """

    RUNS = re.compile("[a-zªµºß-öø-ÿ]+|[^a-zªµºß-öø-ÿ]+")

    def __init__(self, spec: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(spec)
        special = {token.content[0] for token in self.tokenizer.get_added_tokens_decoder().values()}
        western = "".join(chr(i) for i in range(256) if chr(i) != "'" and chr(i) not in special)
        self.is_western = re.compile(f"[{re.escape(western)}]*").fullmatch
        self.words, self.runs = Cache(self._word), Cache(self._run)
        for text in ("Don't stop, it's ÉTÉ5!", "stopping"):
            if self.ids(text) != self.encode(text):
                raise ValueError("this tokenizer does not keep words and runs of letters apart")

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _run(self, run: str) -> bytes:
        if not (run.isascii() and run.isalpha()):
            return self.ids(run)
        tokens = self.tokenizer.model.tokenize(run)  # letters from a to z need no preparation before they are merged
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _word(self, word: str) -> bytes:
        if not self.is_western(word):
            return self.ids(word)
        return b"".join(map(self.runs.__getitem__, self.RUNS.findall(word.lower())))

    def encode(self, text: str) -> bytes:
        """:meth:`ids`, through the words and runs that are known."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """The worker's encoder, which keeps what it learned from one task to the next."""
    return WordEncoder(spec)


def exact_fill(free: np.ndarray, gap: int) -> list[int]:
    """One to three available lengths whose sum is ``gap``, the fewest and most even ones, or none.

    ``free[n]`` is the number of pieces of length ``n``.
    """
    if free[gap]:
        return [gap]
    pair = _even_pair(free, gap)
    if pair:
        return pair
    # Sums of two available lengths: where the indicator of lengths, convolved with itself, is not zero.
    size = 1 << (2 * gap).bit_length()
    present = np.fft.rfft(free[:gap + 1] > 0, size)
    sums = np.fft.irfft(present * present, size)[:gap + 1] > 0.5
    longest = np.flatnonzero((free[:gap + 1] > 0) & sums[::-1])
    for third in longest[np.argsort(np.abs(longest - gap // 3), kind="stable")]:
        free[third] -= 1
        pair = _even_pair(free, gap - third)
        free[third] += 1
        if pair:
            return [int(third), *pair]
    return []


def _even_pair(free: np.ndarray, total: int) -> list[int]:
    """Two available lengths with the sum ``total``, as even as possible, or none."""
    half = total // 2
    both = np.flatnonzero((free[:half + 1] > 0) & (free[total - half:total + 1][::-1] > 0))
    if len(both) and 2 * both[-1] == total and free[half] < 2:
        both = both[:-1]
    return [int(both[-1]), total - int(both[-1])] if len(both) and both[-1] else []


def plan_sequences(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(times, [(length, copies), ...]): patterns that together hold every piece.

    ``counts[n]`` is the number of pieces of length ``n``, from 0 to ``capacity``.
    """
    left = counts.astype(np.int64)
    left[0] = 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        free, gap, used = left.copy(), capacity, Counter()
        while gap:
            fits = np.flatnonzero(free[:gap + 1])
            if not len(fits):
                break
            length = int(fits[-1])
            exact = exact_fill(free, gap) if used and gap <= 3 * longest else []
            if exact:
                used.update(exact)
                break
            copies = min(int(free[length]), max(1, (gap - 3 * longest) // length))
            used[length] += copies
            free[length] -= copies
            gap -= copies * length
        times = min(int(left[n]) // copies for n, copies in used.items())
        for n, copies in used.items():
            left[n] -= times * copies
        yield times, sorted(used.items(), reverse=True)


def _places(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Columns: length and first number of a run of pieces (as one sorted key), their first sequence and
    offset there, copies a sequence, and length."""
    taken, sequence, runs = np.zeros(capacity + 1, np.int64), 0, []
    for times, pattern in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in pattern:
            runs.append(((length << RANK_BITS) + int(taken[length]), sequence, offset, copies, length))
            taken[length] += times * copies
            offset += copies * length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T


def pack_best_fit(docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 4096,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    A document's tokens are the ids of its text, with special tokens where their strings stand in it, and
    ``end_id``. Only a document that exceeds ``capacity`` is cut, into full pieces and a rest. Columns: ``id_col``;
    the ``piece``'s number in its document, its ``start`` there and ``length``; ``sequence_id`` (from 0, without
    gaps) and ``offset`` there; ``ids``, the tokens as little-endian unsigned 32-bit numbers.

    ``tokenizer_path`` is a file of the tokenizers library, see :class:`WordEncoder`. A null text counts as an
    empty one and holds only ``end_id``. Repeated rows and repeated or null ids are packed one by one; an
    empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    names = ["doc", "piece", "start", "length", "task", "nth", "ids"]
    kinds = [T.IntegerType(), *[T.LongType()] * 4, T.BinaryType()]
    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), *map(T.StructField, names[1:], kinds)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = _encoder(spec.value), Counter(), TaskContext.get().partitionId()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            arrow = [key_type, pa.int32(), *[pa.int64()] * 4, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), arrow, strict=True)], names)

        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            key_type = batch.column(0).type
            keys = iter(batch.column(0).to_pylist())
            for texts in text_blocks(batch.column(1), BLOCK_CHARS):
                rows = []
                for ids, key in zip(map(encoder.encode, texts), keys, strict=False):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((key, piece, start // 4, length, task, seen[length], part))
                        seen[length] += 1
                yield table(rows)

    pieces = freeze(docs.select(id_col, text_col).mapInArrow(cut, schema), "token-pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.n
    places = spark.sparkContext.broadcast(_places(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key, sequence, offset, copies, size = places.value
        wanted = (length.to_numpy() << RANK_BITS) + number.to_numpy()
        run = np.searchsorted(key, wanted, "right") - 1
        turn, copy = np.divmod(wanted - key[run], copies[run])
        return pd.DataFrame({"sequence_id": sequence[run] + turn, "offset": offset[run] + copy * size[run]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    # Stored, so that Spark sees its size and moves the pieces only where it is too large to broadcast.
    before = freeze(per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "earlier-pieces")
    placed = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("doc").alias(id_col), "piece", "start", "length", "place.sequence_id", "place.offset", "ids")
