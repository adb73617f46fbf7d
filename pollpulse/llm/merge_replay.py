"""Byte-level BPE encoding and decoding by replaying the merges over a whole slice of the corpus.

Each task reads its documents in slices and collects the distinct split parts of a slice. An
inverted index leads from every token pair to all positions where it stands in these parts. The
merges are applied in rank order, each at all its positions at once, and only the pairs next to
a merged position are looked up again. Documents are then put together from the encoded parts.
Parts are encoded on their own, so slices need no exchange and any task can be run again.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text whose parts are merged together; bounds a worker's memory.
SLICE_CHARS = 24_000_000

#: A worker forgets its encoded parts beyond so many.
KNOWN_PARTS = 600_000

NO_PAIR = np.iinfo(np.int32).max


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class Merges:
    """A vocabulary, and the rank of every pair of tokens that together make a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.results = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        tokens = sorted(ranks, key=ranks.__getitem__)
        at = np.array([ranks[t] for t in tokens])
        self.sizes = np.zeros(at[-1] + 1, np.int64)
        self.sizes[at] = [len(t) for t in tokens]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.results[at], NO_PAIR)

    def encode_one(self, part: bytes) -> list[int]:
        """Plain merging of one part: always the lowest rank, leftmost first."""
        tokens = [part[i:i + 1] for i in range(len(part))]
        while len(tokens) > 1:
            rank, i = min((self.ranks.get(a + b, NO_PAIR), i) for i, (a, b) in enumerate(zip(tokens, tokens[1:], strict=False)))
            if rank == NO_PAIR:
                break
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        return [self.ranks[t] for t in tokens]

    def replay(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``parts`` in a row, and the number of ids of each."""
        sizes = np.array([len(p) for p in parts], np.int64)
        n, ends = int(sizes.sum()), np.cumsum(sizes)
        none = n  # stands for "no neighbour"
        token = np.append(self.of_byte[np.frombuffer(b"".join(parts), np.uint8)], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1], before[ends - sizes], after[none], before[none] = none, none, none, none
        pair = self.rank(token, token[after])
        alive = np.ones(n + 1, bool)

        index: dict[int, list[np.ndarray]] = {}  # rank of a pair -> positions where it stands

        def add(positions: np.ndarray) -> None:
            ranks = pair[positions]
            positions, ranks = positions[ranks != NO_PAIR], ranks[ranks != NO_PAIR]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                rank = int(ranks[lo])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(positions[lo:hi])

        waiting: list[int] = []
        add(np.arange(n))
        out_of_order = []
        while waiting:
            rank = heapq.heappop(waiting)
            left = np.unique(np.concatenate(index.pop(rank)))
            left = left[pair[left] == rank]
            right = after[left]
            touching = np.append(False, right[:-1] == left[1:])
            if touching.any():  # of overlapping pairs, as in "aaa", every other one merges
                i = np.arange(len(left))
                even = (i - np.maximum.accumulate(np.where(touching, 0, i))) % 2 == 0
                left, right = left[even], right[even]
            if not len(left):
                continue
            beyond = after[right]
            token[left], after[left], before[beyond] = rank, beyond, left
            alive[right], pair[right] = False, NO_PAIR
            ahead = before[left]
            pair[left], pair[ahead] = self.rank(token[left], token[beyond]), self.rank(token[ahead], token[left])
            before[none], pair[none] = none, NO_PAIR
            touched = np.concatenate([left, ahead])
            out_of_order.append(touched[pair[touched] < rank])
            add(touched)

        ids, counts = token[:n][alive[:n]], np.add.reduceat(alive[:n], ends - sizes, dtype=np.int64)
        # Where a merge opened a pair of lower rank, merges of one part may have run ahead of it.
        again = np.unique(np.searchsorted(ends, np.concatenate(out_of_order or [np.empty(0, int)]), side="right"))
        if len(again):
            pieces = np.split(ids, np.cumsum(counts)[:-1])
            for i in again.tolist():
                pieces[i] = np.array(self.encode_one(parts[i]), np.int32)
                counts[i] = len(pieces[i])
            ids = np.concatenate(pieces)
        return ids, counts


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Parts(dict):
    """Numbers parts in the order of their first appearance."""

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        return number


class Encoder:
    """Encodes slices of texts and remembers encoded parts between them."""

    def __init__(self, merges: Merges, pattern: str):
        import regex
        self.merges, self.split = merges, regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids, self.sizes = Parts(), np.empty(0, np.int32), np.empty(0, np.int64)

    def number(self, text: str) -> np.ndarray:
        """The numbers of the text's parts."""
        found = self.split(text)
        return np.fromiter(map(self.parts.__getitem__, found), np.int32, len(found))

    def learn(self) -> None:
        """Encode all parts that were numbered since the last call."""
        new = [part.encode("utf-8") for part in list(self.parts)[len(self.sizes):]]
        ids = [self.merges.ranks.get(part, -1) for part in new]
        open_parts = [part for part, i in zip(new, ids, strict=True) if i < 0]
        ids, sizes = np.array(ids, np.int32), np.ones(len(new), np.int64)
        if open_parts:
            merged, counts = self.merges.replay(open_parts)
            sizes[ids < 0] = counts
            flat = np.repeat(ids, sizes)
            flat[flat < 0] = merged
            ids = flat
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def encode(self, numbered: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts in a row, and the offsets of the texts in them."""
        starts, parts = np.cumsum(self.sizes) - self.sizes, np.concatenate(numbered)
        sizes = self.sizes[parts]
        totals = np.append(0, np.cumsum(sizes))
        return gather(self.ids, starts[parts], sizes), totals[np.append(0, np.cumsum([len(p) for p in numbered]))]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(Merges(read_ranks(rank_file)), pattern)


def decode(merges: Merges, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes that the ids between every two offsets stand for."""
    sizes = merges.sizes[ids]
    data = gather(merges.bytes, merges.starts[ids], sizes)
    ends = np.append(0, np.cumsum(sizes))[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def encode_documents(docs: DataFrame, rank_path: str, *, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, its token ``ids`` and ``decoded``, the bytes these ids give back.

    ``rank_path`` is a file of base64 tokens and ranks; it is read here and sent to the workers.
    Special tokens in a text are ordinary text. A null text counts as an empty one, which has no
    ids. Repeated rows and repeated or null ids are encoded one by one; other columns are not read.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, pattern)
        keys, numbered, size = [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            encoder.learn()
            step, lo = 0, 0
            for hi, parts in enumerate(numbered, 1):
                step += len(parts)
                if step > 500_000 or hi == len(numbered):
                    ids, offsets = encoder.encode(numbered[lo:hi])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[lo:hi], key_type), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                         decode(encoder.merges, ids, offsets)], [id_col, "ids", "decoded"])
                    step, lo = 0, hi
            if len(encoder.parts) > KNOWN_PARTS:
                encoder.forget()

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                keys.append(key)
                numbered.append(encoder.number(text))
                size += len(text)
                if size >= SLICE_CHARS:
                    yield from finished()
                    keys, numbered, size = [], [], 0
        if keys:
            yield from finished()

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(encode, schema)
