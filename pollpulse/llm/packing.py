"""Packing of tokenised documents into training sequences of several lengths.

A document longer than the longest window fills whole windows; what remains of it, and every
shorter document, goes to the tier of the shortest window that holds it. Each tier is packed
into its own windows, longest tier first: a window starts with that tier's longest piece, its
gap takes the largest pieces that fit, its own tier's or a shorter one's, and what is then left
is filled by cutting one more piece. So every window is full. The windows of a tier are dealt
to training steps of equal token counts with about equal attention cost.

Every task packs its own documents with a bounded buffer, so nothing is shuffled or gathered.
Only the last few tokens of a task need shorter windows: they are laid out in ever smaller
powers of two, so no sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pollpulse.llm.merge_replay import SPLIT_PATTERN, read_ranks

#: Window lengths in tokens.
TIERS = (256, 512, 1024, 2048)

#: Tokens of a training step.
STEP_TOKENS = 65_536

#: Tokens that a task holds back before it packs them.
BUFFER_TOKENS = 4_000_000


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes, specials: tuple[tuple[str, int], ...]):
    import tiktoken
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens=dict(specials))


class Pool:
    """Pieces (key, start, ids, doc_tokens) that wait for a window, by length."""

    def __init__(self, longest: int):
        self.by_length: list[list[tuple]] = [[] for _ in range(longest + 1)]
        self.present, self.tokens = 0, 0  # present: bit n is set while pieces of length n wait

    def add(self, piece: tuple) -> None:
        n = len(piece[2])
        self.by_length[n].append(piece)
        self.present |= 1 << n
        self.tokens += n

    def take(self, longest: int) -> tuple | None:
        """A piece of the greatest length up to ``longest``."""
        n = (self.present & ((2 << longest) - 1)).bit_length() - 1
        if n < 1:
            return None
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.present ^= 1 << n
        self.tokens -= n
        return piece

    def take_cut(self, length: int) -> tuple:
        """The first ``length`` ids of the shortest piece that is longer; the rest stays."""
        longer = self.present >> (length + 1)
        n = length + 1 + (longer & -longer).bit_length() - 1
        key, start, ids, total = self.by_length[n].pop()
        if not self.by_length[n]:
            self.present ^= 1 << n
        self.tokens -= n
        self.add((key, start + length, ids[length:], total))
        return key, start, ids[:length], total

    def fill(self, window: int) -> list[tuple]:
        """Pieces that fill a window exactly; the pool must hold that many tokens."""
        pieces, gap = [], window
        while gap:
            piece = self.take(gap) or self.take_cut(gap)
            pieces.append(piece)
            gap -= len(piece[2])
        return pieces


def pack_pool(pool: Pool, tiers: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[tuple]]]:
    """Windows and their pieces, longest tier first. Unless this is the ``last`` call, tokens that do
    not fill a window stay in the pool."""
    for window, shorter in zip(reversed(tiers), [*reversed(tiers[:-1]), 0], strict=True):
        while pool.tokens >= window and pool.present >> (shorter + 1):
            yield window, pool.fill(window)
    window = tiers[-1]
    while last and pool.tokens:
        if pool.tokens >= window:
            yield window, pool.fill(window)
        else:
            window //= 2


def balanced_steps(windows: list[tuple[int, list[tuple]]], step_tokens: int) -> Iterator[tuple[int, int, list[tuple]]]:
    """(step, window, pieces): windows of one length, the costliest dealt first, back and forth."""
    first = 0
    for length in sorted({w for w, _ in windows}):
        own = sorted((pieces for w, pieces in windows if w == length), key=lambda ps: -sum(len(p[2]) ** 2 for p in ps))
        steps = -(-len(own) * length // step_tokens)
        for i, pieces in enumerate(own):
            turn, place = divmod(i, steps)
            yield first + (steps - 1 - place if turn % 2 else place), length, pieces
        first += steps


def pack_documents(docs: DataFrame, rank_path: str, *, end_id: int, special_tokens: dict[str, int] | None = None,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    A document's tokens are the ids of its text (``special_tokens`` are recognised in it) and
    ``end_id``. Columns: ``id_col``; ``start`` and ``length`` of the piece in its document and the
    document's ``doc_tokens``; ``sequence_id``, ``offset`` there and the sequence's ``window`` length;
    ``step_group``, the training step; ``ids``, the tokens as little-endian unsigned 32-bit numbers.

    ``rank_path`` is a file of base64 tokens and ranks. A null text counts as an empty one and
    holds only ``end_id``. Repeated rows and repeated or null ids are packed one by one; an empty
    table gives no rows; other columns are not read.
    """
    if any(b != 2 * a for a, b in zip(tiers, tiers[1:], strict=False)) or tiers[-1] & (tiers[-1] - 1):
        raise ValueError("windows must be powers of two, each twice the one before")
    specials = tuple((special_tokens or {}).items())
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    longest = tiers[-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(ranks.value, specials).encode_to_numpy
        pool, whole = Pool(longest), []
        sequence = step = TaskContext.get().partitionId() << 36

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step
            rows: list[tuple] = []
            windows = whole + list(pack_pool(pool, tiers, last))
            whole.clear()
            used = -1
            for group, window, pieces in balanced_steps(windows, step_tokens):
                offset, used = 0, max(used, group)
                for key, start, ids, total in pieces:
                    rows.append((key, start, len(ids), total, sequence, offset, window, step + group, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 1
                if len(rows) >= 10_000:
                    yield table(rows)
                    rows = []
            step += used + 1
            if rows:
                yield table(rows)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [key_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.name for f in schema])

        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), np.uint32(end_id)).astype(np.uint32)
                full = len(ids) - len(ids) % longest
                whole += [(longest, [(key, i, ids[i:i + longest], len(ids))]) for i in range(0, full, longest)]
                if full < len(ids):
                    pool.add((key, full, ids[full:], len(ids)))
                if pool.tokens + longest * len(whole) >= BUFFER_TOKENS:
                    yield from packed(last=False)
        if pool.tokens or whole:
            yield from packed(last=True)

    kinds = {"window": T.IntegerType(), "ids": T.BinaryType()}
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)] + [
        T.StructField(f, kinds.get(f, T.LongType())) for f in ("start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_group", "ids")])
    return docs.select(id_col, text_col).mapInArrow(pack, schema)
