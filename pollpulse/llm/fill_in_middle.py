"""Rearrangement of documents for fill-in-the-middle training, with a piece table.

A document is never edited. It is described by pieces, each a range of bytes in a buffer that does not
change: the text, or the sentinels that mark prefix, suffix and middle. Cutting splits a piece, an
arrangement permutes the pieces, and the inverse permutation restores the text. Texts and digests are
read off the pieces in their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Marks before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")

#: The order of prefix, middle, suffix (0 to 2) and the marks before prefix, suffix, middle (3 to 5).
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
PLAIN = "plain"

#: Bytes of text that a task hands on at a time.
BLOCK_BYTES = 16_000_000


class PieceTable:
    """Pieces (buffer, start, end) over buffers that are only read."""

    def __init__(self, *buffers: bytes | pa.Buffer):
        self.buffers = [memoryview(b) for b in buffers]
        self.pieces = [(i, 0, len(b)) for i, b in enumerate(self.buffers)]

    def cut(self, piece: int, places: Sequence[int]) -> None:
        """Split a piece at ascending ``places``, counted from its start."""
        buffer, start, end = self.pieces[piece]
        marks = [start, *(start + p for p in places), end]
        self.pieces[piece:piece + 1] = [(buffer, a, b) for a, b in zip(marks, marks[1:], strict=False)]

    def arrange(self, order: Sequence[int]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def __iter__(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self:
            digest.update(part)
        return digest.hexdigest()


def _draws(seed: int, key: object) -> list[int]:
    """Eight numbers below 2**32 that depend on the seed and the document's id alone."""
    return np.frombuffer(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest(), ">u4").tolist()


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))


def _in_blocks(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows``, ended by the bytes in column ``text``."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()).cast(f.type) if i == text else pa.array(c, f.type)
                                           for i, (c, f) in enumerate(zip(zip(*block, strict=True), schema, strict=True))], schema=schema)

    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[text])
        if size >= BLOCK_BYTES:
            yield batch()
            block, size = [], 0
    if block:
        yield batch()


def arrange_documents(docs: DataFrame, *, seed: int = 7, percent: int = 100, spm_percent: int = 50, sentinels: tuple[str, str, str] = SENTINELS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``, ``output_sha256``.

    The text is cut before two of its lines (or at its end) into prefix, middle and suffix, which follow
    one another with a mark before each: prefix, suffix, middle in form ``psm``, and suffix, prefix, middle in
    form ``spm``. ``percent`` of the documents are rearranged, ``spm_percent`` of these as ``spm``. Cuts and forms
    depend only on ``seed`` and the document's id, so equal ids share their draws; a null id counts as an empty one.

    A null or empty text, and one that holds a sentinel, stays as it is, in form ``plain`` with null lengths.
    An empty table gives no rows; other columns are not read.
    """
    if any(not a or (i != j and a in b) for i, a in enumerate(sentinels) for j, b in enumerate(sentinels)):
        raise ValueError("sentinels must not be empty or hold one another")
    marks = [s.encode() for s in sentinels]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            marked = [pc.match_substring(texts, s).to_pylist() for s in sentinels]
            rows = map(one, batch.column(0).to_pylist(), texts.cast(pa.binary()), map(any, zip(*marked, strict=True)))
            schema = pa.schema([pa.field(id_col, batch.column(0).type), ("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                                ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())])
            yield from _in_blocks(rows, schema, text=5)

    def one(key: object, text: pa.BinaryScalar, marked: bool) -> tuple:
        data = np.frombuffer(text.as_buffer(), np.uint8)
        ends = np.flatnonzero(data == 10) + 1
        if len(data) and data[-1] != 10:
            ends = np.append(ends, len(data))
        lines = len(ends)
        table = PieceTable(text.as_buffer(), *marks)
        first, second, rearranged, kind, *_ = _draws(seed, key)
        if not lines or marked or rearranged % 100 >= percent:
            table.arrange([0])
            return key, lines, PLAIN, None, None, b"".join(table), table.sha256()
        form = "spm" if kind % 100 < spm_percent else "psm"
        low, high = (int(ends[n - 1]) if n else 0 for n in sorted((first % (lines + 1), second % (lines + 1))))
        table.cut(0, [low, high])
        table.arrange(ORDERS[form])
        return key, lines, form, _characters(data[:low]), _characters(data[low:high]), b"".join(table), table.sha256()

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_lines", T.LongType()), T.StructField("form", T.StringType()),
                           T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                           T.StructField("output", T.StringType()), T.StructField("output_sha256", T.StringType())])
    return docs.select(id_col, text_col).mapInArrow(arrange, schema)


def restore_text(output: bytes, form: str, marks: Sequence[bytes]) -> PieceTable:
    """The original text as pieces of the rearranged one."""
    table = PieceTable(output)
    if form == PLAIN:
        return table
    order = ORDERS[form]
    places = []
    for part in order[::2]:  # every other piece is a mark; none of them occurs in the text itself
        at = output.index(marks[part - 3], places[-1] if places else 0)
        places += [at, at + len(marks[part - 3])]
    table.cut(0, places[1:])
    table.arrange([order.index(part) for part in range(3)])
    return table


def restore_documents(arranged: DataFrame, *, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``arranged`` with the ``restored`` text and ``restored_sha256``, found from ``output`` and ``form`` alone.

    Columns that already have these names are replaced. A null output or form gives nulls.
    """
    kept = [c for c in arranged.columns if c not in ("restored", "restored_sha256")]
    marks = [s.encode() for s in sentinels]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [None if output is None or form is None else restore_text(output, form, marks) for output, form in zip(
                batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist(), strict=True)]
            texts = pa.array([None if t is None else b"".join(t) for t in tables], pa.binary()).cast(pa.string())
            digests = pa.array([None if t is None else t.sha256() for t in tables], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, digests], [*kept, "restored", "restored_sha256"])

    fields = [arranged.schema[c] for c in kept] + [T.StructField("restored", T.StringType()), T.StructField("restored_sha256", T.StringType())]
    return arranged.select(*kept).mapInArrow(restore, T.StructType(fields))
