"""Removal of long byte strings that repeat an earlier part of the corpus.

A string of ``LENGTH`` bytes is known by its anchor, the smallest hash among its 32-byte grams.
Neighbouring strings with the same anchor form a span, so the corpus becomes one small row per
thirty-odd bytes. Equal strings have equal anchors; therefore

* a span that equals an earlier span repeats it in full, which a sort by hash shows;
* a text that goes round in circles is one long span; the strings that it repeats are found in the
  span itself, and only their first places go on;
* only different spans with one anchor can repeat some strings and not others. The texts of these
  are brought together, and an enhanced suffix array over them is scanned with a stack for common-prefix intervals. Intervals whose occurrences
  differ in the byte before them are the maximal repeats; each gives all its occurrences, and
  every one but the first is removed.

Tasks settle spans that they have seen themselves before the exchange, and groups of texts that
exceed a block are compared block by block, so no group is gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollpulse.llm.common import freeze, number_rows, split_groups

#: Bytes of the shortest repeat that is removed, and of the grams that anchor it.
LENGTH, GRAM = 100, 32

#: Bytes of text hashed at once, and texts per suffix array.
BLOCK_BYTES, BLOCK_SPANS = 1_500_000, 2_000

#: Bytes by which common prefixes are followed at a time.
STEP = 24

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_random = np.random.default_rng(20_240_229)
_BYTE_HASH = _random.integers(0, 2**64, 256, np.uint64)
_FACTORS = _random.integers(0, 2**63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(31))) * _FACTORS[7]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position on; the last positions are left out."""
    h = _BYTE_HASH[data]
    for level in range(GRAM.bit_length() - 1):
        step = 1 << level
        h = _mix(h[:-step] * _FACTORS[level] + h[step:])
    return h


def string_hashes(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes from each position in ``at`` on, made of the grams that cover them."""
    h = np.zeros(len(at), np.uint64)
    for place in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
        h = _mix(h * _FACTORS[5] + grams[at + place])
    return h


def _unroll(grams: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans cut into pieces: those whose strings all stand earlier in their span, as the third array
    tells, and those of up to ``LENGTH`` strings that the span holds for the first time."""
    lengths = last - first + 1
    span = np.repeat(np.arange(len(first)), lengths)
    place = np.arange(len(span)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = first[span] + place
    strings = string_hashes(grams, at)
    by = np.lexsort((strings, span))  # keeps equal strings in their order
    known = np.zeros(len(by), bool)
    known[by[1:]] = (strings[by[1:]] == strings[by[:-1]]) & (span[by[1:]] == span[by[:-1]])
    begins = (place == 0) | ~known & (place % LENGTH == 0)
    begins[1:] |= known[1:] != known[:-1]
    begins = np.flatnonzero(begins)
    return at[begins], at[np.append(begins[1:], len(at))[:len(begins)] - 1], known[begins]


def spans_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of texts that stand one after another in ``data`` between ``bounds``.

    Returns for each span its text's number, its first and last string's start, its anchor, a hash
    of its content, and whether all its strings are known to stand earlier in the same text.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    grams = gram_hashes(data)
    width, lowest, covered = LENGTH - GRAM + 1, grams, 1
    while 2 * covered <= width:
        lowest = np.minimum(lowest[:-covered], lowest[covered:])
        covered *= 2
    lowest = np.minimum(lowest[:len(data) - LENGTH + 1], lowest[width - covered:][:len(data) - LENGTH + 1])

    valid = np.zeros(len(data) + 1, np.int8)  # where a string lies within one text
    long_enough = np.diff(bounds) >= LENGTH
    np.add.at(valid, bounds[:-1][long_enough], 1)
    np.add.at(valid, bounds[1:][long_enough] - LENGTH + 1, -1)
    valid = np.cumsum(valid, dtype=np.int8)[:len(lowest)].astype(bool)
    new = np.append(True, lowest[1:] != lowest[:-1])
    new[bounds[:-1][bounds[:-1] < len(new)]] = True
    new[1:] |= valid[1:] != valid[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(lowest)) - 1
    first, last = first[valid[first]], last[valid[first]]

    # In a text that goes round in circles, the anchor comes again and again and the span has no end.
    anchor = lowest[first]
    starts_low = np.append(0, np.cumsum(grams[:len(lowest)] == lowest))
    times = starts_low[last] - starts_low[first]
    for place in range(width):
        times += grams[last + place] == anchor
    loops = times > 1
    begins, ends, known = _unroll(grams, first[loops], last[loops])
    first, last = np.append(first[~loops], begins), np.append(last[~loops], ends)
    known = np.append(np.zeros(len(first) - len(known), bool), known)

    factor = np.full(len(grams), _FACTORS[6], np.uint64)
    factor[0] = 1
    powers = np.cumprod(factor)
    sums = np.append(np.uint64(0), np.cumsum(grams * powers))
    # Dividing by the power of the first position makes equal contents hash alike wherever they stand.
    factor[1:] = pow(int(_FACTORS[6]), -1, 2**64)
    content = (sums[last + width] - sums[first]) * np.cumprod(factor)[first]
    return np.searchsorted(bounds, first, side="right") - 1, first, last, lowest[first], _mix(content), known


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with up to ``BLOCK_BYTES`` of text, whose column is the last."""
    for batch in batches:
        lo, size, texts = 0, 0, []
        for hi, text in enumerate(batch.column(batch.num_columns - 1), 1):
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= BLOCK_BYTES or hi == batch.num_rows:
                yield batch.slice(lo, hi - lo), texts
                lo, size, texts = hi, 0, []


SPANS = "order long, row long, start int, more int, anchor long, content long, seen boolean"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of all documents (order, row, text). A span that an earlier document or place of the same
    block holds already is marked as ``seen``. It needs no comparison, so it gets an anchor of its
    own; however common a passage is, each block sends it once."""
    for batch, texts in _blocks(batches):
        bounds = np.append(0, np.cumsum([len(t) for t in texts]))
        text, first, last, anchor, content, known = spans_of(np.frombuffer(b"".join(texts), np.uint8), bounds)
        order = batch.column(0).to_numpy(zero_copy_only=False)[text]
        row = batch.column(1).to_numpy()[text]
        start = first - bounds[text]
        by = np.lexsort((start, row, order, content, anchor))
        seen = known.copy()
        seen[by[1:]] |= (anchor[by[1:]] == anchor[by[:-1]]) & (content[by[1:]] == content[by[:-1]])
        anchor = np.where(seen, _mix(_mix(row.astype(np.uint64)) + start.astype(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(order), pa.array(row), pa.array(start.astype(np.int32)), pa.array((last - first).astype(np.int32)), _signed(anchor), _signed(content), pa.array(seen)],
            [field.split()[0] for field in SPANS.split(", ")])


def common_prefixes(text: bytes, starts: np.ndarray, ends: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes ``text[start:end]``, by number, and the common prefix of each with the one before.

    ``strings`` tells which suffixes begin with the same ``LENGTH`` bytes; a shorter prefix counts as 0.
    """
    suffixes = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    data = np.append(np.frombuffer(text, np.uint8), np.uint8(0))
    common = np.zeros(len(order), np.int64)
    left, right = order[:-1], order[1:]
    most = np.minimum((ends - starts)[left], (ends - starts)[right])
    open_, depth = np.flatnonzero(strings[left] == strings[right]), LENGTH
    while len(open_):
        at = depth + np.arange(STEP)
        same = (data[np.minimum(starts[left[open_], None] + at, len(text))] == data[np.minimum(starts[right[open_], None] + at, len(text))])
        same = np.where(same.all(axis=1), STEP, same.argmin(axis=1))
        common[open_ + 1] = np.minimum(depth + same, most[open_])
        depth += STEP
        open_ = open_[(same == STEP) & (most[open_] > depth)]
    return order, common


def maximal_repeats(common: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(length, from, to): intervals of the suffix array whose suffixes share ``length`` bytes, no more,
    and do not all follow the same byte. ``before`` holds these bytes, other negative numbers for none."""
    changes = np.append(0, np.cumsum(before[1:] != before[:-1])).tolist()  # equal at both ends: one byte throughout
    stack: list[tuple[int, int]] = []  # (length, from) of the open intervals
    for i, length in enumerate([*common.tolist(), 0]):
        lo = i - 1
        while stack and stack[-1][0] > length:
            shared, lo = stack.pop()
            if changes[lo] != changes[i - 1]:
                yield shared, lo, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, lo))


def repeats_among(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """All maximal repeats among ``texts``, each as its length and all its occurrences. These are numbers
    of strings, whose text and place the first two arrays tell."""
    sizes = np.array([len(t) for t in texts])
    bounds, windows = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    span = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(span)) - np.repeat(np.cumsum(windows) - windows, windows)
    text = b"".join(texts)
    data = np.frombuffer(text, np.uint8)
    before = data[np.maximum(bounds[span] + place - 1, 0)].astype(np.int64)
    begins = np.flatnonzero(place == 0)
    before[begins] = -1 - begins  # a text's first string follows no known byte

    # Intervals lie within groups of equal strings. Groups that follow one byte hold no maximal repeat.
    strings = string_hashes(gram_hashes(data), bounds[span] + place)
    by = np.argsort(strings, kind="stable")
    first = np.flatnonzero(np.append(True, strings[by[1:]] != strings[by[:-1]]))
    diverse = np.minimum.reduceat(before[by], first) != np.maximum.reduceat(before[by], first)
    chosen = by[np.repeat(diverse, np.diff(np.append(first, len(by))))]

    span, place, starts = span[chosen], place[chosen], (bounds[span] + place)[chosen]
    order, common = common_prefixes(text, starts, (bounds + sizes)[span], strings[chosen])
    return span, place, ((length, order[lo:hi]) for length, lo, hi in maximal_repeats(common, before[chosen][order]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of groups of spans, each an array of (order, row, start, text)."""
    def ranges(groups: list[pa.Array]) -> pa.RecordBatch:
        spans = pa.concat_arrays(groups)
        order, row, start = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        by = np.lexsort((start, row, order))
        rank = np.empty(len(by), np.int64)
        rank[by] = np.cumsum(np.append(0, row[by[1:]] != row[by[:-1]]))  # documents in their order
        span, place, repeats = repeats_among(spans.field(3).to_pylist())
        at = start[span] + place
        spot = (rank[span] << 32) + at
        longest = np.zeros(len(span), np.int64)  # repeat that begins at each string and also stands earlier
        for length, found in repeats:
            again = found[spot[found] != spot[found].min()]  # one place may be listed twice
            longest[again] = np.maximum(longest[again], length)
        again = np.flatnonzero(longest)
        found = _united(row[span[again]], at[again], at[again] + longest[again])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["row", "start", "end"])

    groups, size = [], 0
    for batch in batches:
        for group in batch.column(0):
            if groups and size + len(group.values) > BLOCK_SPANS:
                yield ranges(groups)
                groups, size = [], 0
            groups.append(group.values)
            size += len(group.values)
    if groups:
        yield ranges(groups)


def _united(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal runs that the ranges form in each row."""
    if not len(row):
        return row, start, end
    by = np.lexsort((start, row))
    row, start, end = row[by], start[by], end[by]
    _, number = np.unique(row, return_inverse=True)
    reach = np.maximum.accumulate((number << 32) + end)  # positions are below 2**32, so rows stay apart
    new = np.flatnonzero(np.append(True, (number[1:] << 32) + start[1:] > reach[:-1]))
    return row[new], start[new], (reach[np.append(new[1:], len(row)) - 1]) & 0xFFFF_FFFF


def _seen_ranges(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``end`` of every repeated range: of whole spans, and of parts of others."""
    whole = spans.where("again").select("row", "start", (F.col("start") + F.col("more") + LENGTH).cast("long").alias("end"))
    others = spans.where("not again")
    sizes = others.groupBy("anchor").count().where(F.col("count") > BLOCK_SPANS)
    wanted = others.groupBy("row").agg(F.first("order").alias("order"), F.collect_list(F.struct("anchor", "start", "more")).alias("spans"))
    # The text is cut within its row, so that it isn't repeated for every span.
    cut = (docs.join(wanted, "row")
           .select(F.explode(F.transform("spans", lambda s: F.struct(
               s["anchor"].alias("anchor"), F.col("order"), F.col("row"), s["start"].alias("start"),
               F.substring("text", s["start"] + 1, s["more"] + LENGTH).alias("text")))).alias("s")).select("s.*"))
    cut = cut.withColumn("item", F.struct("order", "row", "start", "text"))
    groups = (split_groups(cut.select("anchor", "item"), "anchor", "item", sizes, BLOCK_SPANS)
              .groupBy("anchor", "part").agg(F.collect_list("item").alias("spans")).where(F.size("spans") > 1))
    parts = groups.select("spans").mapInArrow(_compare, "row long, start long, end long")
    return whole.withColumn("start", F.col("start").cast("long")).unionByName(parts)


def _merge(ranges: list[dict]) -> list[tuple[int, int]]:
    """The maximal runs of bytes in ``ranges``."""
    runs: list[tuple[int, int]] = []
    for lo, hi in sorted((r["start"], r["end"]) for r in ranges):
        if runs and lo <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(hi, runs[-1][1]))
        else:
            runs.append((lo, hi))
    return runs


def _whole_characters(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``runs`` without the characters that they hold in part."""
    def inner(lo: int, hi: int) -> tuple[int, int]:
        while lo < hi and text[lo] & 0xC0 == 0x80:
            lo += 1
        while hi > lo and hi < len(text) and text[hi] & 0xC0 == 0x80:
            hi -= 1
        return lo, hi
    return [run for run in (inner(*r) for r in runs) if run[0] < run[1]]


def remove_repeats(docs: DataFrame, *, whole_characters: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``repeats`` in place of the text: ``n_bytes`` of the text, what is
    ``kept`` of it (binary), and the removed ``runs``, an array of (start, end).

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts earlier: in a document
    with a smaller id, or at a smaller position of the same one. ``runs`` are the maximal removed
    ranges and ``kept`` the other bytes. With ``whole_characters`` a character at the edge of a run
    stays if only a part of it repeats, so that ``kept`` is valid UTF-8.

    Documents with equal ids are ordered as they are stored, those with null ids come last. Null texts count as empty ones; texts shorter
    than ``LENGTH`` bytes stay whole. A column that is already called ``repeats`` is replaced.
    """
    stored, doc = number_rows(docs), F.col("doc")
    order = F.coalesce(doc[id_col].cast("long"), F.lit(2**63 - 1))
    text = F.coalesce(doc[text_col], F.lit("")).cast("binary")
    found = stored.select(order.alias("order"), "row", text.alias("text")).mapInArrow(_find_spans, SPANS)
    group = Window.partitionBy("anchor")
    before = F.lag("content").over(group.orderBy("content", "order", "row", "start"))
    spans = freeze(
        found.withColumn("again", F.col("seen") | F.coalesce(before == F.col("content"), F.lit(False)))
        .withColumn("mixed", F.min("content").over(group) != F.max("content").over(group))
        .where("again or mixed").select("order", "row", "start", "more", "again", "anchor"), "repeat-spans")

    ranges = freeze(_seen_ranges(stored.select("row", text.alias("text")), spans)
                    .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated-ranges", arrow_rows=200)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _blocks([batch]):
                kept, removed = [], []
                for data, found in zip(texts, part.column(part.num_columns - 2).to_pylist(), strict=True):
                    runs = _merge(found or [])
                    if whole_characters:
                        runs = _whole_characters(data, runs)
                    edges = [0, *(edge for run in runs for edge in run), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                    removed.append([{"start": a, "end": b} for a, b in runs])
                sizes = pa.array([len(data) for data in texts], pa.int64())
                result = pa.StructArray.from_arrays([sizes, pa.array(kept, pa.binary()), pa.array(removed, RUNS)], ["n_bytes", "kept", "runs"])
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], result], [*columns, "repeats"])

    columns = [c for c in docs.columns if c not in ("repeats", text_col)]
    result_type = T.StructType.fromDDL("repeats struct<n_bytes:long,kept:binary,runs:array<struct<start:long,end:long>>>")
    schema = T.StructType([*[docs.schema[c] for c in columns], *result_type])
    ready = stored.join(ranges, "row", "left").select(*[doc[c].alias(c) for c in columns], "ranges", doc[text_col].alias("text"))
    return ready.mapInArrow(remove, schema)
