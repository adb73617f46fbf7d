"""Exact mining of hard negatives: vectors of another label that score high, but clearly below a positive.

Scores are inner products. One more coordinate gives all candidates the same norm, which turns the highest
inner product into the smallest distance, so that a cover tree can search it: every node has a centre and a
radius that covers what lies below it, and both bound the inner products there. A search opens the most
promising nodes first, skips those whose bounds miss the wanted window of scores or what was found already,
and computes the scores in the leaves exactly.

Candidates are dealt to blocks of bounded size with trees of their own. Anchors are sent to every block that
can hold an answer and pass through it as a stream; the best answers of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollpulse.llm.common import freeze

#: Vector components in a block of candidates, and the least that is worth a task of its own.
BLOCK_VALUES, TASK_VALUES = 4_000_000, 250_000

#: Candidates whose first tree level is built together, and candidates in a leaf.
TREE_POINTS, LEAF_POINTS = 4_096, 16

#: Nodes that a search opens at a time.
WAVE = 48


class CoverTree:
    """A cover tree over the rows of ``points``, as arrays of nodes with their children side by side."""

    def __init__(self, points: np.ndarray):
        self.points, square = points, np.einsum("ij,ij->i", points, points)
        self.norm = float(square.max())  # of every augmented candidate, squared
        self.extra = np.sqrt(self.norm - square)
        self.centre, self.radius, self.first, self.count, self.leaf = [], [], [], [], []
        self.order: list[np.ndarray] = []  # points, leaf by leaf
        todo = [groups for at in range(0, len(points), TREE_POINTS) for groups in self._cover(
            np.arange(at, min(at + TREE_POINTS, len(points))), np.sqrt(self.norm))]
        self.n_tops, placed = len(todo), 0
        while todo:
            below = []
            for centre, members, radius in todo:
                is_leaf = len(members) <= LEAF_POINTS or radius * radius <= 1e-9 * self.norm
                self.centre.append(centre)
                self.radius.append(radius)
                self.leaf.append(is_leaf)
                if is_leaf:
                    self.first.append(placed)
                    self.count.append(len(members))
                    self.order.append(members)
                    placed += len(members)
                else:
                    children = self._cover(members, radius / 2)
                    self.first.append(len(below))
                    self.count.append(len(children))
                    below += children
            end = len(self.centre)  # the next level starts here
            for node in range(end - len(todo), end):
                if not self.leaf[node]:
                    self.first[node] += end
            todo = below
        self.centre, self.radius, self.first, self.count, self.leaf, self.order = (
            np.array(self.centre), np.array(self.radius), np.array(self.first), np.array(self.count), np.array(self.leaf), np.concatenate(self.order))

    def _distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Between augmented candidates."""
        alike = self.points[a] @ self.points[b].T + np.outer(self.extra[a], self.extra[b])
        return np.sqrt(np.maximum(2 * (self.norm - alike), 0))

    def _cover(self, members: np.ndarray, radius: float) -> list[tuple[int, np.ndarray, float]]:
        """(centre, members, greatest distance): centres lie further than ``radius`` apart and cover all members."""
        groups = []
        while len(members):
            seeds = members[:256]
            near, chosen, covered = self._distances(seeds, seeds) <= radius, [], np.zeros(len(seeds), bool)
            for i in range(len(seeds)):
                if not covered[i]:
                    chosen.append(i)
                    covered |= near[i]
            distance = self._distances(members, seeds[chosen])
            distance[chosen, np.arange(len(chosen))] = 0  # of each centre to itself, without rounding
            owner = distance.argmin(1)
            distance = distance[np.arange(len(members)), owner]
            inside = np.flatnonzero(distance <= radius)
            inside = inside[np.argsort(owner[inside], kind="stable")]
            starts = np.searchsorted(owner[inside], np.arange(1, len(chosen)))
            groups += [(int(seeds[c]), members[part], float(distance[part].max())) for c, part in zip(chosen, np.split(inside, starts), strict=True)]
            members = members[distance > radius]
        return groups

    def bounds(self, nodes: np.ndarray, scores: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product below nodes whose centres have these ``scores``."""
        total = square + self.norm
        distance, radius = np.sqrt(np.maximum(total - 2 * scores, 0)), self.radius[nodes]
        slack = 1e-6 * total  # above what rounding does to a distance close to zero
        return (total - (distance + radius) ** 2) / 2 - slack, (total - np.maximum(distance - radius, 0) ** 2) / 2 + slack


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from each ``first``, ``count`` of them."""
    ends = np.cumsum(count)
    return np.arange(count.sum()) + np.repeat(first - ends + count, count)


class Block:
    """Candidates of one vector length with their tree."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.tree, self.rows, self.ids, self.labels = CoverTree(vectors), rows, ids, labels
        # Leaves with a single label are skipped as a whole where it is not wanted.
        leaves, ordered = np.flatnonzero(self.tree.leaf), labels[self.tree.order]
        least, most = (f.reduceat(ordered, self.tree.first[leaves]) for f in (np.minimum, np.maximum))
        self.label, self.mixed = np.zeros(len(self.tree.leaf), labels.dtype), np.ones(len(self.tree.leaf), bool)
        self.label[leaves], self.mixed[leaves] = least, least != most

    def search(self, anchors: np.ndarray, rows: np.ndarray, labels: np.ndarray, windows: list, same_label: bool, wanted: int) -> Iterator[tuple]:
        """(anchor row, window, points, scores) of the highest scores in each window, given in hundredths."""
        tree = self.tree
        tops = anchors @ tree.points[tree.centre[:tree.n_tops]].T
        for vector, row, label, ranges, scores in zip(anchors, rows, labels, windows, tops, strict=True):
            square = float(vector @ vector)
            possible = self.mixed | ((self.label == label) == same_label)
            start = np.flatnonzero(possible[:tree.n_tops])
            lows, highs = tree.bounds(start, scores[start], square)
            allowed = (self.labels == label) == same_label
            for window, (low, high) in enumerate(ranges):
                points, found = np.zeros(0, np.int64), np.zeros(0)
                inside = (highs >= low / 100) & (lows <= high / 100)
                nodes, best = start[inside], highs[inside]
                while len(nodes):
                    opened = np.argpartition(-best, WAVE)[:WAVE] if len(nodes) > WAVE else np.arange(len(nodes))
                    chosen = nodes[opened]
                    nodes, best = np.delete(nodes, opened), np.delete(best, opened)
                    leaves = chosen[tree.leaf[chosen]]
                    new = tree.order[_ranges(tree.first[leaves], tree.count[leaves])]
                    new = new[allowed[new] & (self.rows[new] != row)]
                    exact = tree.points[new] @ vector
                    fits = (100 * exact >= low) & (100 * exact <= high)
                    points, found = np.append(points, new[fits]), np.append(found, exact[fits])
                    if len(points) > wanted:
                        first = np.lexsort((self.rows[points], self.ids[points], -found))[:wanted]
                        points, found = points[first], found[first]
                    inner = chosen[~tree.leaf[chosen]]
                    if len(inner):
                        children = _ranges(tree.first[inner], tree.count[inner])
                        children = children[possible[children]]
                        least, most = tree.bounds(children, tree.points[tree.centre[children]] @ vector, square)
                        fits = (most >= low / 100) & (least <= high / 100)
                        nodes, best = np.append(nodes, children[fits]), np.append(best, most[fits])
                    if len(found) == wanted:
                        open_still = best >= found.min()
                        nodes, best = nodes[open_still], best[open_still]
                if len(points):
                    yield row, window, points, found


def _matrices(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions in the batch, whole-numbered vectors) for each vector length."""
    vectors = batch.column("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, values[starts[at, None] + np.arange(length)]


def _search(candidates: DataFrame, anchors: DataFrame, tasks: int, *, same_label: bool, wanted: int, scale: float) -> DataFrame:
    """The ``wanted`` best rows for each window of each anchor, among the candidates of its cells.

    Both have ``cell``, ``row``, ``id``, ``label`` and ``vector``, and ``anchors`` the ``windows`` too.
    """
    both = (candidates.withColumn("windows", F.lit(None).cast("array<struct<low: double, high: double>>"))
            .unionByName(anchors.select(*candidates.columns, "windows"))
            .withColumn("is_anchor", F.col("windows").isNotNull())
            .repartition(tasks, "cell").sortWithinPartitions("cell", "is_anchor"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, blocks = None, [], {}
        for batch in batches:
            cells, kinds = batch.column("cell").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds.astype(int)) != 0)) + 1
            for start, end in zip([0, *turns], [*turns, len(cells)], strict=True):
                if end == start:
                    continue
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, waiting, blocks = cells[start], [], {}
                if not kinds[start]:
                    waiting.append(part)
                    continue
                if waiting:
                    whole = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    columns = [whole.column(c).to_numpy(zero_copy_only=False) for c in ("row", "id", "label")]
                    blocks = {vectors.shape[1]: Block(vectors, *(c[at] for c in columns)) for at, vectors in _matrices(whole, scale)}
                    waiting = []
                yield from answers(blocks, part)

    def answers(blocks: dict[int, Block], anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, labels = (anchors.column(c).to_numpy(zero_copy_only=False) for c in ("row", "label"))
        windows = [[(w["low"], w["high"]) for w in some] for some in anchors.column("windows").to_pylist()]
        for positions, vectors in _matrices(anchors, scale):
            block = blocks.get(vectors.shape[1])
            for i in range(0, len(positions) if block else 0, 256):
                at = positions[i:i + 256]
                found = list(block.search(vectors[i:i + 256], rows[at], labels[at], [windows[a] for a in at], same_label, wanted))
                if found:
                    sizes = [len(points) for _, _, points, _ in found]
                    points = np.concatenate([points for _, _, points, _ in found])
                    columns = [np.repeat([f[0] for f in found], sizes), np.repeat([f[1] for f in found], sizes).astype(np.int32),
                               block.ids[points], block.rows[points], np.concatenate([f[3] for f in found]).astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "id", "row", "score"])

    found = both.mapInArrow(search, "anchor long, window int, id long, row long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
                        scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for the rows of ``vectors`` where ``is_anchor`` holds.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers (exact up to 2**53).
    An anchor's positives are the ``positives`` other rows of its label that score highest with it. For each of them the
    result lists, best first, up to ``negatives`` rows of other labels that score between ``low_percent`` and
    ``high_percent`` of the positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Equal scores are ordered by id.

    Ids and labels are integers. Rows with a null id, label or vector, or with a null or non-finite component, take no part, and
    only vectors of one length are compared. Rows with equal ids count one by one. An anchor without positives or
    negatives has no rows, nor has an empty table. Other columns are not read.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = freeze(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen")), "vectors")
    sizes = rows.groupBy("label").agg(F.sum(F.size("vector").cast("long")).alias("values"))
    total = sizes.agg(F.sum("values")).first()[0] or 0
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(total // BLOCK_VALUES + 1, min(cores, total // TASK_VALUES + 1))
    own = ["row", "id", "label", "vector"]

    # Positives have the anchor's label, so each label has blocks of its own.
    parts = F.floor(F.col("values") / BLOCK_VALUES) + 1
    labelled = rows.join(sizes, "label")
    found = _search(
        labelled.select(F.xxhash64("label", F.pmod(F.xxhash64("row"), parts)).alias("cell"), *own),
        labelled.where("chosen").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(F.xxhash64("label", "part").alias("cell"), *own, F.expr("array(struct(double('-inf') AS low, double('inf') AS high))").alias("windows")),
        blocks, same_label=True, wanted=positives, scale=scale)
    positive = freeze(found.select(F.col("anchor"), F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Negatives can be anywhere else.
    windows = positive.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("found")).select(
        F.col("anchor").alias("row"), F.transform("found", lambda p: F.struct(
            (p["positive_score"] * low_percent).cast("double").alias("low"), (p["positive_score"] * high_percent).cast("double").alias("high"))).alias("windows"))
    negative = _search(
        rows.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("cell"), *own),
        rows.where("chosen").join(windows, "row").withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))),
        blocks, same_label=False, wanted=negatives, scale=scale)
    return (negative.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(positive, ["anchor", "place"]).join(rows.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
