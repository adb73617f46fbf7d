"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random hyperplanes and sorts the vectors of every label by the sides on which
they lie, first hyperplane first. Near vectors tend to stand close in at least one of the orders,
so each is compared with its neighbours in a window of fixed width only, and the links of all
passes are united. Equal vectors are compared once for all copies. Within a component every
pair is then verified block by block, so that the number of links is complete there; links
found this way are counted, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollpulse.llm.common import freeze, split_groups
from pollpulse.llm.components import connected_components

MIN_COSINE = 0.93

#: Passes, hyperplanes in each, and how far apart in its order two vectors are still compared.
PASSES, PLANES, WINDOW = 12, 48, 256

#: Members of a component that are verified against each other at once.
BLOCK = 2_048


def _units(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def projection_codes(units: np.ndarray, number: int) -> np.ndarray:
    """The sides of pass ``number``'s hyperplanes on which the vectors lie, as one sortable integer."""
    planes = np.random.default_rng([number, units.shape[1]]).standard_normal((units.shape[1], PLANES))
    return (units @ planes > 0) @ (1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64))


def _by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Places of vectors of one length at a time."""
    sizes = np.asarray(vectors.value_lengths())
    return (np.flatnonzero(sizes == n) for n in np.unique(sizes))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for places in _by_length(batch.column(2)):
            some = batch.take(pa.array(places))
            units = _units(some.column(2))
            for number in range(PASSES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), number, np.int32)), some.column(0), some.column(1), pa.array(projection_codes(units, number))], ["pass", "node", "kind", "code"])


def _window_links(min_cosine: float):
    """Links that join the vectors of each window that are near and of one kind."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for members in batch.column(0):
                node, kind = (members.values.field(i).to_numpy() for i in (0, 1))
                for one in np.unique(kind):
                    places = np.flatnonzero(kind == one)
                    near = (u := _units(members.values.field(2).take(pa.array(places)))) @ u.T >= min_cosine
                    rest = np.ones(len(places), bool)
                    for start in range(len(places)):
                        reached = [start] if rest[start] else []
                        rest[start] = False
                        while reached:
                            at = reached.pop()
                            found = np.flatnonzero(near[at] & rest)
                            rest[found] = False
                            reached.extend(found.tolist())
                            src.append(np.full(len(found), node[places[at]]))
                            dst.append(node[places[found]])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])
    return link


def _count_links(min_cosine: float):
    """For parts of components (blocks, part, members): each member's links to members it has not met
    elsewhere. Two blocks meet in one part only; a block meets itself in the part with the next one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, links = [], []
            for blocks, part, members in zip(*(batch.column(i) for i in range(3)), strict=True):
                node, copies, own = (members.values.field(i).to_numpy() for i in (0, 1, 2))
                units = _units(members.values.field(3))
                near = units @ units.T >= min_cosine
                np.fill_diagonal(near, False)
                if blocks.as_py() > 1:
                    low, high = divmod(part.as_py(), blocks.as_py())
                    for block, other in ((low, high), (high, low)):
                        if other != (block + 1) % blocks.as_py():
                            inside = own == block
                            near[np.ix_(inside, inside)] = False
                nodes.append(node)
                links.append(near @ copies)
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(links).astype(np.int64))], ["node", "links"])
    return count


def find_near_vectors(vectors: DataFrame, *, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length are linked if their cosine is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id that
    links lead to and ``kept`` marks the vectors that have it. Vectors that are null, empty or zero,
    that hold null or non-finite numbers, or that have no label, link with nothing. Repeated rows
    link with each other; null ids never become a component's id unless there is no other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Copies are known by 96 bits of hashes over label and numbers.
    rows = freeze(rows.withColumn("same", F.when(usable, F.struct(F.xxhash64("label", "vector").alias("a"), F.hash("vector", "label").alias("b")))), "vectors")
    distinct = freeze(rows.where("same is not null").groupBy("same").agg(
        F.min("row").alias("node"), F.min("id").alias("low_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("kind", F.xxhash64("label", F.size("vector"))), "distinct-vectors")

    order = ["pass", "kind", "code", "node"]
    ranked = freeze(distinct.select("node", "kind", "vector").mapInArrow(_codes, "pass int, node long, kind long, code long")
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("node", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "projection-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = ranked.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("at"))
    window = F.floor(place / WINDOW)
    # Every vector stands in two windows, so that neighbours up to WINDOW apart always share one.
    windows = (ranked.join(offsets, "part").select("node", window.alias("window"))
               .select("node", F.explode(F.array("window", F.col("window") + 1)).alias("window"))
               .join(distinct.select("node", "kind", "vector"), "node")
               .groupBy("window").agg(F.collect_list(F.struct("node", "kind", "vector")).alias("members")))
    components = connected_components(windows.select("members").mapInArrow(_window_links(min_cosine), "src long, dst long"))

    linked = freeze(components.join(distinct.select("node", "low_id", "copies", "vector"), "node"), "linked-vectors")
    sizes = linked.groupBy("component").count().where(F.col("count") > BLOCK)
    parts = (split_groups(linked, "component", "node", sizes, BLOCK, keep_blocks=True)
             .groupBy("component", "blocks", "part").agg(F.collect_list(F.struct("node", "copies", "own", "vector")).alias("members")))
    links = parts.select("blocks", "part", "members").mapInArrow(_count_links(min_cosine), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    lowest = linked.groupBy("component").agg(F.min("low_id").alias("component_id"))
    found = linked.join(lowest, "component").join(links, "node").select("node", "component_id", "links")
    result = distinct.select("same", "node", "low_id", "copies").join(found, "node", "left").select(
        "same", F.coalesce("component_id", "low_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("id", "same").join(result, "same", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
