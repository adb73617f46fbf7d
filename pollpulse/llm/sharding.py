"""Contiguous shards of nearly equal byte size.

The documents keep their stored order. Each input partition is summed once, a running total
over the partition sums gives every partition its global byte and row offset, and the global
byte range is cut at equal targets. Only sizes move between tasks, never texts, and no task
holds more than one input partition's sizes, however the texts or sources are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollpulse.llm.common import freeze


def shard_by_bytes(docs: DataFrame, n_shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one for the separator that follows it in a shard
    file. A document belongs to the shard in whose byte range it starts, so two shards differ
    by at most the longest document. ``slot`` counts from 0 within a shard. A null text counts
    as an empty one; repeated rows and repeated or null ids each take a slot of their own; an
    empty table gives no rows. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = freeze(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "shard-sizes")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per input partition
    offsets = (sizes.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(Window.partitionBy()).alias("total")))

    in_part = Window.partitionBy("part").orderBy("row")
    start = F.col("bytes_before") + F.sum("size").over(in_part) - F.col("size")
    placed = (sizes.join(offsets, "part")
              # Integer division, as a decimal quotient is rounded and could name a shard too high.
              .withColumn("shard", F.call_function("div", start.cast("decimal(30,0)") * n_shards, F.col("total")).cast("int"))
              .withColumn("position", F.col("rows_before") + F.row_number().over(in_part) - 1))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return (placed.join(F.broadcast(first), "shard")
            .select(id_col, "size", "text_crc32", "shard", (F.col("position") - F.col("first")).cast("long").alias("slot")))
