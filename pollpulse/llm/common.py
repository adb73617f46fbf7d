"""Column helpers and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.session import table_path, work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Makes Spark delete a finished query's shuffle files at once, not when the driver next collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: What separates words in running text: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(corpus_dir, name))


def freeze(df: DataFrame, name: str, *, arrow_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the session's shared working folder and read it back, so later
    steps neither recompute it nor depend on the executors that made it. ``arrow_rows`` limits the
    rows that go to Python at a time, for rows that can be very large."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    wanted = {CLEAN_SHUFFLES: "true"}  # the stored table replaces the exchanges that made it
    if arrow_rows:
        wanted["spark.sql.execution.arrow.maxRecordsPerBatch"] = str(arrow_rows)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame) -> DataFrame:
    """A stored copy of ``df`` with each row as a struct ``doc`` and its number ``row``, in their order.

    ``monotonically_increasing_id`` depends on how a table is split, which can change from one read to
    the next. The stored numbers do not, so results can be joined back on them.
    """
    return freeze(df.select(F.struct(*df.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words between runs of ``separators``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def text_blocks(texts: Iterable[pa.StringScalar], chars: int) -> Iterator[list[str]]:
    """The texts of an Arrow column, null ones as empty, in lists that end once they hold ``chars`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def split_groups(rows: DataFrame, key: str, item: str, sizes: DataFrame, block: int, *, keep_blocks: bool = False) -> DataFrame:
    """``rows`` with a column ``part`` so that any two rows of one ``key`` meet in at least one
    (``key``, ``part``), and none of these holds much more than ``2 * block`` rows.

    ``sizes`` has the ``key`` and ``count`` of all groups above ``block``. Their rows are dealt to
    blocks by ``item``, and every two blocks form a part; the rows of smaller groups stay together.
    ``keep_blocks`` adds the number of ``blocks`` and the row's ``own``; a part is the lower of its
    blocks times their number plus the higher.
    """
    large = sizes.select(key, (F.floor(F.col("count") / block) + 1).alias("blocks"))
    one = F.lit(1).cast("long")
    dealt = (rows.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", one))
             .withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks"))))
    others = F.filter(F.sequence(one - 1, F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    parts = F.transform(others, lambda other: F.least(other, F.col("own")) * F.col("blocks") + F.greatest(other, F.col("own")))
    kept = [*rows.columns, "blocks", "own"] if keep_blocks else rows.columns
    return dealt.withColumn("part", F.explode(parts)).select(*kept, "part")
