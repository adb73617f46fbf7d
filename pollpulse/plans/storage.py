"""Archiving and incremental maintenance of the post and poll tables.

* :func:`archive_posts` writes posts partitioned by posting date as a new committed version
  of the archive folder, so a rerun replaces the archive's content without duplicating rows
  and without deleting what an earlier run wrote.
* :func:`upsert_batches` applies batches of incoming rows, in order, to a table keyed by a
  business key, keeping the latest row per key. Every batch has an id. The months that a batch
  touches are published as a new committed version after it, with the id recorded as applied, so
  rerunning a batch or restarting after a stop changes nothing, while new batches always count.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollpulse.functions.dates import month_of
from pollpulse.operators.latest import latest_by
from pollpulse.session import work_dir
from pollpulse.sources.tables import POLLS_SCHEMA, POSTS_SCHEMA, read_table
from pollpulse.sources.versioned import MonthlyTable, VersionedTable

ARCHIVE_SCHEMA = T.StructType(POSTS_SCHEMA.fields + [T.StructField("posted_date", T.DateType())])

#: Key of the two maintained tables.
POST_KEY = ["post_id"]
POLL_KEY = ["poll_id", "survey_population"]

#: Batches whose months are looked up together, which bounds the size of that query.
PLANNED_BATCHES = 50


def post_order() -> list[Column]:
    """Latest collection first."""
    return [F.col("collected_at").desc()]


def poll_order() -> list[Column]:
    """Latest publication first, then the greater row id."""
    return [F.col("published_at").desc(), F.col("poll_row_id").desc()]


def post_archive(spark: SparkSession, path: str) -> VersionedTable:
    """The post archive kept at ``path``."""
    return VersionedTable(spark, path, ARCHIVE_SCHEMA)


def write_archive(archive: VersionedTable, posts: DataFrame) -> DataFrame:
    """Publish ``posts`` as the archive's next version, partitioned by ``posted_date`` (rows
    without a posting time in the null partition), and read that version back."""
    # Neighbouring dates share a task and large ones are split, so a date has few files.
    dated = posts.withColumn("posted_date", F.to_date("posted_at")).repartitionByRange("posted_date", "post_id")
    archive.publish(dated, uuid.uuid4().hex, partition_by=("posted_date",))
    return archive.read()


def archive_posts(posts: DataFrame, path: str) -> DataFrame:
    """Archive ``posts`` under ``path`` as a new version; see :func:`write_archive`."""
    return write_archive(post_archive(posts.sparkSession, path), posts)


def purge_deleted_accounts(archive: VersionedTable, accounts: DataFrame) -> DataFrame:
    """Remove every archived row of an account that ``accounts`` no longer has, and return the archive.

    The rows that stay are published as one new version, so a run that stops halfway changes nothing and the next one
    completes it; if no row has to go, nothing is written. The version before is deleted if ``archive`` wrote it itself.
    Those of earlier runs still hold the purged rows: ``archive.replaced()`` names their folders, for the caller to delete.
    """
    stored, known = archive.read(), accounts.select("account_id")
    if not stored.select("account_id").join(known, "account_id", "left_anti").isEmpty():
        write_archive(archive, stored.join(known, "account_id", "left_semi"))
    return archive.read()


def archive_posts_partitioned(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Archive the posts table by posting date (rows without a date in the null partition)."""
    return archive_posts(read_table(spark, tables_dir, "posts"), output_dir or work_dir(spark, "posts-archive"))


def _with_keys_of(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``stored`` rows whose key ``rows`` has too; null equals null."""
    incoming = rows.select(*[F.col(k).alias(f"_in_{k}") for k in key])
    return stored.join(incoming, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_in_{k}")) for k in key]), "left_semi")


def _months_of_keys(table: MonthlyTable, batches: Sequence[DataFrame], key: Sequence[str], month: Column) -> list[dict[str, bool]]:
    """For each of ``batches``, every month in which the table or any of them has one of its keys, and whether its own rows lie there."""
    placed = reduce(DataFrame.union, [rows.select(F.lit(n).alias("_n"), month.alias("_month"), *key) for n, rows in enumerate(batches)])
    if table.manifest()["months"]:
        placed = placed.union(_with_keys_of(table.read(), placed, key).select(F.lit(-1), month, *key))
    found = (placed.groupBy(*key).agg(F.collect_set(F.struct("_n", "_month")).alias("_at"))
             .select(F.explode("_at").alias("_own"), F.array_distinct("_at._month").alias("_months")).where("_own._n >= 0")
             .select("_own", F.explode("_months").alias("_month"))
             .groupBy("_own._n", "_month").agg(F.max(F.expr("_own._month = _month")).alias("_has_rows")))
    months: list[dict[str, bool]] = [{} for _ in batches]
    for n, name, has_rows in found.collect():  # a row per batch and month
        months[n][name] = has_rows
    return months


def upsert_batches(spark: SparkSession, batches: Mapping[str, DataFrame], target_dir: str, *,
                   key: Sequence[str], order: Sequence[Column], date: str, schema: T.StructType) -> DataFrame:
    """Apply ``batches`` (id to rows) in order to the table at ``target_dir``, which is kept by month of ``date``; return the result.

    Only months that hold an incoming key, before or after the batch, are read in full and rewritten. Give a batch the same
    id whenever it is sent, for example the name of its file: one that the table has applied is skipped, in this
    call or any later one.
    """
    table, month = MonthlyTable(spark, target_dir, schema), F.coalesce(month_of(date), F.lit("none"))
    applied = table.manifest()["batches"]
    pending = [(batch_id, batch.select(*[f.name for f in schema.fields])) for batch_id, batch in batches.items() if batch_id not in applied]
    for start in range(0, len(pending), PLANNED_BATCHES):
        planned = pending[start:start + PLANNED_BATCHES]
        for (batch_id, rows), months in zip(planned, _months_of_keys(table, [rows for _, rows in planned], key, month)):
            touched = [m for m, has_rows in months.items() if has_rows]
            if elsewhere := [m for m, has_rows in months.items() if not has_rows]:  # a key's date can change
                moved = _with_keys_of(table.read(elsewhere).select(*key, date), rows, key)
                touched += [r.month for r in moved.select(month.alias("month")).distinct().collect()]
            table.replace(latest_by(table.read(touched).unionByName(rows), key, order), month, touched, batch_id)
    return table.read()


def merge_posts(spark: SparkSession, batches: Mapping[str, DataFrame], target_dir: str) -> DataFrame:
    """Upsert post batches keyed by post_id, keeping each post's latest collection."""
    return upsert_batches(spark, batches, target_dir, key=POST_KEY, order=post_order(), date="posted_at", schema=POSTS_SCHEMA)


def merge_polls(spark: SparkSession, batches: Mapping[str, DataFrame], target_dir: str) -> DataFrame:
    """Upsert poll batches keyed by (poll_id, survey_population), keeping the latest version."""
    return upsert_batches(spark, batches, target_dir, key=POLL_KEY, order=poll_order(), date="end_date", schema=POLLS_SCHEMA)
