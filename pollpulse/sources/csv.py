"""Readers for poll and post CSV exports.

Files are read as text columns with RFC 4180 quoting (inner quotes doubled, quoted fields may
hold commas and line breaks) and then bound to the typed schema **by header name**, never by
position, so exports with reordered columns load correctly; files read in one call must share
one column order, and one that does not fails the job. So does a value that is not written
in the format of its type, whatever Spark's casts would make of it.

Large files are split between tasks. ``multiline=True`` is required when quoted fields hold line
breaks; it stores the lines once to join those of each record (see ``pollpulse.sources.records``).
Exports without embedded line breaks can pass ``multiline=False`` and save that step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.session import work_dir
from pollpulse.sources.records import parse_records, read_records
from pollpulse.sources.tables import POLLS_SCHEMA

#: Header names of post exports and the column each binds to.
POST_HEADERS = {"Tweet ID": "post_id", "Text": "text", "Date": "posted_at",
                "Favorites": "favorites", "Retweets": "retweets"}


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], *, multiline: bool = True) -> DataFrame:
    """All columns as text, named by the header; empty fields are null. The header of the first file
    holds for all; a file with another one fails the job."""
    def reader():
        return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
                     .option("multiLine", multiline).option("inferSchema", False)
                     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                     .option("encoding", "UTF-8").option("mode", "PERMISSIVE"))

    paths = paths if isinstance(paths, str) else list(paths)
    schema = reader().csv(paths).schema
    if not multiline:
        return reader().schema(schema).option("enforceSchema", False).csv(paths)
    records = parse_records(read_records(spark, paths), len(schema) + 1)  # one more, to notice longer headers
    others = records.where("header").select("file", "fields").where(
        F.transform("fields", lambda name: F.lower(F.coalesce(name, F.lit("")))) != F.array(*[F.lit(name.lower()) for name in [*_written(schema.names), ""]]))
    if other := others.first():
        raise ValueError(f"the header of {other.file} is not {schema.names}")
    return records.where("not header").select(*[F.col("fields")[i].alias(name) for i, name in enumerate(schema.names)])


def _written(names: Sequence[str]) -> list[str]:
    """Header names as they stand in the file: Spark calls the nameless column at position i ``_ci``."""
    return ["" if name == f"_c{i}" else name for i, name in enumerate(names)]


def _empty_as_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


#: How a value of each type is written.
FORMATS = {
    "bigint": r"^[+-]?\d+\z",
    "double": r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
    "date": r"^\d{4}-\d{2}-\d{2}\z",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z",
}


def strict_cast(text: Column, data_type: str, what: str) -> Column:
    """Cast non-null text, failing the job on a value that is not written as one of ``FORMATS``,
    whatever the session's ANSI setting."""
    parsed = F.when(text.rlike(FORMATS[data_type]), text.try_cast(data_type))
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {what}: "), text))).otherwise(parsed)


#: Poll columns that an export about a single subject may lack.
ID_COLUMNS = ("poll_row_id", "poll_id", "subject_id", "published_at")


def read_polls_csv(spark: SparkSession, paths: str | Sequence[str], *, subject_id: int | None = None, multiline: bool = True) -> DataFrame:
    """Typed poll table from CSV exports. Every poll column must be present in the header;
    a missing one (such as ``party_affiliation``) fails at analysis time.

    With ``subject_id`` the exports are taken to be about that subject and may lack the id columns
    and the time of publication, which are then null."""
    raw = read_csv_text(spark, paths, multiline=multiline)
    return typed_polls(raw if subject_id is None else raw.withColumn("subject_id", F.lit(subject_id).cast("string")), may_lack_ids=subject_id is not None)


def typed_polls(raw: DataFrame, *, may_lack_ids: bool = True) -> DataFrame:
    """The typed poll table from text columns named like its own; absent id columns are null if they ``may_lack``."""
    def column(name: str, kind: str) -> Column:
        if may_lack_ids and name in ID_COLUMNS and name not in raw.columns:
            return F.lit(None).cast(kind)
        text = raw[name].cast("string")
        return _empty_as_null(text) if kind == "string" else strict_cast(_empty_as_null(text), kind, name)

    return raw.select(*[column(f.name, f.dataType.simpleString()).alias(f.name) for f in POLLS_SCHEMA.fields])


def _optional(raw: DataFrame, header: str) -> Column:
    """The header's column, or null text when the export lacks it."""
    return _empty_as_null(raw[f"`{header}`"]) if header in raw.columns else F.lit(None).cast("string")


def _with_account(posts: DataFrame, account_id: int | None) -> DataFrame:
    """``posts`` as one account's, ready for the analyses per account, if its id is given."""
    return posts if account_id is None else posts.withColumn("account_id", F.lit(account_id).cast("long"))


def read_posts_csv(spark: SparkSession, paths: str | Sequence[str], *, account_id: int | None = None, multiline: bool = True) -> DataFrame:
    """Lenient typed posts: a blank count is 0, a missing ``Tweet ID`` header gives null ids,
    empty text is null; a malformed count or date fails the job. ``account_id`` is added to
    every row if it is given."""
    raw = read_csv_text(spark, paths, multiline=multiline)
    return _with_account(raw.select(
        _optional(raw, "Tweet ID").alias("post_id"),
        _optional(raw, "Text").alias("text"),
        strict_cast(_empty_as_null(raw["Date"]), "timestamp_ntz", "Date").alias("posted_at"),
        F.coalesce(strict_cast(_empty_as_null(raw["Favorites"]), "bigint", "Favorites"), F.lit(0)).alias("favorites"),
        F.coalesce(strict_cast(_empty_as_null(raw["Retweets"]), "bigint", "Retweets"), F.lit(0)).alias("retweets"),
    ), account_id)


def read_posts_csv_strict(spark: SparkSession, paths: str | Sequence[str], quarantine_path: str | None = None, *,
                          multiline: bool = True, on_reject: str = "quarantine") -> DataFrame:
    """Strict typed posts: Favorites and Retweets must be non-empty integers.

    With ``on_reject="quarantine"`` (the default) offending records are written to
    ``quarantine_path`` with the offending field and left out of the result; with
    ``on_reject="fail"`` the first such record fails the job.
    """
    if on_reject not in ("quarantine", "fail"):
        raise ValueError(f"on_reject must be 'quarantine' or 'fail', not {on_reject!r}")
    if on_reject == "quarantine" and not quarantine_path:
        raise ValueError("quarantine_path is required when rejected records are quarantined")
    return strict_posts(read_csv_text(spark, paths, multiline=multiline), quarantine_path, on_reject=on_reject)


def strict_posts(raw: DataFrame, quarantine_path: str | None, *, on_reject: str = "quarantine", keep: Sequence[str] = (),
                 keep_rejected: bool = False) -> DataFrame:
    """Typed posts from text columns named by :data:`POST_HEADERS`, after the columns ``keep``. With ``keep_rejected`` quarantined
    records stay in the result, without their counts."""
    fav, rt = _empty_as_null(raw["Favorites"]), _empty_as_null(raw["Retweets"])
    fav_n, rt_n = (F.when(c.rlike(FORMATS["bigint"]), c.try_cast("long")) for c in (fav, rt))
    field = F.when(fav_n.isNull(), F.lit("Favorites")).when(rt_n.isNull(), F.lit("Retweets"))
    empty = F.when(fav_n.isNull(), fav.isNull()).otherwise(rt.isNull())
    flagged = raw.withColumns({"offending_field": field, "problem": F.when(empty, "empty").otherwise("not_an_integer"),
                               "_fav": fav_n, "_rt": rt_n})
    rejected = F.col("offending_field").isNotNull()
    if on_reject == "fail":
        flagged = flagged.withColumn("offending_field", F.when(
            rejected, F.raise_error(F.concat(F.lit("empty or malformed "), F.col("offending_field"), F.lit(" count")))))
    else:
        # The files are parsed once; the quarantine and the result both read the parsed table.
        spark, parsed = raw.sparkSession, work_dir(raw.sparkSession, "parsed-posts")
        flagged.write.parquet(parsed)
        flagged = spark.read.schema(flagged.schema).parquet(parsed)
        flagged.where(rejected).drop("_fav", "_rt").write.mode("errorifexists").parquet(quarantine_path)
    good = flagged if keep_rejected else flagged.where(~rejected)
    counts = [F.when(F.col("offending_field").isNull(), F.col(c)) if keep_rejected else F.col(c) for c in ("_fav", "_rt")]
    return good.select(
        *keep,
        _optional(good, "Tweet ID").alias("post_id"),
        _optional(good, "Text").alias("text"),
        strict_cast(_empty_as_null(good["Date"]), "timestamp_ntz", "Date").alias("posted_at"),
        counts[0].alias("favorites"), counts[1].alias("retweets"))


def write_csv(df: DataFrame, path: str, *, header: bool = True) -> None:
    """Write ``df`` as CSV that the readers above load back unchanged: RFC 4180 quoting,
    nulls as empty fields, text written as is (no trimming)."""
    (df.write.mode("errorifexists").option("header", header).option("escape", '"').option("quote", '"')
       .option("quoteAll", False).option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option("dateFormat", "yyyy-MM-dd")
       .option("encoding", "UTF-8").csv(path))
