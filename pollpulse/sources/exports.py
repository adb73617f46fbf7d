"""Readers for folders of CSV exports whose files differ in column order and name their subject only by file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.session import work_dir
from pollpulse.sources.csv import ID_COLUMNS, POST_HEADERS, strict_posts, typed_polls
from pollpulse.sources.records import parse_records, read_records
from pollpulse.sources.tables import POLLS_SCHEMA


def _location(path: str) -> str:
    """The path without scheme and host, as Spark may add or drop these."""
    return unquote(urlsplit(path).path if "://" in path or path.startswith("file:") else path).rstrip("/")


def read_exports(spark: SparkSession, exports: Mapping[str, int], headers: Sequence[str], required: Sequence[str]) -> DataFrame:
    """All records of CSV exports as ``subject_id`` and the text columns ``headers``; empty fields are null.

    ``exports`` maps each file, or folder of files, to its subject. One scan reads them all, many tasks a large file. The first
    record of a file is the header that binds the file's own columns. An optional header
    that a file lacks gives nulls; one of ``required``, or a header that is not among ``headers``, fails the job.
    """
    subjects = {_location(path): subject for path, subject in exports.items()}
    records = parse_records(read_records(spark, list(exports)), len(headers) + 1)  # one more, to notice files with too many columns

    def subject_of(file: str) -> int:
        place = _location(file)
        while place not in subjects:
            if "/" not in place:
                raise ValueError(f"{file} belongs to no export")
            place = place.rpartition("/")[0]
        return subjects[place]

    def bound_by(names: list[str | None], file: str) -> list[int | None]:
        """Position of each of ``headers``, from a file's first record."""
        columns = {name: i for i, name in enumerate(names) if name is not None}
        if missing := [name for name in required if name not in columns]:
            raise ValueError(f"{file} lacks the columns {missing}")
        if unknown := [name for name in columns if name not in headers]:
            raise ValueError(f"{file} has the unknown columns {unknown}")
        return [columns.get(name) for name in headers]

    bound = [(r.file, subject_of(r.file), bound_by(r.fields, r.file)) for r in records.where("header").collect()]
    files = spark.createDataFrame(bound, "file string, subject_id long, places array<int>")
    return records.where("not header").join(F.broadcast(files), "file").select(
        "subject_id", *[F.get("fields", F.col("places")[i]).alias(name) for i, name in enumerate(headers)])


def read_poll_exports(spark: SparkSession, exports: Mapping[str, int]) -> DataFrame:
    """The typed poll table of all ``exports`` (file or folder: subject). Ids and times of publication, which these
    exports lack, are null; a malformed number or date fails the job, and so does a file without the pollster, its affiliation,
    the end date or another column that the analyses need."""
    names = [f.name for f in POLLS_SCHEMA.fields if f.name not in ID_COLUMNS]
    needed = ["party_affiliation", "survey_organization", "start_date", "end_date", "survey_population", "approve_percent", "disapprove_percent"]
    return typed_polls(read_exports(spark, exports, names, needed))


def read_post_exports(spark: SparkSession, exports: Mapping[str, int], quarantine_path: str | None = None) -> DataFrame:
    """Typed posts of all ``exports`` (file or folder: subject) with ``subject_id``; counts are null where a record's
    counts are empty or malformed. These records are also written to ``quarantine_path``; a malformed date fails the job."""
    raw = read_exports(spark, exports, list(POST_HEADERS), ["Text", "Date", "Favorites", "Retweets"])
    return strict_posts(raw, quarantine_path or work_dir(spark, "rejected-posts"), keep=("subject_id",), keep_rejected=True)
