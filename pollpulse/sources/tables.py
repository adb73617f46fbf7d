"""The five tables the analyses read, with their schemas.

Tables are parquet folders or files named ``<table>.parquet`` inside one directory. Reading
through :func:`read_table` keeps the scan lazy, so Catalyst prunes columns and pushes filters
into the parquet reader for every analysis built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pollpulse.session import table_path

SUBJECTS_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("office", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("term_start", T.DateType()),
    T.StructField("term_end", T.DateType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("followers", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

POLLS_SCHEMA = T.StructType([
    T.StructField("poll_row_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("survey_organization", T.StringType()),
    T.StructField("party_affiliation", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("survey_method", T.StringType()),
    T.StructField("survey_question", T.StringType()),
    T.StructField("survey_population", T.StringType()),
    T.StructField("survey_sample", T.LongType()),
    T.StructField("approve_percent", T.DoubleType()),
    T.StructField("disapprove_percent", T.DoubleType()),
    T.StructField("undecided_percent", T.DoubleType()),
    T.StructField("margin_of_error", T.DoubleType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

OPINION_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

SCHEMAS = {
    "subjects": SUBJECTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "posts": POSTS_SCHEMA,
    "polls": POLLS_SCHEMA,
    "opinion_words": OPINION_WORDS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``tables_dir``, in its declared column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = tuple(SCHEMAS)) -> None:
    """Register the tables of ``tables_dir`` as temporary views of the same names, for
    ad-hoc ``spark.sql`` over the typed tables."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
