"""Result comparison helpers for the tests."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("subjects", "accounts", "posts", "polls", "archive_polls", "opinion_words")


def duck_over(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{round(v, 7):.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{round(float(v), 7):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_result, ordered=False):
    rows = spark_df.collect()
    expected = duck_result.fetchall()
    names = [c[0] for c in duck_result.description]
    assert spark_df.columns == names
    got, want = as_multiset(rows), as_multiset(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    if ordered:
        assert [tuple(norm(v) for v in r) for r in rows] == [tuple(norm(v) for v in r) for r in expected]
