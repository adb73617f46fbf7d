"""Writers for tables, quarantines and plain-text reports.

Every writer is a distributed Spark write: nothing is collected to the driver. Text reports
are written from a globally sorted DataFrame, so the part files read in order form the report.
Writers never replace existing output: a folder that already exists is an error, so a job
cannot delete data it did not create; give each run a new output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_and_write(flagged: DataFrame, path: str, *, valid_col: str = "valid",
                    reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Write ``flagged`` once to ``path``, partitioned by ``valid_col``: the clean table is the
    folder ``<path>/<valid_col>=true`` (rows without the flag columns) and the quarantine
    ``<path>/<valid_col>=false`` (rows with their reason). One scan of the input feeds both.
    Returns (clean, quarantine) read back."""
    spark = flagged.sparkSession
    flagged = flagged.select(*[c for c in flagged.columns if c != valid_col], valid_col)
    flagged.write.mode("errorifexists").partitionBy(valid_col).parquet(path)
    table = spark.read.schema(flagged.schema).parquet(path)
    return (table.where(F.col(valid_col)).drop(valid_col, reason_col),
            table.where(~F.col(valid_col)).drop(valid_col))


def write_text_report(lines: DataFrame, path: str, *, order: Sequence[Column | str],
                      line_col: str = "line", heading: Column | None = None,
                      section: Sequence[Column | str] = ()) -> None:
    """Write ``line_col`` as a plain-text report, ordered by ``order``.

    With ``heading`` and ``section``, one heading line (the value of ``heading`` for the
    section) is written before the lines of each distinct ``section`` key.
    """
    body = lines.select(*[F.col(c) if isinstance(c, str) else c for c in section],
                        *[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)],
                        F.lit(1).alias("_pos"), F.col(line_col).alias("_line"))
    if heading is not None and section:
        section_names = [c if isinstance(c, str) else None for c in section]
        if None in section_names:
            raise ValueError("section keys must be column names")
        heads = (lines.select(*section_names, heading.alias("_line")).distinct()
                      .select(*section_names,
                              *[F.lit(None).cast(body.schema[f"_o{i}"].dataType).alias(f"_o{i}")
                                for i in range(len(order))],
                              F.lit(0).alias("_pos"), "_line"))
        body = heads.unionByName(body)
        sort_keys = [*section_names, "_pos", *[f"_o{i}" for i in range(len(order))]]
    else:
        sort_keys = [f"_o{i}" for i in range(len(order))]
    body.orderBy(*sort_keys).select("_line").write.mode("errorifexists").text(path)
