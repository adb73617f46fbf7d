"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks per file.

Spark splits text files into blocks of lines, but a block may start inside a quoted field. So each
line is first numbered and stored with the line that its record starts on, for both cases: the block
starts inside quotes or not. One row per block then tells which case holds, and only the lines of
records with line breaks are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.session import work_dir

#: Text in quotes up to the closing one, and a whole field with the comma after it. A field that goes on after
#: its closing quote ends at the next comma.
QUOTED = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED}"[^,]*+|[^",][^,]*+|),'

#: Lines that end inside quotes, if they start outside of them (``OPENS``) or inside (``STAYS``).
OPENS = rf'\A(?:{FIELD})*+"{QUOTED}\z'
STAYS = rf'\A{QUOTED}(?:"[^,]*+,(?:{FIELD})*+"{QUOTED})?\z'

LINES = "file string, block long, at long, value string, header boolean, opens boolean, stays boolean, outer long, inner long"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block (``at``), mark the first one with text in a file as its ``header``, and give the line that
    the record starts on if the block starts outside quotes (``outer``) or inside (``inner``); -1 is a line of an earlier block."""
    place = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks = batch.column("file").dictionary_encode().indices.to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            part = batch.slice(start, end - start)
            if (here := (part.column("file")[0].as_py(), int(blocks[start]))) != place:
                place, lines, headed, inside, first = here, 0, here[1] > 0, [False, True], [-1, -1]
            blank, opens, stays = (part.column(c).to_numpy(zero_copy_only=False) for c in ("blank", "opens", "stays"))
            at = np.arange(lines, lines + len(part))
            lines += len(part)
            header = np.zeros(len(part), bool)
            if not headed and not blank.all():
                header[np.argmin(blank)] = headed = True
            turns, starts = np.flatnonzero(opens | ~stays).tolist(), []
            for case in (0, 1):
                within, done = np.empty(len(part), bool), 0
                for i in turns:
                    within[done:i + 1] = inside[case]
                    inside[case], done = bool(stays[i] if inside[case] else opens[i]), i + 1
                within[done:] = inside[case]
                starts.append(np.maximum.accumulate(np.where(within, first[case], at)))
                first[case] = int(starts[case][-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("file"), part.column("block"), pa.array(at), part.column("value"), pa.array(header), part.column("opens"),
                 part.column("stays"), *map(pa.array, starts)], ["file", "block", "at", "value", "header", "opens", "stays", "outer", "inner"])


def _block_starts(lines: DataFrame) -> DataFrame:
    """For each block whether it starts ``inside`` quotes, and the block and line where the record open at its start began."""
    last = lines.groupBy("file", "block").agg(F.max_by(F.struct("at", "opens", "stays", "outer", "inner"), "at").alias("last"))
    starts, file = [], None
    for row in sorted(last.collect(), key=lambda r: (r.file, r.block)):
        if row.file != file:
            file, inside, begun = row.file, False, (0, 0)
        starts.append((file, row.block, inside, *begun))
        first = row.last.inner if inside else row.last.outer
        begun = begun if first < 0 else (row.block, first)
        inside = row.last.opens if first == row.last.at else row.last.stays
    return lines.sparkSession.createDataFrame(starts, "file string, block long, inside boolean, open_block long, open_at long")


def read_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every record of CSV files as ``record``, with its ``file`` and whether it is that file's ``header``.

    Lines end in a line feed, with or without a carriage return; blank ones between records are left out.
    """
    text = spark.read.option("lineSep", "\n").text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    marked = text.select("*", F.col("value").isin("", "\r").alias("blank"), F.col("value").rlike(OPENS).alias("opens"), F.col("value").rlike(STAYS).alias("stays"))
    path = work_dir(spark, "csv-lines")
    marked.mapInArrow(_number_lines, LINES).write.parquet(path, compression="zstd")
    lines = spark.read.schema(LINES).parquet(path)

    first = F.when(F.col("inside"), F.col("inner")).otherwise(F.col("outer"))
    placed = lines.join(F.broadcast(_block_starts(lines)), ["file", "block"]).withColumn("first", first)
    whole = (F.col("first") == F.col("at")) & ~F.col("opens")
    begun = [F.when(F.col("first") < 0, F.col(f"open_{c}")).otherwise(F.col(own)).alias(f"from_{c}") for c, own in (("block", "block"), ("at", "first"))]
    joined = (placed.where(~whole).groupBy("file", *begun)
              .agg(F.array_sort(F.collect_list(F.struct("block", "at", "value")))["value"].alias("values"), F.bool_or("header").alias("header"))
              .select("file", "header", F.array_join("values", "\n").alias("record")))
    records = placed.where(whole).select("file", "header", F.col("value").alias("record")).unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")


def parse_records(records: DataFrame, columns: int) -> DataFrame:
    """``records`` with their first ``columns`` fields as the array ``fields``; empty and missing fields are null."""
    names = [f"c{i}" for i in range(columns)]
    options = {"escape": '"', "quote": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = records.withColumn("parsed", F.from_csv("record", ", ".join(f"{c} string" for c in names), options))
    return parsed.select("file", "header", F.array(*[F.col(f"parsed.{c}") for c in names]).alias("fields"))
