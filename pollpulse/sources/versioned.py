"""Parquet tables that are published in committed versions.

Each attempt to write a version goes to its own new folder, whose name tells the version, its
kind and the batch it applies. The version becomes visible when a marker with the same name is
created under ``_commits``. The marker has no content, so it exists completely or not at all; a
job stopped before that leaves a folder nobody refers to, and the next attempt writes a new one.
Batches are known by an id that the caller gives: one that is applied already is skipped, any
other is added on top of the latest version. A table has one writer at a time. Paths go through
the Hadoop file system of the session, so the same code works on local disks, HDFS and object
stores.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pollpulse.operators.latest import latest_by


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def path_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time) of every file under ``path``; changes whenever the
    data at ``path`` is rewritten."""
    fs, p = _fs_path(spark, path)
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((str(st.getPath().getName()), int(st.getLen()), int(st.getModificationTime())))
    return tuple(sorted(out))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class Commit(NamedTuple):
    version: int
    kind: str
    batch: str
    folder: str


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """A lasting id for the stream that keeps its progress in ``checkpoint_dir``; a new folder gives a new one."""
    folder = f"{checkpoint_dir.rstrip('/')}/_stream"
    names = list_names(spark, folder)
    if not names:
        touch(spark, f"{folder}/{uuid.uuid4().hex}")
        names = list_names(spark, folder)
    return names[0]


class VersionedTable:
    """A parquet table published in committed versions.

    Unless ``keep_history`` is set, committing a version removes the data folder of the
    version this same object committed before it, so a long-running job keeps one copy of
    the table; folders from other runs are never touched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, *, keep_history: bool = False):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keep_history = keep_history
        self._written: list[str] = []  # data folders this object wrote and committed

    def commits(self) -> list[Commit]:
        """All committed versions, oldest first."""
        found = []
        for name in list_names(self.spark, f"{self.path}/_commits"):
            if name.startswith("v"):
                version, kind, batch, _ = name[1:].split("-")
                found.append(Commit(int(version), kind, batch, f"{self.path}/{name}"))
        return sorted(found)

    @staticmethod
    def _key(batch: str) -> str:
        return hashlib.sha256(batch.encode()).hexdigest()[:32]

    def is_applied(self, batch: str) -> bool:
        return any(c.batch == self._key(batch) for c in self.commits())

    def folder(self) -> str | None:
        """The data folder of the latest version, or None before any commit."""
        commits = self.commits()
        return commits[-1].folder if commits else None

    def replaced(self) -> list[str]:
        """Folders of earlier versions that still exist."""
        existing = list_names(self.spark, self.path)
        return [f"{self.path}/{c.folder.rpartition('/')[2]}" for c in self.commits()[:-1] if c.folder.rpartition("/")[2] in existing]

    def read(self) -> DataFrame:
        """The latest version; an empty table before any commit."""
        folder = self.folder()
        return self.spark.read.schema(self.schema).parquet(folder) if folder else self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, batch: str, *, kind: str = "table", partition_by: tuple[str, ...] = ()) -> bool:
        """Write ``df`` (partitioned by ``partition_by``) as the next version and commit it as the result of
        ``batch``; a batch that is applied already changes nothing and gives False."""
        commits = self.commits()
        if any(c.batch == self._key(batch) for c in commits):
            return False
        version = commits[-1].version + 1 if commits else 1
        name = f"v{version:012d}-{kind}-{self._key(batch)}-{uuid.uuid4().hex[:12]}"
        writer = df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{name}")
        touch(self.spark, f"{self.path}/_commits/{name}")
        if not self.keep_history:
            # Only folders written by this object in this run are ever removed.
            for old in self._written:
                remove_tree(self.spark, f"{self.path}/{old}")
            self._written = []
        self._written.append(name)
        return True


class ManifestTable:
    """A table of which each version is one small manifest that names the table's folders and the batches applied so far.

    Readers open the latest manifest alone. A manifest appears under its name complete. Of those that this object
    wrote it keeps ``KEEP`` and removes older ones, so a long run leaves a short list; those of other runs are never touched.
    """

    EMPTY: dict = {}
    KEEP = 1

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._manifests: list[str] = []  # written by this object, oldest first

    def manifest(self) -> dict:
        """The latest manifest; :attr:`EMPTY` before any commit."""
        names = [n for n in list_names(self.spark, f"{self.path}/_manifests") if n.startswith("v")]
        if not names:
            return self.EMPTY
        return json.loads(self.spark.read.text(f"{self.path}/_manifests/{names[-1]}", wholetext=True).first()[0])

    def _commit(self, manifest: dict) -> None:
        name = f"_manifests/v{manifest['version']:012d}-{uuid.uuid4().hex[:12]}"
        fs, unfinished = _fs_path(self.spark, f"{self.path}/_unfinished-{uuid.uuid4().hex}")
        stream = fs.create(unfinished, False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        final = _fs_path(self.spark, f"{self.path}/{name}")[1]
        fs.mkdirs(final.getParent())
        if not fs.rename(unfinished, final):
            raise RuntimeError(f"could not commit {final}")
        self._manifests.append(name)
        while len(self._manifests) > self.KEEP:
            remove_tree(self.spark, f"{self.path}/{self._manifests.pop(0)}")


class MonthlyTable(ManifestTable):
    """A parquet table in one folder per month, of which each version replaces only some.

    Months that a batch does not touch keep their folders. Folders that this object wrote and then replaced are
    removed; those of other runs are never touched.
    """

    EMPTY = {"version": 0, "months": {}, "batches": []}

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema
        self._own: list[str] = []  # month folders written by this object

    def is_applied(self, batch: str) -> bool:
        return batch in self.manifest()["batches"]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The latest version, or only some of its ``months``."""
        folders = [f"{self.path}/{folder}" for month, folder in self.manifest()["months"].items() if months is None or month in months]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, month: Column, touched: list[str], batch: str) -> None:
        """Commit ``rows`` as the whole content of the ``touched`` months, as the result of ``batch``."""
        before, data = self.manifest(), f"data-{uuid.uuid4().hex}"
        # Neighbouring months share a task and large ones are split, so a month has few files.
        (rows.select(*[f.name for f in self.schema.fields], month.alias("_month")).repartitionByRange("_month", self.schema.fields[0].name)
         .write.partitionBy("_month").parquet(f"{self.path}/{data}"))
        written = {n.partition("=")[2]: f"{data}/{n}" for n in list_names(self.spark, f"{self.path}/{data}") if n.startswith("_month=")}
        kept = {m: folder for m, folder in before["months"].items() if m not in touched}
        self._commit({"version": before["version"] + 1, "months": kept | written, "batches": [*before["batches"], batch]})
        for old in [path for path in self._own if path not in kept.values()]:
            remove_tree(self.spark, f"{self.path}/{old}")
            self._own.remove(old)
        self._own += written.values()


class ChangeLog(ManifestTable):
    """A table kept as appended changes; the current table is the first row of every key in ``order``,
    by default its latest change.

    Each batch writes only the rows it brings, so publishing costs the size of the change, not of
    the table. After ``compact_every`` changes the current table is written as a new starting
    point, so readers never open more than that many folders. What a starting point replaced stays readable
    until the next one; then this object removes the folders that it wrote itself. The batches of a
    stream come in the order of their numbers, so the manifest holds one number per stream.
    """

    VERSION_COL = "_change_version"
    EMPTY = {"version": 0, "folders": [], "applied": {}}
    KEEP = 10  # readers may still open a manifest that was the latest a moment ago

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 order: list[Column] | None = None, *, compact_every: int = 50):
        super().__init__(spark, path)
        self.keys, self.schema, self.compact_every = keys, schema, compact_every
        self.order = order or [F.col(self.VERSION_COL).desc()]
        self._stored = StructType(schema.fields + [StructField(self.VERSION_COL, LongType())])
        self._own: list[str] = []  # data folders written by this object that readers need
        self._replaced: list[str] = []  # those that the latest starting point replaced

    def claim(self, stream: str) -> None:
        """Reserve the table for running totals of one stream. Another stream, such as one restarted
        with a new checkpoint folder, counts from zero again and would replace right totals by lower ones."""
        folder = f"{self.path}/_owner"
        owners = list_names(self.spark, folder)
        if not owners:
            touch(self.spark, f"{folder}/{stream}")
        elif owners != [stream]:
            raise ValueError(f"{self.path} holds totals of another stream: go on with its checkpoint folder, or write to a new table")

    def is_applied(self, stream: str, number: int) -> bool:
        return number <= self.manifest()["applied"].get(stream, -1)

    def append(self, changes: DataFrame, stream: str, number: int) -> bool:
        """Commit batch ``number`` of ``stream``; False, and no change, if the stream has got that far already."""
        before = self.manifest()
        if number <= before["applied"].get(stream, -1):
            return False
        version, applied = before["version"] + 1, before["applied"] | {stream: number}
        folders = [*before["folders"], self._write(changes.withColumn(self.VERSION_COL, F.lit(version).cast("long")), version)]
        self._commit({"version": version, "folders": folders, "applied": applied})
        if len(folders) > self.compact_every:
            start = self._write(self._current(folders), version + 1)
            self._commit({"version": version + 1, "folders": [start], "applied": applied})
            for old in self._replaced:
                remove_tree(self.spark, f"{self.path}/{old}")
            self._own, self._replaced = [start], [folder for folder in self._own if folder != start]
        return True

    def _write(self, rows: DataFrame, version: int) -> str:
        folder = f"v{version:012d}-{uuid.uuid4().hex[:12]}"
        rows.select(*self._stored.fieldNames()).write.parquet(f"{self.path}/{folder}")
        self._own.append(folder)
        return folder

    def _current(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._stored)
        return latest_by(self.spark.read.schema(self._stored).parquet(*[f"{self.path}/{f}" for f in folders]), self.keys, self.order)

    def read(self) -> DataFrame:
        """The current table."""
        return self._current(self.manifest()["folders"]).select(*self.schema.fieldNames())
