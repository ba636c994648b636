"""Sinks: clean-layer tables, partitioned tables and report CSV files.

Writes always replace a whole table (or, for partitioned tables, exactly the
partitions present in the new data), so rerunning a job after a stop gives
the same result. Spark's file commit protocol stages task output and only
moves it into place when the job commits, so readers never see a partially
written table.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

# How CSV is written and read, so that quotes, backslashes, newlines and outer spaces survive.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

WORKSPACE_CONF = "spark.payflow.workspace"


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for the tables that jobs write.

    Taken from `spark.payflow.workspace` when set, else from a `payflow`
    folder below the session's checkpoint directory (`spark.checkpoint.dir`),
    which on a cluster names shared storage.
    """
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if ws:
        return ws
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        raise RuntimeError(
            f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder for job output"
        )
    return os.path.join(ckpt.rstrip("/"), "payflow")


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    replace_partitions_only: bool = False,
) -> None:
    """Write `df` as a Parquet table at `path`, replacing it.

    With `replace_partitions_only`, only the partitions present in `df` are
    replaced (dynamic partition overwrite) and the others are kept.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        mode = "dynamic" if replace_partitions_only else "static"
        writer = writer.option("partitionOverwriteMode", mode)
    writer.save(path)


def write_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write a report as CSV with a header, as a new version below `path`; returns the version's folder.

    Earlier versions stay readable, also when this write fails (see `VersionedTable`).
    A global sort range-partitions the rows, and part files are numbered in
    partition order, so reading the parts in name order gives sorted rows.
    Timestamps are written with microseconds and a UTC offset; values are
    not trimmed.
    """
    out = df.orderBy(*order_by) if order_by else df
    store = VersionedTable(df.sparkSession, path)
    return store.folder(store.write_next(out, fmt="csv", **CSV_OPTIONS))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (local or shared)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below `path` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


class VersionedTable:
    """A table published as numbered, immutable versions.

    Each write goes to a new folder `v=<n>`; a version counts once its schema
    is written beside it, after Spark's job commit, and readers take the
    highest such version. A write that stops half-way is never read, a rerun
    simply writes the next number, and no folder is ever rewritten in place,
    so a job may read the current version while writing the next one. Tables
    without rows keep their columns.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_subdirs(self.spark, self.base):
            if name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def folder(self, n: int) -> str:
        return f"{self.base}/v={n:08d}"

    def current_version(self) -> int | None:
        for n in reversed(self._versions()):
            if path_exists(self.spark, f"{self.folder(n)}.schema"):
                return n
        return None

    def read(self) -> DataFrame | None:
        n = self.current_version()
        if n is None:
            return None
        schema = StructType.fromJson(json.loads(read_text_file(self.spark, f"{self.folder(n)}.schema")))
        return self.spark.read.schema(schema).parquet(self.folder(n))

    def write_next(self, df: DataFrame, partition_by: list[str] | None = None, fmt: str = "parquet", **options) -> int:
        versions = self._versions()
        n = (versions[-1] + 1) if versions else 1
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.folder(n))
        write_text_file(self.spark, f"{self.folder(n)}.schema", df.schema.json())
        return n


class BatchSink:
    """Per-batch output that a replayed batch does not duplicate.

    Batch `b` is written once to `batch=<b>`; when a restart replays a batch
    whose output is complete, the write is skipped. A write that stopped
    half-way is left alone and the replay writes a fresh attempt folder next
    to it. Readers take one complete folder per batch.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _complete(self) -> dict[int, str]:
        done: dict[int, str] = {}
        for name in sorted(list_subdirs(self.spark, self.base)):
            if not name.startswith("batch="):
                continue
            bid = int(name[len("batch="):].split(".")[0])
            path = f"{self.base}/{name}"
            if bid not in done and path_exists(self.spark, f"{path}/_SUCCESS"):
                done[bid] = path
        return done

    def write(self, batch_id: int, df: DataFrame) -> None:
        if batch_id in self._complete():
            return
        path = f"{self.base}/batch={batch_id}"
        if path_exists(self.spark, path):
            path = f"{path}.{run_id()}"
        df.write.mode("errorifexists").parquet(path)

    def read(self, schema: str, before: int | None = None) -> DataFrame:
        paths = [p for b, p in self._complete().items() if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def content_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the path, size and modification time of every file below the paths.

    Changes whenever a file is added, replaced or removed, at any depth, so a table derived from the
    paths can be reused exactly while they stay the same.
    """
    import hashlib

    parts = []
    for p in paths:
        hpath, fs = _fs(spark, p)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            file = files.next()
            parts.append(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


class PartitionedVersions:
    """A Parquet table whose partitions are replaced independently, by version.

    Version `n` lives in `v=<n>/` and holds only the partitions it replaced,
    written in one job partitioned by `part_col`; the list of replaced
    partitions is kept beside it, so a partition that became empty is still
    replaced. The current table takes, for each partition, the latest
    complete version that replaced it. A merge therefore rewrites only the
    partitions it touches, and like `VersionedTable` nothing is rewritten in
    place and a half-written version is never read.
    """

    EMPTY = "__none__"

    def __init__(self, spark: SparkSession, base: str, part_col: str = "part"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.part_col = part_col
        # Versions never change once complete, so what they hold is remembered.
        self._touched_of: dict[int, list[str]] = {}
        self._present_of: dict[int, set[str]] = {}

    def _numbers(self) -> list[int]:
        out = []
        for name in list_subdirs(self.spark, self.base):
            if name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def _dir(self, n: int) -> str:
        return f"{self.base}/v={n:08d}"

    def _touched(self, n: int) -> list[str] | None:
        if n in self._touched_of:
            return self._touched_of[n]
        manifest = f"{self._dir(n)}.parts"
        if not (path_exists(self.spark, f"{self._dir(n)}/_SUCCESS") and path_exists(self.spark, manifest)):
            return None
        parts = [line for line in read_text_file(self.spark, manifest).splitlines() if line]
        prefix = f"{self.part_col}="
        present = {d[len(prefix):] for d in list_subdirs(self.spark, self._dir(n)) if d.startswith(prefix)}
        self._touched_of[n], self._present_of[n] = parts, present
        return parts

    def current(self, upto: int | None = None) -> dict[str, int]:
        """For each partition value, the version that holds it now (or did when `upto` was the latest)."""
        owner: dict[str, int] = {}
        for n in self._numbers():
            if upto is None or n <= upto:
                owner |= dict.fromkeys(self._touched(n) or [], n)
        return owner

    def touched_since(self, version: int) -> tuple[list[str], int]:
        """Partitions replaced after `version`, and the latest complete version."""
        later = {n: self._touched(n) for n in self._numbers() if n > version}
        complete = {n: parts for n, parts in later.items() if parts is not None}
        return sorted({p for parts in complete.values() for p in parts}), max(complete, default=version)

    def read(self, parts: list[str] | None = None, upto: int | None = None) -> DataFrame | None:
        """The current rows (without `part_col`), optionally of some partitions, or as of version `upto`.

        Partitions are read per version from the version's root with a
        filter on the partition column, so Spark prunes the partition folders
        itself instead of being handed one path per partition.
        """
        owner = self.current(upto)
        live = {p: n for p, n in owner.items() if p in self._present_of.get(n, set())}
        if not live:
            return None
        first_part, first_n = min(live.items())
        data_schema = self.spark.read.parquet(f"{self._dir(first_n)}/{self.part_col}={first_part}").schema
        wanted = live if parts is None else {p: live[p] for p in parts if p in live}
        if not wanted:
            return self.spark.createDataFrame([], data_schema)
        by_version: dict[int, list[str]] = {}
        for p, n in wanted.items():
            by_version.setdefault(n, []).append(p)
        schema = StructType(list(data_schema.fields) + [StructField(self.part_col, StringType(), True)])
        frames = [
            self.spark.read.schema(schema).parquet(self._dir(n)).filter(F.col(self.part_col).isin(sorted(ps)))
            for n, ps in sorted(by_version.items())
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.drop(self.part_col)

    def write(self, df: DataFrame, touched: list[str]) -> int:
        """Write `df` (with `part_col`) as the next version replacing `touched` partitions."""
        numbers = self._numbers()
        n = (numbers[-1] + 1) if numbers else 1
        df.write.mode("errorifexists").partitionBy(self.part_col).parquet(self._dir(n))
        write_text_file(self.spark, f"{self._dir(n)}.parts", "\n".join(touched) + "\n")
        return n


def read_text_file(spark: SparkSession, path: str) -> str:
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: first under a temporary name, then renamed into place."""
    hpath, fs = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{run_id()}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")
