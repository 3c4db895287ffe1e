"""Versioned Parquet table store with atomic commits.

Spark cannot ``MERGE INTO`` a plain Parquet table, nor overwrite a table it is
reading. So every write of a table is a new version directory::

    <root>/<table>/v00000007/<part>/...parquet
    <root>/<table>/v00000007/_COMMITTED      (JSON: parts and metadata)

A version counts only once its ``_COMMITTED`` marker exists, and the marker is
written after every part has finished writing, so a stop during a write leaves
the previous committed version readable and complete. Readers take the newest
committed version. One writer per table is assumed. A long-running job may drop
the older versions that it wrote itself.

File system access goes through Hadoop's ``FileSystem`` API, so the root may be
any shared cluster file system (HDFS, S3A, ABFS, GCS) as well as a local path.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v(\d{8})$")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job tables.

    ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), which a
    cluster points at shared storage; failing that, the SQL warehouse folder,
    where Spark itself keeps managed tables. By default that is a local folder,
    in which every executor would write to a disk of its own, so on a cluster a
    local warehouse is refused.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    local = warehouse.startswith(("/", "file:")) or ":" not in warehouse
    if local and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse


def default_root(spark: SparkSession, purpose: str) -> str:
    """A fresh store folder for one job run under the shared folder."""
    base = shared_folder(spark)
    return f"{base.rstrip('/')}/ratelens/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._written: dict[str, list[int]] = {}

    # paths --------------------------------------------------------------------

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _numbers(self, name: str) -> list[int]:
        """All version numbers of a table, committed or not, ascending."""
        path = self._Path(self.table_dir(name))
        if not self._fs.exists(path):
            return []
        found = [_VERSION.match(status.getPath().getName()) for status in self._fs.listStatus(path)]
        return sorted(int(m.group(1)) for m in found if m)

    def _committed(self, name: str, version: int) -> bool:
        return self._fs.exists(self._Path(self.version_dir(name, version), MARKER))

    def latest_version(self, name: str) -> int | None:
        # the newest is nearly always committed, so older markers are not looked at
        return next((v for v in reversed(self._numbers(name)) if self._committed(name, v)), None)

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:08d}"

    # metadata -----------------------------------------------------------------

    def metadata(self, name: str, version: int | None = None) -> dict:
        """The metadata committed with a version (the newest when version is None)."""
        version = self.latest_version(name) if version is None else version
        if version is None:
            return {}
        stream = self._fs.open(self._Path(self.version_dir(name, version), MARKER))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines)).get("meta", {})

    # reads and writes -----------------------------------------------------------

    def read(self, name: str, schema: T.StructType, part: str = "data", version: int | None = None) -> DataFrame:
        """Newest committed version of a table; a table never committed reads as empty."""
        version = self.latest_version(name) if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.version_dir(name, version)}/{part}")

    def read_all(self, name: str, schema: T.StructType, part: str = "data") -> DataFrame:
        """Every committed version of a table together, for append-style tables such as per-batch rejects."""
        paths = [f"{self.version_dir(name, v)}/{part}" for v in self._numbers(name) if self._committed(name, v)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, name: str, parts: dict[str, DataFrame], meta: dict | None = None) -> int:
        """Write every part of a new version, then mark it committed; returns the version."""
        existing = self._numbers(name)
        version = (existing[-1] + 1) if existing else 1
        vdir = self.version_dir(name, version)
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{vdir}/{part}")
        payload = json.dumps({"parts": sorted(parts), "meta": meta or {}}, sort_keys=True)
        tmp = self._Path(vdir, f".{MARKER}.{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(payload.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._Path(vdir, MARKER)):
            raise OSError(f"could not commit {vdir}")
        self._written.setdefault(name, []).append(version)
        return version

    def expire(self, name: str, keep: int = 2) -> None:
        """Drop all but the last ``keep`` of the versions that this object committed itself.

        Frames that still read a dropped version fail, so only tables whose older
        versions nobody reads are expired.
        """
        written = self._written.get(name, [])
        while len(written) > keep:
            self._fs.delete(self._Path(self.version_dir(name, written.pop(0))), True)

    def write(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Commit df as the table's new version and return the committed rows."""
        version = self.commit(name, {"data": df}, meta)
        return self.read(name, df.schema, version=version)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a stored table by name; a table never committed is empty with its schema."""
    return TableStore(spark, root).read(name, schema)
