"""Writing and publishing Parquet tables.

Plain Parquet has no transaction log, so a table that must be replaced while
readers use it is stored as version folders plus a small pointer file naming
the current one. A new version is written completely first; the switch adds a
pointer file with the next number and removes nothing, so a reader sees either
the whole old or the whole new table on any file system. Versions are never
rewritten in place, which also means a job may read the current version while
writing the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _published_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, _, jvm = _fs(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}.*"))
    endings = [status.getPath().getName().rsplit(".", 1)[1] for status in found or []]
    return sorted(int(e) for e in endings if e.isdigit())


def publish_text(spark: SparkSession, path: str, content: str) -> None:
    """Make ``content`` the current text at ``path``, which one job at a time may change.

    Texts are numbered files. Each is written under a temporary name and renamed
    to the next free number, so ``published_text`` finds a whole text at any moment.
    """
    fs, _, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    number = max(_published_numbers(spark, path), default=0) + 1
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{path}.{number:08d}")):
        raise OSError(f"could not publish {path}")


def published_text(spark: SparkSession, path: str) -> str | None:
    """The text last published at ``path``, or None if there is none."""
    numbers = _published_numbers(spark, path)
    return read_text(spark, f"{path}.{numbers[-1]:08d}") if numbers else None


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small binary file through the cluster's file system."""
    fs, target, _ = _fs(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same job."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content, or None when missing."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Write a DataFrame as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Read a written table; a schema keeps partition columns typed and in place."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    elif schema is not None:
        df = df.select(*schema.fieldNames())
    return df


class VersionedTable:
    """A table at ``root`` whose content is replaced atomically by version."""

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by or []

    def current_version(self) -> str | None:
        text = published_text(self.spark, f"{self.root}/{POINTER}")
        return text.strip() if text else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no published version")
        return read_table(self.spark, f"{self.root}/{version}", schema)

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as a new version, then switch the pointer to it."""
        version = f"v-{uuid.uuid4().hex}"
        write_table(df, f"{self.root}/{version}", self.partition_by)
        publish_text(self.spark, f"{self.root}/{POINTER}", version)
        return version


class AppendTable:
    """A partitioned table that batches are appended to."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def append(self, df: DataFrame) -> None:
        if self.schema is None:
            self.schema = df.schema
        write_table(df, self.root, self.partition_by, mode="append")

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            raise FileNotFoundError(f"table {self.root} does not exist")
        return read_table(self.spark, self.root, self.schema)
