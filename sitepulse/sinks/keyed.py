"""Keyed loads into a target table: merge, upsert, insert-only and history.

The loads are DataFrame functions (anti join + union), so they run on any
Parquet table without a transactional table format. ``PartitionedTable``
applies a keyed change by rewriting only the partitions it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.sinks.tables import path_exists, read_table, remove_own_folder, write_table


def total_order(df: DataFrame, order: list[Column], used: list[str]) -> list[Column]:
    """``order`` followed by every other column ascending (values before NULLs),
    so rows tied on ``order`` but different elsewhere are still chosen the same
    way on every run."""
    return order + [F.col(c).asc_nulls_last() for c in df.columns if c not in used]


def latest_per_key(batch: DataFrame, key: str, order: list[Column],
                   order_columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL key, the first by ``order``; NULL-key rows all kept.

    ``order_columns`` names the columns ``order`` uses; the remaining columns
    break ties.
    """
    used = [key, *(order_columns or []), "ingestion_time", "load_time"]
    w = Window.partitionBy(key).orderBy(*total_order(batch, order, used))
    keyed = (
        batch.filter(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
    return keyed.unionByName(batch.filter(F.col(key).isNull()))


def merge(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace every target row with their key; the rest are added.

    NULL keys never match, so NULL-key rows of both sides are kept.
    """
    keys = batch.filter(F.col(key).isNotNull()).select(key).distinct()
    return target.join(keys, key, "left_anti").unionByName(batch)


def split_unique_keys(batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is non-NULL and unique in the batch, quarantined rest).

    Key counts come from a partially aggregated group-by joined back, so a
    key repeated across a large share of the batch is counted map-side
    instead of being gathered in one window; NULL keys go straight to the
    quarantine.
    """
    keyed = batch.filter(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    counted = keyed.join(counts, key)
    ok = counted.filter(F.col("_n") == 1).drop("_n").select(*batch.columns)
    repeated = counted.filter(F.col("_n") > 1).drop("_n").select(*batch.columns)
    bad = batch.filter(F.col(key).isNull()).withColumn("quarantine_reason", F.lit(f"null {key}")).unionByName(
        repeated.withColumn("quarantine_reason", F.lit(f"repeated {key}"))
    )
    return ok, bad


def upsert(target: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(target after the upsert, quarantined batch rows)."""
    ok, bad = split_unique_keys(batch, key)
    return merge(target, ok, key), bad


def insert_only(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target plus batch rows whose key is absent from the target (NULL keys always)."""
    keys = target.filter(F.col(key).isNotNull()).select(key).distinct()
    return target.unionByName(batch.join(keys, key, "left_anti"))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def scd2_apply(
    history: DataFrame,
    snapshot: DataFrame,
    load_time,
    key: str,
    tracked: list[str],
) -> DataFrame:
    """Apply one full snapshot to a version history.

    Open versions whose content changed or whose key vanished get
    ``valid_to = load_time``; changed and new keys open a version with
    ``valid_from = load_time``; closed versions are kept as they are.
    """
    ts = F.lit(load_time).cast("timestamp")
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.alias("o")
    s = snapshot.select(key, *tracked).alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    same = reduce(lambda a, b: a & b, [_same(F.col(f"o.{c}"), F.col(f"s.{c}")) for c in tracked])
    has_old = F.col(f"o.{key}").isNotNull()
    has_new = F.col(f"s.{key}").isNotNull()
    cols = [key, *tracked]
    kept_open = joined.filter(has_old & has_new & same).select(
        *[F.col(f"o.{c}").alias(c) for c in cols], F.col("o.valid_from"), F.col("o.valid_to")
    )
    now_closed = joined.filter(has_old & (~has_new | ~same)).select(
        *[F.col(f"o.{c}").alias(c) for c in cols], F.col("o.valid_from"), ts.alias("valid_to")
    )
    opened = joined.filter(has_new & (~has_old | ~same)).select(
        *[F.col(f"s.{c}").alias(c) for c in cols], ts.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return reduce(DataFrame.unionByName, [closed.select(*cols, "valid_from", "valid_to"),
                                          kept_open, now_closed, opened])


def scd2_from_snapshots(rows: DataFrame, key: str, tracked: list[str], snapshot_of: Column) -> DataFrame:
    """Whole version history from a log of row deliveries, in one pass.

    ``snapshot_of`` gives, for each delivered row, the time of the first
    snapshot that can show it. Per key and snapshot the latest delivered row
    is what that snapshot shows; a version starts where the shown content
    differs from the previous snapshot's, and ends where the next one starts.
    This is what applying every snapshot in order with ``scd2_apply`` gives
    when keys never vanish, computed with windows per key instead of one
    rewrite per snapshot.
    """
    latest = Window.partitionBy(key, "_snap").orderBy(
        F.col("received_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tracked]
    )
    shown = (
        rows.withColumn("_snap", snapshot_of)
        .withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select(key, "_snap", F.struct(*tracked).alias("_v"))
    )
    by_key = Window.partitionBy(key).orderBy("_snap")
    prev = F.lag("_v").over(by_key)
    changes = shown.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~F.col("_v").eqNullSafe(F.col("_prev"))
    )
    return changes.select(
        key,
        *[F.col(f"_v.{c}").alias(c) for c in tracked],
        F.col("_snap").alias("valid_from"),
        F.lead("_snap").over(by_key).alias("valid_to"),
    )


#: Folder name of the partition for rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_files(spark: SparkSession, root: str, partition: str) -> dict[str, set[str]]:
    """File names of each partition value of a written table, from its file list."""
    files: dict[str, set[str]] = {}
    if path_exists(spark, root):
        marker = f"/{partition}="
        for path in spark.read.schema("_ int").parquet(root).inputFiles():
            if marker in path:
                value, name = path.rsplit(marker, 1)[1].split("/", 1)
                # Once for the path, once for the value in the folder name.
                files.setdefault(unquote(unquote(value)), set()).add(name)
    return files


class KeyIndex:
    """Which partitions of a table have ever held each key, as a narrow table beside it.

    A merge finds the partitions it must rewrite here instead of in the table. Every change
    appends its keys in order, so Parquet skips the files and row groups whose keys lie outside
    the batch's range; with keys that grow over time, these are nearly all of them.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, partition: str):
        self.spark, self.root, self.key, self.partition = spark, root.rstrip("/"), key, partition

    def add(self, rows: DataFrame) -> None:
        """Note the partitions of the keys in ``rows``; to be done before they are in the table."""
        held = rows.filter(F.col(self.key).isNotNull()).select(self.key, self.partition).distinct()
        write_table(held.sortWithinPartitions(self.key), self.root, mode="append")

    def partitions_of(self, batch: DataFrame) -> DataFrame:
        """Partitions that hold, or once held, a key of ``batch``; a column of distinct values."""
        key = F.col(self.key)
        low, high = batch.agg(F.min(key), F.max(key)).first()
        noted = read_table(self.spark, self.root).filter(key.between(F.lit(low), F.lit(high)))
        return noted.join(batch.select(self.key), self.key, "left_semi").select(self.partition).distinct()


class PartitionedTable:
    """A Parquet table partitioned by one column, changed partition by partition.

    A keyed change rewrites only the partitions holding a changed key or a new
    row: their new content is staged first and then swapped in with dynamic
    partition overwrite, so untouched partitions are never read or written.
    A row may move to another partition and leave its old one empty. With an ``index``,
    a merge by its key does not look for that key in the table.
    """

    def __init__(self, spark: SparkSession, root: str, partition: str, columns: list[str] | None = None,
                 index: KeyIndex | None = None):
        self.index = index
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition
        self.columns = columns

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def read(self) -> DataFrame:
        df = read_table(self.spark, self.root)
        if self.columns:
            df = df.select(*self.columns)
        return df

    def append(self, df: DataFrame) -> None:
        if self.columns is None:
            self.columns = df.columns
        first = not self.exists()
        if self.index and not first:
            self.index.add(df)
        write_table(df.select(*self.columns), self.root, [self.partition], mode="append")
        if self.index and first:
            # A first load that stops before this is begun anew.
            self.index.add(self.read())

    def touched_partitions(self, batch: DataFrame, key: str, target: DataFrame | None = None) -> list:
        """Partition values holding a key of ``batch``, plus the batch's own.

        The list is small (one value per touched day) and becomes a literal
        filter, so the target scan reads only those partitions.
        """
        target = target if target is not None else self.read()
        if self.index and self.index.key == key:
            hit = self.index.partitions_of(batch)
            self.index.add(batch)
        else:
            keys = batch.filter(F.col(key).isNotNull()).select(key).distinct()
            hit = target.join(keys, key, "left_semi").select(self.partition)
        parts = hit.unionByName(batch.select(self.partition)).distinct()
        return [r[0] for r in parts.collect()]

    def merge(self, batch: DataFrame, key: str, superseded: Column | None = None) -> None:
        """Replace rows by key (NULL keys never match) within the touched partitions.

        Rows there for which ``superseded`` holds are replaced as well. The batch is
        computed once and staged, since the merge reads it several times.
        """
        if not self.exists():
            self.append(batch)
            return
        target = self.read()
        if self.columns is None:
            self.columns = target.columns
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        write_table(batch.select(*self.columns), staging)
        batch = read_table(self.spark, staging, batch.select(*self.columns).schema)
        touched = self.touched_partitions(batch, key, target)
        inside = F.col(self.partition).isin([p for p in touched if p is not None])
        current = target.filter(inside | F.col(self.partition).isNull() if None in touched else inside)
        if superseded is not None:
            current = current.filter(~F.coalesce(superseded, F.lit(False)))
        if touched:
            self.replace_partitions(merge(current, batch, key), touched)
        remove_own_folder(self.spark, staging)

    def replace_partitions(self, content: DataFrame, partitions: Iterable = ()) -> None:
        """Make ``content`` the whole content of the partitions it holds.

        The content may be computed from the partitions it replaces: Spark puts the new files
        in their place when all are written. Those named in ``partitions`` that it has no
        rows for end up empty; all others stay untouched.
        """
        if self.columns is None:
            self.columns = content.columns
        before = partition_files(self.spark, self.root, self.partition)
        rows = content.select(*self.columns)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
            .parquet(self.root)
        )
        after = partition_files(self.spark, self.root, self.partition)
        none = self.spark.createDataFrame([], rows.drop(self.partition).schema)
        for value in {NULL_PARTITION if p is None else str(p) for p in partitions}:
            if value in before and before[value] == after[value]:
                # Dynamic overwrite leaves partitions without new rows as they are.
                none.write.mode("overwrite").parquet(f"{self.root}/{self.partition}={quote(value, safe=' ')}")
