"""Ingest jobs: full, appended, incremental and keyed loads into bronze.

Bronze is stored partitioned by ``check_date``. The daily loaders keep their
cursor in a small state file next to the table and advance it only after the
day's write has succeeded. A run that stops anywhere before that is repeated
without losing or repeating rows.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.bronze import bronze_checks
from sitepulse.operators.reports import lagged_merge_missed_report, late_arrival_report
from sitepulse.plans.standard import STANDARD_LOAD_TIME, check_log, receipt_batches
from sitepulse.session import new_workspace, utc
from sitepulse.sinks import keyed
from sitepulse.sinks.tables import (
    AppendTable,
    VersionedTable,
    publish_text,
    published_text,
    read_table,
    write_table,
)
from sitepulse.sources import incremental
from sitepulse.sources.jdbc import slice_predicates
from sitepulse.sources.tables import INPUT_TABLES, read_source_table
from sitepulse.streaming.ingest import RECEIPT_DAY

BRONZE_PARTITION = "check_date"


def bronze_table(spark: SparkSession, root: str) -> AppendTable:
    """The bronze append table at ``root``, partitioned by check day."""
    return AppendTable(spark, root, partition_by=[BRONZE_PARTITION])


def read_bronze(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Bronze read back with its columns in their original order."""
    return read_table(spark, root).select(*columns)


def bronze_full_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the log with its declared schema, clean it and append it to a
    bronze table partitioned by day; return the written table."""
    root = new_workspace(spark, "bronze_full_load") + "/bronze"
    bronze = bronze_checks(check_log(spark, source_dir), STANDARD_LOAD_TIME)
    bronze_table(spark, root).append(bronze)
    return read_bronze(spark, root, bronze.columns)


def load_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the two receipt batches to bronze without key checks."""
    root = new_workspace(spark, "load_append") + "/bronze"
    first, second = receipt_batches(spark, source_dir)
    table = bronze_table(spark, root)
    table.append(first)
    table.append(second)
    return read_bronze(spark, root, first.columns)


# ---------------------------------------------------------------- daily runs


def receipt_run_times(raw: DataFrame) -> list[datetime]:
    """Midnight after every UTC receipt day from the first to the last arrival."""
    bounds = raw.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    if bounds[0] is None:
        return []
    day, last = bounds
    out = []
    while day <= last:
        out.append(utc(datetime(day.year, day.month, day.day)) + timedelta(days=1))
        day += timedelta(days=1)
    return out


class CursorLoader:
    """Daily strict-cursor ingest of the probe log into bronze.

    Each run writes a folder of its own below ``bronze_root``. The state in
    ``state_root`` (cursor, fingerprints of rows taken at the cursor, last run
    time, folders of completed runs) is published in one step afterwards, and the
    table is what it lists: the output of a run that stopped earlier is never read.
    """

    def __init__(self, spark: SparkSession, bronze_root: str, state_root: str):
        self.spark = spark
        self.bronze_root = bronze_root.rstrip("/")
        self.state_root = state_root.rstrip("/")

    def state(self) -> dict:
        text = published_text(self.spark, f"{self.state_root}/cursor.json")
        return json.loads(text) if text else {}

    def read(self, schema: T.StructType) -> DataFrame:
        """Everything that completed runs have loaded."""
        loads = [f"{self.bronze_root}/{load}" for load in self.state().get("loads", [])]
        if not loads:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.bronze_root)
        return reader.parquet(*loads).select(*schema.fieldNames())

    def run(self, source: DataFrame, run_time: datetime) -> bool:
        """Load what ``source`` holds beyond the cursor; False if already done."""
        st = self.state()
        if st.get("last_run") and utc(st["last_run"]) >= run_time:
            return False
        cursor = utc(st["cursor"]) if st.get("cursor") else None
        raw_cols = source.columns
        boundary = None
        if st.get("boundary"):
            boundary = read_table(self.spark, st["boundary"])
        taken = incremental.scan_incremental(source, "checked_at", cursor, boundary, raw_cols)
        watched, obs = incremental.observe_cursor(taken, "checked_at")
        attempt = uuid.uuid4().hex
        load = f"load=run-{attempt}"
        write_table(bronze_checks(watched, run_time), f"{self.bronze_root}/{load}", [BRONZE_PARTITION])
        new_cursor = incremental.advance(cursor, incremental.observed_top(obs))
        new_state = {"last_run": run_time.isoformat(), "cursor": None, "boundary": None,
                     "loads": [*st.get("loads", []), load]}
        if new_cursor is not None:
            at_bound = taken.filter(F.col("checked_at") == F.lit(new_cursor)).select(
                incremental.row_fingerprint(raw_cols).alias("_fp")
            )
            if boundary is not None and cursor == new_cursor:
                at_bound = at_bound.unionByName(boundary)
            path = f"{self.state_root}/boundary-{attempt}"
            write_table(at_bound.distinct(), path)
            new_state.update(cursor=new_cursor.isoformat(), boundary=path)
        publish_text(self.spark, f"{self.state_root}/cursor.json", json.dumps(new_state))
        return True


def store_by_receipt_day(raw: DataFrame, path: str) -> DataFrame:
    """``raw`` stored in one folder per UTC receipt day, as table with the column ``receipt_day``.

    A day's rows are spread over as many files as the session has cores, so that all
    of them share the work on a single day.
    """
    spark = raw.sparkSession
    share = F.pmod(F.xxhash64("id", "checked_at"), F.lit(spark.sparkContext.defaultParallelism))
    rows = raw.withColumns({RECEIPT_DAY: F.to_date("received_at"), "_share": share})
    write_table(rows.repartition(RECEIPT_DAY, "_share").drop("_share"), path, [RECEIPT_DAY])
    return read_table(spark, path)


def run_daily(loader, raw: DataFrame, until: datetime | None = None) -> None:
    """Run ``loader`` once per receipt day on what the source held at that time.

    The log is stored by receipt day first. A run then opens no later day, and of the
    earlier ones it reads only files that reach up to its cursor.
    """
    run_times = receipt_run_times(raw)
    if not run_times:
        return
    log = store_by_receipt_day(raw, new_workspace(raw.sparkSession, "received") + "/log")
    for run_time in run_times:
        if until is not None and run_time > until:
            break
        arrived = (F.col(RECEIPT_DAY) < F.lit(run_time.date())) & (F.col("received_at") < F.lit(run_time))
        loader.run(log.filter(arrived).select(*raw.columns), run_time)


def bronze_incremental_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily strict-cursor ingest from the first to the last receipt day."""
    ws = new_workspace(spark, "bronze_incremental_load")
    raw = check_log(spark, source_dir)
    loader = CursorLoader(spark, f"{ws}/bronze", f"{ws}/state")
    run_daily(loader, raw)
    return loader.read(bronze_checks(raw, STANDARD_LOAD_TIME).schema)


SCAN_CURSOR = utc("2026-05-15T00:00:00")


def scan_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at or after the stored cursor, minus rows already loaded at the
    bound, with the next cursor on every row."""
    raw = check_log(spark, source_dir)
    cols = raw.columns
    loaded = raw.filter(
        (F.col("received_at") < F.lit(SCAN_CURSOR)) & (F.col("checked_at") >= F.lit(SCAN_CURSOR))
    ).select(incremental.row_fingerprint(cols).alias("_fp"))
    rows = incremental.scan_incremental(raw, "checked_at", SCAN_CURSOR, loaded, cols)
    return incremental.with_next_cursor(rows, "checked_at")


def late_arrival_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per probe day: rows, late rows, largest lag and rows the strict daily
    cursor never loads (from the one-pass replay of the daily runs)."""
    return late_arrival_report(incremental.strict_cursor_taken(check_log(spark, source_dir)))


def lagged_merge_missed_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per probe day, what the daily ingest with a one-hour lag still misses, and the lag that would do."""
    return lagged_merge_missed_report(incremental.with_daily_cursor(check_log(spark, source_dir)))


# ------------------------------------------------------------ keyed loads

KEY = "id"


def load_replace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the first batch, then atomically replace it by the second."""
    first, second = receipt_batches(spark, source_dir)
    table = VersionedTable(spark, new_workspace(spark, "load_replace") + "/bronze", [BRONZE_PARTITION])
    table.publish(first)
    table.publish(second)
    return table.read().select(*first.columns)


def _latest_first():
    return [F.col("checked_at").desc_nulls_last(), F.col("received_at").desc_nulls_last()]


def load_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two merges by probe id into an empty partitioned bronze table."""
    first, second = receipt_batches(spark, source_dir)
    table = keyed.PartitionedTable(
        spark, new_workspace(spark, "load_merge") + "/bronze", BRONZE_PARTITION, first.columns
    )
    used = ["checked_at", "received_at"]
    table.merge(keyed.latest_per_key(first, KEY, _latest_first(), used), KEY)
    table.merge(keyed.latest_per_key(second, KEY, _latest_first(), used), KEY)
    return table.read()


def load_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the second batch by probe id; NULL or repeated ids are quarantined."""
    first, second = receipt_batches(spark, source_dir)
    ws = new_workspace(spark, "load_upsert")
    table = keyed.PartitionedTable(spark, ws + "/bronze", BRONZE_PARTITION, first.columns)
    table.append(first)
    valid, quarantined = keyed.split_unique_keys(second, KEY)
    write_table(quarantined, ws + "/quarantine")
    table.merge(valid, KEY)
    return table.read()


def load_insert_only_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append only second-batch rows whose probe id is absent from bronze."""
    first, second = receipt_batches(spark, source_dir)
    ws = new_workspace(spark, "load_insert_only")
    table = bronze_table(spark, ws + "/bronze")
    table.append(first)
    existing = read_bronze(spark, ws + "/bronze", first.columns)
    keys = existing.filter(F.col(KEY).isNotNull()).select(KEY).distinct()
    fresh = second.join(keys, KEY, "left_anti")
    staged = ws + "/staged"
    write_table(fresh, staged)
    table.append(read_table(spark, staged).select(*first.columns))
    return read_bronze(spark, ws + "/bronze", first.columns)


SCD2_TRACKED = ["url", "status_code", "status_message", "response_time_ms", "fix", "checked_at"]


def load_scd2_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history per probe id from daily snapshots of the log."""
    raw = check_log(spark, source_dir).filter(F.col("id").isNotNull())
    history = keyed.scd2_from_snapshots(
        raw, "id", SCD2_TRACKED, incremental.receipt_day_end(F.col("received_at"))
    )
    path = new_workspace(spark, "load_scd2") + "/history"
    write_table(history, path)
    return read_table(spark, path)


class LaggedMergeLoader:
    """Daily ingest that re-reads a trailing interval before the cursor and
    merges by probe id, touching only the affected day partitions."""

    def __init__(self, spark: SparkSession, bronze_root: str, state_root: str, lag_s: int = 3600,
                 columns: list[str] | None = None):
        self.spark = spark
        self.table = keyed.PartitionedTable(spark, bronze_root, BRONZE_PARTITION, columns)
        self.state_root = state_root.rstrip("/")
        self.lag = timedelta(seconds=lag_s)

    def state(self) -> dict:
        text = published_text(self.spark, f"{self.state_root}/cursor.json")
        return json.loads(text) if text else {}

    def run(self, source: DataFrame, run_time: datetime) -> bool:
        st = self.state()
        if st.get("last_run") and utc(st["last_run"]) >= run_time:
            return False
        cursor = utc(st["cursor"]) if st.get("cursor") else None
        read = source if cursor is None else source.filter(
            F.col("checked_at") >= F.lit(cursor - self.lag)
        )
        watched, obs = incremental.observe_cursor(read, "checked_at")
        batch = bronze_checks(watched, run_time)
        latest = keyed.latest_per_key(batch, KEY, [F.col("received_at").desc_nulls_last()], ["received_at"])
        # Rows without an id match nothing; those of a stopped attempt at this run go first.
        attempted = F.col(KEY).isNull() & (F.col("load_time") == F.lit(run_time))
        self.table.merge(latest, KEY, superseded=attempted)
        new_cursor = incremental.advance(cursor, incremental.observed_top(obs))
        state = {"last_run": run_time.isoformat(),
                 "cursor": new_cursor.isoformat() if new_cursor else None}
        publish_text(self.spark, f"{self.state_root}/cursor.json", json.dumps(state))
        return True


def bronze_lagged_merge_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ingest re-reading one hour before the cursor and merging by probe id, replayed over every receipt day."""
    ws = new_workspace(spark, "bronze_lagged_merge_load")
    raw = check_log(spark, source_dir)
    columns = bronze_checks(raw, STANDARD_LOAD_TIME).columns
    loader = LaggedMergeLoader(spark, f"{ws}/bronze", f"{ws}/state", columns=columns)
    run_daily(loader, raw)
    return loader.table.read()


# ------------------------------------------------------------ source scans


def source_table_scan_job(spark: SparkSession, source_dir: str, slices: int = 8) -> DataFrame:
    """The log read as parallel id slices plus a NULL-id slice, unchanged.

    The slices are the WHERE clauses a partitioned JDBC read sends; on a
    Parquet source each becomes a pushed-down filter of its own scan.
    """
    raw = check_log(spark, source_dir)
    lo, hi = raw.agg(F.min("id"), F.max("id")).first()
    preds = slice_predicates("id", int(lo or 0), int(hi or 0), slices)
    parts = [raw.filter(p) for p in preds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_sql_tables_job(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> DataFrame:
    """Read each named table (a missing one fails the job) and count its rows."""
    names = list(names or INPUT_TABLES)
    counts = None
    for name in names:
        df = read_source_table(spark, source_dir, name)
        df.createOrReplaceTempView(f"source_{name}")
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts

