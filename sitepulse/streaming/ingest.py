"""Structured Streaming jobs over probe files landed in a folder.

Every job reads the landing folder with the probe log's declared schema,
cleans rows as bronze (``ingestion_time`` and ``load_time`` are the
micro-batch time) and keeps its progress in a checkpoint, so a restarted job
continues with the files it has not processed and never adds a row twice.

* ``start_bronze_stream``: appends bronze rows through the Parquet file sink,
  whose commit log makes each micro-batch visible exactly once.
* ``start_dedup_stream``: keeps one row per (url, checked_at), the earliest
  arrival. Each micro-batch is merged into the target table with a
  "first arrival wins" rule, touching only the days in the batch; the merge
  is idempotent, so a replayed micro-batch changes nothing.
* ``start_aggregate_stream`` with ``hourly_aggregate`` or
  ``error_trend_aggregate``: running aggregations without a watermark,
  because no probe may be dropped for lateness; the state holds one row per
  output key (site and hour, or day), and every micro-batch upserts the
  changed keys into the target table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions import checks, metrics
from sitepulse.operators.bronze import bronze_checks
from sitepulse.sinks.keyed import PartitionedTable
from sitepulse.sinks.tables import write_table
from sitepulse.sources.tables import CHECK_LOG_SCHEMA

RECEIPT_DAY = "receipt_day"


def land_by_receipt_day(raw: DataFrame, landing: str) -> None:
    """Write probe rows into ``landing`` as one folder per UTC receipt day, the
    layout probe agents deliver in. A day has as many files as its size asks for."""
    days = raw.withColumn(RECEIPT_DAY, F.to_date("received_at")).hint("rebalance", F.col(RECEIPT_DAY))
    write_table(days, landing, [RECEIPT_DAY], mode="append")


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                 extra_schema=None) -> DataFrame:
    """The landing folder as a stream with the log's declared schema."""
    schema = extra_schema or CHECK_LOG_SCHEMA
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stream_bronze(spark: SparkSession, landing: str, files_per_batch: int | None, schema) -> DataFrame:
    """Bronze rows from the landing folder as a stream."""
    raw = read_landing(spark, landing, files_per_batch, schema)
    return bronze_checks(raw, F.current_timestamp())


def start_bronze_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        schema, files_per_batch: int | None = None) -> StreamingQuery:
    """Append cleaned probes to ``target`` (partitioned by day) until the landed files are done."""
    bronze = stream_bronze(spark, landing, files_per_batch, schema)
    return (
        bronze.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy("check_date")
        .trigger(availableNow=True)
        .start()
    )


DEDUP_KEYS = ["url", "checked_at"]


def first_arrival_order(columns: list[str]) -> list[Column]:
    """Earliest arrival, then lowest id (NULL last); remaining columns only
    order rows that are otherwise tied, to keep the choice deterministic."""
    lead = [F.col("received_at").asc_nulls_last(), F.col("id").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in columns
            if c not in ("received_at", "id", "ingestion_time", "load_time", *DEDUP_KEYS)]
    return lead + rest


def keep_first_arrival(rows: DataFrame) -> DataFrame:
    """One row per (url, checked_at): the earliest arrival."""
    w = Window.partitionBy(*DEDUP_KEYS).orderBy(*first_arrival_order(rows.columns))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_first_arrivals(table: PartitionedTable, batch: DataFrame) -> None:
    """Merge a batch of bronze rows into the deduplicated table: per key the
    earliest arrival among the stored row and the batch rows wins."""
    days = [r[0] for r in batch.select("check_date").distinct().collect()]
    if not days:
        return
    if table.columns is None:
        table.columns = batch.columns
    candidates = batch.select(*table.columns)
    if table.exists():
        stored = table.read().filter(F.col("check_date").isin(days))
        candidates = stored.unionByName(candidates)
    table.replace_partitions(keep_first_arrival(candidates))


def start_dedup_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       schema, columns: list[str], files_per_batch: int | None = None) -> StreamingQuery:
    """Start the first-arrival deduplication stream into a table partitioned by day."""
    table = PartitionedTable(spark, target, "check_date", columns)
    bronze = stream_bronze(spark, landing, files_per_batch, schema)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_first_arrivals(table, batch)

    return (
        bronze.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def upsert_by_keys(table: PartitionedTable, batch: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``table`` whose keys appear in ``batch``, within
    the partitions the batch touches."""
    parts = [r[0] for r in batch.select(table.partition).distinct().collect()]
    if not parts:
        return
    if table.columns is None:
        table.columns = batch.columns
    new = batch.select(*table.columns)
    if table.exists():
        stored = table.read().filter(F.col(table.partition).isin(parts))
        new = stored.join(new.select(*keys), keys, "left_anti").unionByName(new)
    table.replace_partitions(new)


def _flag_count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def start_aggregate_stream(spark: SparkSession, agg: DataFrame, keys: list[str], partition: str,
                           target: str, checkpoint: str, finish=None) -> StreamingQuery:
    """Start a running aggregation upserted by key into a partitioned table."""
    table = PartitionedTable(spark, target, partition)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        upsert_by_keys(table, rows, keys)

    return (
        agg.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def hourly_aggregate(bronze: DataFrame) -> DataFrame:
    """Running per (site name, UTC hour) load, latency and status counts."""
    ms = F.col("response_time_ms")
    return bronze.groupBy("website_name", F.window("checked_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.avg(ms).alias("avg_response_time_ms"),
        _flag_count(F.col("is_error")).alias("error_count"),
        _flag_count(F.col("is_success")).alias("success_count"),
        _flag_count(ms >= checks.SLA_THRESHOLD_MS).alias("sla_breach_count"),
    ).select(
        "website_name",
        F.col("w.start").alias("window_start"),
        "total_checks",
        "avg_response_time_ms",
        "error_count",
        "success_count",
        "sla_breach_count",
        F.to_date(F.col("w.start")).alias("window_day"),
    )


def error_trend_aggregate(bronze: DataFrame) -> DataFrame:
    """Running per-day checks and errors."""
    return bronze.groupBy("check_date").agg(
        F.count(F.lit(1)).alias("total_checks"),
        _flag_count(F.col("is_error")).alias("total_errors"),
    )


def with_error_rate(df: DataFrame) -> DataFrame:
    """Add the error-rate percentage to daily counts."""
    return df.withColumn("error_rate", metrics.percentage(F.col("total_errors"), F.col("total_checks")))

