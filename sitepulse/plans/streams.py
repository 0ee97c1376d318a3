"""Streaming jobs replaying the probe log through a landing folder.

Each job lands the rows received before the receipt split, processes them,
stops, lands the rest and resumes from the same checkpoint: the second run
sees only the new files, and the result equals processing everything once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.bronze import bronze_checks
from sitepulse.plans.standard import RECEIPT_SPLIT, STANDARD_LOAD_TIME, check_log
from sitepulse.session import new_workspace
from sitepulse.sinks.keyed import PartitionedTable
from sitepulse.sinks.tables import read_table
from sitepulse.streaming import alerts
from sitepulse.streaming import ingest as streams

FILES_PER_BATCH = 16


def _waves(raw: DataFrame) -> list[DataFrame]:
    early = F.col("received_at") < F.lit(RECEIPT_SPLIT)
    return [raw.filter(early), raw.filter(~early)]


def _run_in_waves(spark: SparkSession, raw: DataFrame, landing: str, start) -> None:
    for wave in _waves(raw):
        streams.land_by_receipt_day(wave, landing)
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _bronze_columns(raw: DataFrame) -> list[str]:
    return bronze_checks(raw, STANDARD_LOAD_TIME).columns


def bronze_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze appended by a stream over landed files, stopped and restarted between two landing waves."""
    raw = check_log(spark, source_dir)
    ws = new_workspace(spark, "bronze_stream_ingest")
    _run_in_waves(spark, raw, ws + "/landing", lambda: streams.start_bronze_stream(
        spark, ws + "/landing", ws + "/bronze", ws + "/checkpoint", raw.schema, FILES_PER_BATCH))
    return spark.read.parquet(ws + "/bronze").select(*_bronze_columns(raw))


def stream_dedup_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First arrival per (url, probe time) kept by a stream, restarted between two landing waves."""
    raw = check_log(spark, source_dir)
    cols = _bronze_columns(raw)
    ws = new_workspace(spark, "stream_dedup_checks")
    _run_in_waves(spark, raw, ws + "/landing", lambda: streams.start_dedup_stream(
        spark, ws + "/landing", ws + "/dedup", ws + "/checkpoint", raw.schema, cols, FILES_PER_BATCH))
    return PartitionedTable(spark, ws + "/dedup", "check_date", cols).read()


HOURLY_COLUMNS = ["website_name", "window_start", "total_checks", "avg_response_time_ms",
                  "error_count", "success_count", "sla_breach_count"]


def stream_hourly_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running hourly load and latency per site from a stream, late probes included."""
    raw = check_log(spark, source_dir)
    ws = new_workspace(spark, "stream_hourly_performance")
    _run_in_waves(spark, raw, ws + "/landing", lambda: streams.start_aggregate_stream(
        spark,
        streams.hourly_aggregate(streams.stream_bronze(spark, ws + "/landing", FILES_PER_BATCH, raw.schema)),
        ["website_name", "window_start"], "window_day", ws + "/hourly", ws + "/checkpoint"))
    return read_table(spark, ws + "/hourly").select(*HOURLY_COLUMNS)


def stream_error_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily error counts and rate from a stream, late probes included."""
    raw = check_log(spark, source_dir)
    ws = new_workspace(spark, "stream_error_trends")
    _run_in_waves(spark, raw, ws + "/landing", lambda: streams.start_aggregate_stream(
        spark,
        streams.error_trend_aggregate(streams.stream_bronze(spark, ws + "/landing", FILES_PER_BATCH, raw.schema)),
        ["check_date"], "check_date", ws + "/trends", ws + "/checkpoint",
        finish=streams.with_error_rate))
    return read_table(spark, ws + "/trends").select("check_date", "total_checks", "total_errors", "error_rate")


def stream_status_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert each time a site goes down or comes back, from a stream restarted between two landing waves."""
    raw = check_log(spark, source_dir)
    ws = new_workspace(spark, "stream_status_alerts")
    _run_in_waves(spark, raw, ws + "/landing", lambda: alerts.start_alert_stream(
        spark, ws + "/landing", ws + "/alerts", ws + "/states", ws + "/checkpoint", raw.schema))
    return read_table(spark, ws + "/alerts").select(*alerts.ALERT_COLUMNS)
