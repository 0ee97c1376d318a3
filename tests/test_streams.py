"""Streaming jobs against the batch result over the same log."""

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import bronze as bronze_ops
from sitepulse.plans import streams
from sitepulse.plans.standard import STANDARD_LOAD_TIME, check_log
from sitepulse.streaming.ingest import keep_first_arrival

from compare import normalized_rows


def rows_without_load_times(df):
    return normalized_rows([tuple(r) for r in df.drop("ingestion_time", "load_time").collect()])


@pytest.fixture(scope="module")
def batch_bronze(spark, sf0001):
    return bronze_ops.bronze_checks(check_log(spark, sf0001), STANDARD_LOAD_TIME)


def test_bronze_stream_equals_batch(spark, sf0001, batch_bronze):
    out = streams.bronze_stream_ingest_job(spark, sf0001)
    assert out.filter(F.col("ingestion_time").isNull() | (F.col("ingestion_time") != F.col("load_time"))).count() == 0
    assert rows_without_load_times(out) == rows_without_load_times(batch_bronze)


def test_dedup_stream_keeps_first_arrival(spark, sf0001, batch_bronze):
    out = streams.stream_dedup_checks_job(spark, sf0001)
    assert rows_without_load_times(out) == rows_without_load_times(keep_first_arrival(batch_bronze))


def test_hourly_stream_equals_batch(spark, sf0001, batch_bronze):
    out = streams.stream_hourly_performance_job(spark, sf0001)
    ms = F.col("response_time_ms")
    expect = batch_bronze.groupBy("website_name", F.date_trunc("hour", "checked_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("total_checks"), F.avg(ms).alias("avg_response_time_ms"),
        F.count_if("is_error").alias("error_count"), F.count_if("is_success").alias("success_count"),
        F.count_if(ms >= 1000).alias("sla_breach_count"))
    assert normalized_rows([tuple(r) for r in out.collect()]) == normalized_rows(
        [tuple(r) for r in expect.collect()])


def test_error_trend_stream_equals_batch(spark, sf0001, batch_bronze):
    from sitepulse.functions import metrics

    out = streams.stream_error_trends_job(spark, sf0001)
    expect = batch_bronze.groupBy("check_date").agg(
        F.count(F.lit(1)).alias("total_checks"), F.count_if("is_error").alias("total_errors"))
    expect = expect.withColumn("error_rate", metrics.percentage(F.col("total_errors"), F.col("total_checks")))
    assert normalized_rows([tuple(r) for r in out.collect()]) == normalized_rows(
        [tuple(r) for r in expect.collect()])
