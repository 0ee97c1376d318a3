"""Profiles of the bronze table: counts, frequency tables, latency statistics
and top-k lists.

Emptiness is checked inside the plan with ``raise_error`` so a profile of an
empty table fails when it runs, without an extra pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_MESSAGE = "bronze table is empty"


def _fail_if_zero(n: Column, message: str = EMPTY_MESSAGE) -> Column:
    return F.when(n == 0, F.raise_error(F.lit(message))).otherwise(n)


def profile_row_count(bronze: DataFrame) -> DataFrame:
    """One row with the number of bronze rows; zero rows is an error."""
    return bronze.agg(F.count(F.lit(1)).alias("n")).select(
        _fail_if_zero(F.col("n")).cast("long").alias("total_records")
    )


def _frequency(bronze: DataFrame, column: str, count_name: str) -> DataFrame:
    return (
        bronze.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc())
    )


def profile_status_codes(bronze: DataFrame) -> DataFrame:
    """Bronze rows per status code, largest first."""
    return _frequency(bronze, "status_code", "status_code_count")


def profile_latency_buckets(bronze: DataFrame) -> DataFrame:
    """Bronze rows per bronze-scale latency bucket, largest first."""
    return _frequency(bronze, "performance_bucket", "bucket_count")


def profile_status_groups(bronze: DataFrame) -> DataFrame:
    """Bronze rows per status group, largest first."""
    return _frequency(bronze, "status_group", "group_count")


def profile_latency_stats(bronze: DataFrame) -> DataFrame:
    """Minimum, maximum and mean latency over bronze."""
    ms = F.col("response_time_ms")
    return bronze.agg(
        F.min(ms).alias("min_response_time"),
        F.max(ms).alias("max_response_time"),
        F.avg(ms).alias("avg_response_time"),
    )


def profile_error_split(bronze: DataFrame) -> DataFrame:
    """Bronze rows per error flag."""
    return bronze.groupBy("is_error").agg(F.count(F.lit(1)).alias("total"))


def latest_checks(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the highest probe ids (not the latest timestamps)."""
    return bronze.orderBy(
        F.col("id").desc_nulls_last(),
        F.col("ingestion_time").desc_nulls_last(),
        F.col("received_at").desc_nulls_last(),
    ).limit(n)


def slowest_urls(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The n normalized addresses with the highest mean latency, ties by address."""
    return (
        bronze.groupBy("url")
        .agg(F.avg("response_time_ms").alias("avg_response_time"))
        .orderBy(F.col("avg_response_time").desc_nulls_last(), F.col("url").asc())
        .limit(n)
    )


def recent_daily_volume(bronze: DataFrame, n: int = 10) -> DataFrame:
    """Row counts of the n latest check days, latest first."""
    return (
        bronze.groupBy("check_date")
        .agg(F.count(F.lit(1)).alias("total_checks"))
        .orderBy(F.col("check_date").desc())
        .limit(n)
    )


def _stat(item: str, value: Column) -> Column:
    return F.struct(
        F.lit("latency").alias("section"), F.lit(item).alias("item"), value.cast("double").alias("value")
    )


def profile_report(bronze: DataFrame) -> DataFrame:
    """All profiles as (section, item, value) rows in one table.

    The frequency tables and statistics are computed from one grouping of
    bronze by (status_code, performance_bucket, status_group, is_error), so
    the whole report scans bronze once; every row fails when bronze is empty.
    """
    cube = bronze.groupBy("status_code", "performance_bucket", "status_group", "is_error").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("response_time_ms").alias("mn"),
        F.max("response_time_ms").alias("mx"),
        F.sum("response_time_ms").alias("sm"),
    )

    def section(col: Column, name: str) -> DataFrame:
        return cube.groupBy(col.alias("item")).agg(F.sum("n").cast("double").alias("value")).select(
            F.lit(name).alias("section"), "item", "value"
        )

    total = cube.agg(F.sum("n").alias("n"), F.min("mn").alias("mn"), F.max("mx").alias("mx"),
                     F.sum("sm").alias("sm"))
    stats = total.select(
        F.explode(
            F.array(
                F.struct(F.lit("row_count").alias("section"), F.lit("").alias("item"),
                         F.col("n").cast("double").alias("value")),
                _stat("min", F.col("mn")),
                _stat("max", F.col("mx")),
                _stat("avg", F.col("sm") / F.col("n")),
            )
        ).alias("r"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )
    parts = [
        stats.select(
            "r.section", "r.item",
            F.when(F.col("n") == 0, F.raise_error(F.lit(EMPTY_MESSAGE))).otherwise(F.col("r.value"))
            .cast("double").alias("value"),
        ),
        section(F.col("status_code").cast("string"), "status_code"),
        section(F.col("performance_bucket"), "performance_bucket"),
        section(F.col("status_group"), "status_group"),
        section(F.when(F.col("is_error"), "true").otherwise("false"), "is_error"),
    ]
    return reduce(DataFrame.unionByName, parts)
