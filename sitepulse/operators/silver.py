"""Bronze -> silver star schema: deduplicated probes, three dimensions, the fact.

Shuffles: one on (url, checked_at) for deduplication, small aggregations for
the dimensions. The fact attaches the dimension keys with broadcast joins
whose dimension size is checked first (see ``fct_website_checks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import calendar, checks, keys, metrics
from sitepulse.operators.bronze import BRONZE_DERIVED


def latest_load_first(columns: list[str]) -> list[Column]:
    """Order in which the first of several probes of one address and time is kept.

    Rows still tied differ at most in raw content columns; ordering on them
    (values before NULLs) makes the choice deterministic.
    """
    lead = ("ingestion_time", "id", "received_at")
    rest = [c for c in columns if c not in ("url", "checked_at", *lead, *BRONZE_DERIVED)]
    return [F.col(c).desc_nulls_last() for c in lead] + [F.col(c).asc_nulls_last() for c in rest]


def int_website_dedup(bronze: DataFrame) -> DataFrame:
    """One bronze row per (url, checked_at): latest ingestion, then highest id
    (NULL lowest), then latest arrival; plus detailed time attributes.

    ``row_number() == 1`` is planned with a partial group limit before the
    hash exchange on (url, checked_at): every map task keeps one row per key,
    so even a group of copies holding a large share of all rows reaches the
    shuffle as one row per task, and the key's high cardinality spreads a hot
    site evenly.
    """
    order = Window.partitionBy("url", "checked_at").orderBy(*latest_load_first(bronze.columns))
    kept = (
        bronze.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")
    )
    return kept.withColumns(calendar.detailed_time_parts(F.col("checked_at")))


def dim_website(bronze: DataFrame) -> DataFrame:
    """Distinct (website_name, domain) of bronze with an MD5 key of both."""
    pairs = bronze.select("website_name", "domain").distinct()
    return pairs.select(
        keys.surrogate_key(F.col("website_name"), F.col("domain")).alias("website_key"),
        "website_name",
        "domain",
    )


def dim_status(bronze: DataFrame) -> DataFrame:
    """Distinct status codes of bronze (duplicates included) with group and flags."""
    cols = ["status_code", "status_group", "is_error", "is_success", "is_redirect"]
    distinct = bronze.select(*cols).distinct()
    return distinct.select(
        keys.surrogate_key(F.col("status_code"), F.col("status_group")).alias("status_key"), *cols
    )


def dim_time(rows: DataFrame) -> DataFrame:
    """One row per observed check day: earliest calendar parts, any-weekend and
    any-business-hour flags, quarter, ISO week, and an MD5 key of the date.

    Every attribute is a function of ``checked_at`` and deduplication keeps one
    row of every (url, checked_at), so bronze and deduplicated probes give the
    same dimension; building it from bronze avoids a second deduplication.
    """
    if "is_weekend" not in rows.columns:
        rows = rows.withColumns(calendar.detailed_time_parts(F.col("checked_at")))
    per_day = rows.groupBy("check_date").agg(
        F.min("check_year").alias("check_year"),
        F.min("check_month").alias("check_month"),
        F.min("check_day_name").alias("check_day_name"),
        F.min("check_hour").alias("check_hour"),
        F.bool_or("is_weekend").alias("is_weekend"),
        F.bool_or("is_business_hour").alias("is_business_hour"),
    )
    return per_day.select(
        F.md5(F.col("check_date").cast("string")).alias("time_key"),
        "check_date",
        "check_year",
        "check_month",
        F.quarter("check_date").alias("quarter"),
        F.weekofyear("check_date").alias("week_of_year"),
        "check_day_name",
        "check_hour",
        "is_weekend",
        "is_business_hour",
    )


def probe_health(df: DataFrame) -> dict:
    """health_status, silver performance_bucket and sla_breach of a probe."""
    ms = F.col("response_time_ms")
    return {
        "health_status": checks.health_status(F.col("status_code"), ms, F.col("is_error")),
        "silver_bucket": checks.latency_bucket(ms),
        "sla_breach": checks.sla_breach(ms),
    }


def int_check_enrichment(dedup: DataFrame) -> DataFrame:
    """Per-probe health view with both latency buckets and the SLA flag."""
    h = probe_health(dedup)
    return dedup.select(
        "id",
        "url",
        "website_name",
        "domain",
        "response_time_ms",
        "response_time_s",
        "status_code",
        "status_group",
        F.col("performance_bucket").alias("bronze_performance_bucket"),
        "is_error",
        "is_success",
        "is_redirect",
        "is_slow_response",
        "checked_at",
        h["health_status"].alias("health_status"),
        h["silver_bucket"].alias("performance_bucket"),
        h["sla_breach"].alias("sla_breach"),
    )


def int_error_metrics(dedup: DataFrame) -> DataFrame:
    """Success, error and redirect counts and rates per site name."""
    agg = dedup.groupBy("website_name").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if("is_success").alias("successful_requests"),
        F.count_if("is_error").alias("failed_requests"),
        F.count_if("is_redirect").alias("redirected_requests"),
    )
    total = F.col("total_requests")
    return agg.select(
        "website_name",
        "total_requests",
        "successful_requests",
        "failed_requests",
        "redirected_requests",
        metrics.scaled_rate(F.col("successful_requests"), total).alias("success_rate"),
        metrics.scaled_rate(F.col("failed_requests"), total).alias("error_rate"),
        metrics.scaled_rate(F.col("redirected_requests"), total).alias("redirect_rate"),
    )


def int_latency_metrics(dedup: DataFrame) -> DataFrame:
    """Mean, min, max, exact interpolated p95, checks and SLA breaches per site name.

    The exact percentile keeps a map of distinct latency -> count per group in
    its partial buffers, so its memory follows distinct latencies per site, not
    rows, and hot sites are combined map-side before the shuffle.
    """
    ms = F.col("response_time_ms")
    return dedup.groupBy("website_name").agg(
        F.avg(ms).alias("avg_latency_ms"),
        F.min(ms).alias("min_latency_ms"),
        F.max(ms).alias("max_latency_ms"),
        F.percentile(ms, 0.95).alias("p95_latency_ms"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(ms >= checks.SLA_THRESHOLD_MS).alias("sla_breach_count"),
    )


FACT_COLUMNS = [
    "check_key",
    "id",
    "url",
    "website_name",
    "domain",
    "status_code",
    "status_message",
    "status_group",
    "response_time_ms",
    "response_time_s",
    "performance_bucket",
    "is_error",
    "is_success",
    "is_redirect",
    "is_slow_response",
    "checked_at",
    "check_date",
    "check_month",
    "check_year",
    "check_hour",
    "check_day_name",
    "ingestion_time",
    "load_time",
    "health_status",
    "sla_breach",
    "time_key",
    "website_key",
    "status_key",
]


def fct_website_checks(
    dedup: DataFrame,
    website: DataFrame,
    time: DataFrame,
    status: DataFrame,
) -> DataFrame:
    """Deduplicated probes with health label, silver bucket, SLA flag and the
    keys of the site, status and day dimensions (NULL when unmatched).

    The site dimension grows with the number of hosts, so no join is forced:
    Spark broadcasts a dimension that is small in bytes and otherwise shuffles,
    splitting the partitions of hot sites.
    """
    h = probe_health(dedup)
    ms = F.col("response_time_ms")
    facts = dedup.select(
        keys.check_key(
            F.col("id"),
            F.col("url"),
            F.col("checked_at"),
            F.col("status_code"),
            ms,
            F.col("status_message"),
        ).alias("check_key"),
        "id",
        "url",
        "website_name",
        "domain",
        "status_code",
        "status_message",
        "status_group",
        "response_time_ms",
        "response_time_s",
        h["silver_bucket"].alias("performance_bucket"),
        "is_error",
        "is_success",
        "is_redirect",
        "is_slow_response",
        "checked_at",
        "check_date",
        "check_month",
        "check_year",
        "check_hour",
        "check_day_name",
        "ingestion_time",
        "load_time",
        h["health_status"].alias("health_status"),
        h["sla_breach"].alias("sla_breach"),
    )
    t = time.select("check_date", "time_key")
    s = status.select("status_code", "status_group", "status_key")
    w = website.select("website_name", "domain", "website_key")
    joined = (
        facts.join(t, ["check_date"], "left")
        .join(s, ["status_code", "status_group"], "left")
        .join(w, ["website_name", "domain"], "left")
    )
    return joined.select(*FACT_COLUMNS)

