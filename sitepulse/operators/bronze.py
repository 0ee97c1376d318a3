"""Raw probe log -> bronze rows.

One narrow stage: a filter and a projection, no shuffle and no Python. The
incomplete-row split keeps a quarantine with the reason instead of losing rows
silently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import calendar, checks, text
from sitepulse.session import utc

# Fields a probe needs to be usable, in the order the first missing one is reported.
REQUIRED_FIELDS = (
    "status_code",
    "url",
    "fix",
    "response_time_ms",
    "status_message",
    "checked_at",
)

BRONZE_DERIVED = (
    "website_name",
    "domain",
    "response_time_s",
    "performance_bucket",
    "status_group",
    "is_error",
    "is_success",
    "is_redirect",
    "is_slow_response",
    "check_date",
    "check_month",
    "check_year",
    "check_hour",
    "check_day_name",
    "ingestion_time",
    "load_time",
)


def missing_reason(fields=REQUIRED_FIELDS) -> Column:
    """Name of the first NULL required field, or NULL for a complete row."""
    expr = None
    for name in fields:
        branch = F.col(name).isNull()
        expr = F.when(branch, F.lit(name)) if expr is None else expr.when(branch, F.lit(name))
    return expr


def is_complete(fields=REQUIRED_FIELDS) -> Column:
    """All required fields present."""
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    return cond


def with_missing_reason(raw: DataFrame) -> DataFrame:
    """Every input row with ``reason``: NULL when complete, else the missing field."""
    return raw.withColumn("reason", missing_reason())


def drop_incomplete_checks(raw: DataFrame) -> DataFrame:
    """Complete rows only; empty or blank strings count as present."""
    return raw.filter(is_complete())


def site_columns(url_normalized: Column) -> tuple[Column, Column]:
    """(website_name, domain) of a normalized address."""
    return text.site_labels(text.url_host(url_normalized))


def load_time_column(load_time: str | datetime | Column | None) -> Column:
    """A load time as a timestamp column; the current time when unset."""
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, Column):
        return load_time
    return F.lit(utc(load_time)).cast("timestamp")


def bronze_checks(raw: DataFrame, load_time: str | datetime | Column | None = None) -> DataFrame:
    """Clean raw probes into bronze rows, repeats kept.

    Drops incomplete rows, normalizes the address and remedy text, derives
    site labels, both flags and buckets, calendar parts in UTC, and stamps one
    load time for the whole batch. Columns beyond the known ones pass through.
    """
    stamp = load_time_column(load_time)
    complete = drop_incomplete_checks(raw)
    url = text.normalize_url(F.col("url"))
    ms = F.col("response_time_ms")
    code = F.col("status_code")
    cleaned = complete.withColumns(
        {
            "url": url,
            "status_message": checks.mark_invalid_status(code, F.col("status_message")),
            "fix": text.normalize_fix(F.col("fix")),
        }
    )
    name, domain = site_columns(F.col("url"))
    derived = {
        "website_name": name,
        "domain": domain,
        "response_time_s": ms.cast("double") / 1000.0,
        "performance_bucket": checks.bronze_latency_bucket(ms),
        "status_group": checks.status_group(code),
        "is_error": checks.is_error(code),
        "is_success": checks.is_success(code),
        "is_redirect": checks.is_redirect(code),
        "is_slow_response": checks.is_slow_response(ms),
        **calendar.bronze_time_parts(F.col("checked_at")),
        "ingestion_time": stamp,
        "load_time": stamp,
    }
    return cleaned.withColumns(derived)


def url_site_map(raw: DataFrame) -> DataFrame:
    """Distinct raw address -> normalized address, site name, top-level label, row count."""
    counted = raw.filter(F.col("url").isNotNull()).groupBy(F.col("url").alias("raw_url")).count()
    norm = text.normalize_url(F.col("raw_url"))
    name, domain = site_columns(norm)
    return counted.select(
        "raw_url",
        norm.alias("url"),
        name.alias("website_name"),
        domain.alias("domain"),
        F.col("count").alias("n_rows"),
    )
