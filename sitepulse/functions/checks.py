"""Classification of a single probe: status groups, flags, buckets, health.

Two latency scales exist on purpose. The bronze scale (``bronze_latency_bucket``)
uses closed integer ranges, so a fractional latency between two ranges, such as
200.5 ms, falls through to ``critical``; the silver scale (``latency_bucket``)
uses half-open ranges. Both are kept exactly because downstream reports are
defined on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latency at or above which a probe breaches the service level (ms).
SLA_THRESHOLD_MS = 1000.0
# Latency above which bronze flags a probe as a slow response (ms).
SLOW_RESPONSE_MS = 1000.0


def bronze_latency_bucket(ms: Column) -> Column:
    """Bronze scale: <=200 fast, 201..800 moderate, 801..1000 slow, else critical."""
    return (
        F.when(ms <= 200, "fast")
        .when((ms >= 201) & (ms <= 800), "moderate")
        .when((ms >= 801) & (ms <= 1000), "slow")
        .otherwise("critical")
    )


def latency_bucket(ms: Column) -> Column:
    """Silver scale: NULL unknown, <200 fast, <1000 moderate, <3000 slow, else very_slow."""
    return (
        F.when(ms.isNull(), "unknown")
        .when(ms < 200, "fast")
        .when(ms < 1000, "moderate")
        .when(ms < 3000, "slow")
        .otherwise("very_slow")
    )


def status_group(code: Column) -> Column:
    """2xx success, 3xx redirection, 4xx client_error, 5xx server_error, else invalid_error."""
    return (
        F.when(code.between(200, 299), "success")
        .when(code.between(300, 399), "redirection")
        .when(code.between(400, 499), "client_error")
        .when(code.between(500, 599), "server_error")
        .otherwise("invalid_error")
    )


def is_error(code: Column) -> Column:
    """Any code from 400 up is an error, 6xx and the 999 probe error included."""
    return code >= 400


def is_success(code: Column) -> Column:
    """2xx codes."""
    return code.between(200, 299)


def is_redirect(code: Column) -> Column:
    """3xx codes."""
    return code.between(300, 399)


def is_slow_response(ms: Column) -> Column:
    """Latency above the slow-response threshold."""
    return ms > SLOW_RESPONSE_MS


def mark_invalid_status(code: Column, message: Column) -> Column:
    """The 999 probe-error code replaces its message with ``Invalid``."""
    return F.when(code == 999, F.lit("Invalid")).otherwise(message)


def health_status(code: Column, ms: Column, error: Column) -> Column:
    """First match wins: error, 5xx, 4xx, unknown latency, then latency tiers."""
    return (
        F.when(error, "critical")
        .when(code >= 500, "critical")
        .when(code >= 400, "warning")
        .when(ms.isNull(), "unknown")
        .when(ms < 500, "healthy")
        .when(ms < 2000, "degraded")
        .otherwise("critical")
    )


def sla_breach(ms: Column) -> Column:
    """Latency at or above the SLA threshold; false for an unknown latency."""
    return F.coalesce(ms >= SLA_THRESHOLD_MS, F.lit(False))
