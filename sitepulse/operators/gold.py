"""Gold marts over the probe fact.

Every mart is a single grouped aggregation of the stored fact. Counts, sums
and means combine map-side, so a site holding a large share of all probes does
not pile up in one task; the exact percentile combines per distinct latency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import metrics
from sitepulse.operators.ranking import competition_ranks
from sitepulse.session import ensure_checkpoint_dir


def gold_website_health_summary(fact: DataFrame) -> DataFrame:
    """Per site key: checks, successes, failures, mean and p95 latency, SLA
    breaches, uptime, error and breach percentages, and the health score."""
    agg = fact.groupBy("website_key", "website_name", "domain").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("is_success").alias("successful_checks"),
        F.count_if("is_error").alias("failed_checks"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        F.percentile("response_time_ms", 0.95).alias("p95_latency_ms"),
        F.count_if("sla_breach").alias("sla_breach_count"),
    )
    total = F.col("total_checks")
    rates = agg.withColumns(
        {
            "uptime_percentage": metrics.percentage(F.col("successful_checks"), total),
            "error_rate": metrics.percentage(F.col("failed_checks"), total),
            "sla_breach_percentage": metrics.percentage(F.col("sla_breach_count"), total),
        }
    )
    return rates.select(
        "website_key",
        "website_name",
        "domain",
        "total_checks",
        "successful_checks",
        "failed_checks",
        "avg_response_time_ms",
        "p95_latency_ms",
        "sla_breach_count",
        "uptime_percentage",
        "error_rate",
        "sla_breach_percentage",
        metrics.health_score(
            F.col("uptime_percentage"), F.col("error_rate"), F.col("sla_breach_percentage")
        ).alias("health_score"),
    )


def gold_website_rankings(fact: DataFrame) -> DataFrame:
    """Per site name: mean latency, errors, breaches, checks, error rate and
    three competition ranks (ties share a rank, the next one skips).

    The per-site aggregate is checkpointed once; the three ranks come from
    one range-partitioned pass of running counts over distinct values
    (``operators.ranking``), so no task has to hold every site, however many
    sites there are.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    agg = fact.groupBy("website_name").agg(
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        F.count_if("is_error").alias("total_errors"),
        F.count_if("sla_breach").alias("total_sla_breaches"),
        F.count(F.lit(1)).alias("total_checks"),
    )
    agg = agg.withColumn(
        "error_rate", metrics.percentage(F.col("total_errors"), F.col("total_checks"))
    ).checkpoint(eager=True)
    ranked = competition_ranks(
        agg,
        [
            ("avg_response_time_ms", False, "fastest_rank"),
            ("total_errors", True, "error_rank"),
            ("total_sla_breaches", True, "sla_rank"),
        ],
    )
    return ranked.select(
        "website_name",
        "avg_response_time_ms",
        "total_errors",
        "total_sla_breaches",
        "total_checks",
        "error_rate",
        "fastest_rank",
        "error_rank",
        "sla_rank",
    )


def gold_sla_monitoring(fact: DataFrame) -> DataFrame:
    """SLA breaches, mean latency and breach percentage per site name and day."""
    agg = fact.groupBy("website_name", "check_date").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("sla_breach").alias("sla_breach_count"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
    )
    return agg.withColumn(
        "sla_breach_percentage",
        metrics.percentage(F.col("sla_breach_count"), F.col("total_checks")),
    )


def gold_hourly_performance(fact: DataFrame) -> DataFrame:
    """Load and latency per site name, day and UTC hour; empty hours give no row."""
    return fact.groupBy("website_name", "check_date", "check_hour").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        F.count_if("is_error").alias("error_count"),
        F.count_if("is_success").alias("success_count"),
        F.count_if("sla_breach").alias("sla_breach_count"),
    )


def gold_error_trends(fact: DataFrame) -> DataFrame:
    """Per day: checks, errors, exact distinct site names and error rate."""
    agg = fact.groupBy("check_date").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("is_error").alias("total_errors"),
        F.countDistinct("website_name").alias("unique_websites"),
    )
    return agg.withColumn(
        "error_rate", metrics.percentage(F.col("total_errors"), F.col("total_checks"))
    )


def gold_executive_kpis(fact: DataFrame) -> DataFrame:
    """Exactly one headline row, even over an empty fact.

    Conditional sums (not ``count_if``) keep the three counts NULL on an
    empty fact, while the percentages fall back to 0.
    """
    def flag_sum(c: str):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("long")

    agg = fact.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.countDistinct("website_name").alias("total_websites"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
        flag_sum("is_success").alias("successful_checks"),
        flag_sum("is_error").alias("failed_checks"),
        flag_sum("sla_breach").alias("sla_breach_count"),
    )
    total = F.col("total_checks")
    return agg.select(
        "total_checks",
        "total_websites",
        "avg_response_time_ms",
        "successful_checks",
        "failed_checks",
        "sla_breach_count",
        metrics.percentage(F.col("successful_checks"), total).alias("uptime_percentage"),
        metrics.percentage(F.col("failed_checks"), total).alias("error_rate"),
        metrics.percentage(F.col("sla_breach_count"), total).alias("sla_breach_percentage"),
    )


GOLD_MARTS = {
    "gold_website_health_summary": gold_website_health_summary,
    "gold_website_rankings": gold_website_rankings,
    "gold_sla_monitoring": gold_sla_monitoring,
    "gold_hourly_performance": gold_hourly_performance,
    "gold_error_trends": gold_error_trends,
    "gold_executive_kpis": gold_executive_kpis,
}
