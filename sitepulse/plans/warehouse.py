"""Jobs over the probe log: cleaning, silver models and gold marts.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame. Jobs whose result is a published table write it
below the shared root and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import bronze as bronze_ops
from sitepulse.operators import gold, profiling, quality, reports, silver
from sitepulse.plans import models as model_plan
from sitepulse.plans.standard import (
    STANDARD_LOAD_TIME,
    check_log,
    receipt_batches,
    standard_bronze,
    standard_fact,
    standard_models,
    table,
)
from sitepulse.session import new_workspace
from sitepulse.sinks.tables import VersionedTable, read_table, write_table


def drop_incomplete_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every probe with the first missing required field as ``reason`` (NULL if complete)."""
    return bronze_ops.with_missing_reason(check_log(spark, source_dir))


def url_site_map_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw address with its normalized form, site name, top-level label and row count."""
    return bronze_ops.url_site_map(check_log(spark, source_dir))


def bronze_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows of the whole log with the standard load time."""
    return bronze_ops.bronze_checks(check_log(spark, source_dir), STANDARD_LOAD_TIME)


def int_website_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bronze row per (url, probe time), the latest loaded, with detailed time attributes."""
    return silver.int_website_dedup(standard_bronze(spark, source_dir))


def int_check_enrichment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated probes with health label, both latency buckets and SLA flag."""
    return silver.int_check_enrichment(int_website_dedup_job(spark, source_dir))


def int_error_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success, error and redirect counts and rates per site name."""
    return silver.int_error_metrics(int_website_dedup_job(spark, source_dir))


def int_latency_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, min, max, exact p95 latency, checks and SLA breaches per site name."""
    return silver.int_latency_metrics(int_website_dedup_job(spark, source_dir))


def dim_website_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site dimension: distinct (site name, top-level label) with hashed key."""
    return silver.dim_website(standard_bronze(spark, source_dir))


def dim_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status dimension: distinct codes with group, flags and hashed key."""
    return silver.dim_status(standard_bronze(spark, source_dir))


def dim_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day dimension: calendar attributes per observed probe day."""
    return silver.dim_time(standard_bronze(spark, source_dir))


def fct_website_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the probe fact, written as a table."""
    return standard_fact(spark, source_dir, "fct_website_checks")


def _mart_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        fact = standard_fact(spark, source_dir, name)
        path = new_workspace(spark, name)
        write_table(gold.GOLD_MARTS[name](fact), path)
        return read_table(spark, path)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build the stored fact, then write and return the {name} mart."
    return job


gold_website_health_summary_job = _mart_job("gold_website_health_summary")
gold_website_rankings_job = _mart_job("gold_website_rankings")
gold_sla_monitoring_job = _mart_job("gold_sla_monitoring")
gold_hourly_performance_job = _mart_job("gold_hourly_performance")
gold_error_trends_job = _mart_job("gold_error_trends")
gold_executive_kpis_job = _mart_job("gold_executive_kpis")


def silver_gold_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every silver and gold model from standard bronze; rows per model."""
    models = standard_models(spark, source_dir, "silver_gold_build")
    return model_plan.model_row_counts(spark, models)


# ------------------------------------------------------------ profiles


def _profile(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(standard_bronze(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


profile_row_count_job = _profile(profiling.profile_row_count)
profile_status_codes_job = _profile(profiling.profile_status_codes)
profile_latency_buckets_job = _profile(profiling.profile_latency_buckets)
profile_status_groups_job = _profile(profiling.profile_status_groups)
profile_latency_stats_job = _profile(profiling.profile_latency_stats)
profile_error_split_job = _profile(profiling.profile_error_split)
latest_checks_job = _profile(profiling.latest_checks)
slowest_urls_job = _profile(profiling.slowest_urls)
recent_daily_volume_job = _profile(profiling.recent_daily_volume)


def bronze_profile_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze, then profile it into one report table; an empty or
    missing bronze table fails the job before anything is published."""
    ws = new_workspace(spark, "bronze_profile_report")
    write_table(standard_bronze(spark, source_dir), ws + "/bronze", ["check_date"])
    bronze = read_table(spark, ws + "/bronze")
    report = VersionedTable(spark, ws + "/report")
    report.publish(profiling.profile_report(bronze))
    return report.read()


# ------------------------------------------------------------ single rules


def dq_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log rows breaking the not-null rule on url."""
    return quality.dq_not_null(check_log(spark, source_dir), "url")


def dq_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probe ids occurring more than once in the log, with counts."""
    return quality.dq_unique(check_log(spark, source_dir), "id")


ACCEPTED_STATUS_CODES = list(range(100, 600))


def dq_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status codes outside 100..599 in the log, with counts."""
    return quality.dq_accepted_values(check_log(spark, source_dir), "status_code", ACCEPTED_STATUS_CODES)


def dq_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index points naming a site that the site dimension does not know."""
    child = table(spark, source_dir, "index_points")
    parent = silver.dim_website(standard_bronze(spark, source_dir))
    return quality.dq_relationships(child, "website_name", parent, "website_name").select(
        "point_id", "website_name"
    )


# ------------------------------------------------------------ reports


def duplicate_delivery_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: rows removed by deduplication, exact repeats and corrected ids."""
    return reports.duplicate_delivery_report(standard_bronze(spark, source_dir))


def probe_region_latency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per probe region and day: probes, mean and p95 latency, error and breach shares."""
    return reports.probe_region_latency(int_website_dedup_job(spark, source_dir))


def latency_trends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and day, mean latency of the last seven days against the seven before."""
    return reports.latency_trends(standard_fact(spark, source_dir, "latency_trends"))


def daily_figures_settling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, its error figures in each daily report that changed them, to tell when they are final."""
    return reports.daily_figures_settling(standard_bronze(spark, source_dir))


def error_remedy_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and error code, how often and when it occurs, and the remedy suggested most often."""
    return reports.error_remedy_report(int_website_dedup_job(spark, source_dir))


def website_status_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each status group in a site's probes."""
    return reports.website_status_mix(standard_fact(spark, source_dir, "website_status_mix"))


def daily_site_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily SLA figures per site with the worst hour by mean latency."""
    fact = standard_fact(spark, source_dir, "daily_site_report")
    return reports.daily_site_report(gold.gold_sla_monitoring(fact), gold.gold_hourly_performance(fact))


def weekly_health_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health summary per site key and ISO week."""
    return reports.weekly_health_scores(standard_fact(spark, source_dir, "weekly_health_scores"))


def approx_latency_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based p50, p95 and p99 latency per site name."""
    return reports.approx_latency_percentiles(standard_fact(spark, source_dir, "approx_latency_percentiles"))


def approx_daily_unique_websites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact checks and estimated distinct site names per day."""
    return reports.approx_daily_unique_websites(
        standard_fact(spark, source_dir, "approx_daily_unique_websites")
    )


# ------------------------------------------------------------ model runs


def model_quality_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all models, evaluate their 107 column rules and write the report."""
    models = standard_models(spark, source_dir, "model_quality_tests")
    return run_quality_suite(spark, models, new_workspace(spark, "model_quality_tests"))


def run_quality_suite(spark: SparkSession, models: model_plan.Models, workspace: str) -> DataFrame:
    """Evaluate the 107 column rules of published models and write the report."""
    columns_of = {name: models[name].columns for name in model_plan.MODEL_ORDER}
    report = quality.evaluate_rules(models.tables, quality.model_rules(columns_of))
    write_table(report, workspace + "/quality_report")
    return read_table(spark, workspace + "/quality_report")


GRAIN_COLUMNS = ("website_name", "check_date", "check_hour")
SAMPLE_ROWS = 1000


def scan_model(model: DataFrame, grain: list[str], limit: int | None = None) -> DataFrame:
    """A stored model whole (limit 0 or None) or its first ``limit`` rows by grain."""
    if not limit:
        return model
    return model.orderBy(*[F.col(c).asc() for c in grain]).limit(limit)


def scan_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 1000 rows of the hourly mart by grain."""
    hourly = gold_hourly_performance_job(spark, source_dir)
    return scan_model(hourly, list(GRAIN_COLUMNS), SAMPLE_ROWS)


def incremental_models(
    spark: SparkSession, source_dir: str, job: str
) -> tuple[model_plan.Models, model_plan.Models]:
    """Two scheduled runs: one on the first receipt batch, one after appending the second.

    The second run rebuilds views, dimensions and marts over all bronze and adds to the
    stored fact only probes newer than its latest probe time. Both runs share the
    fact's table, so only the marts and dimensions of the first stay as they were.
    """
    ws = new_workspace(spark, job)
    first, second = receipt_batches(spark, source_dir)
    fact = model_plan.FactTable(spark, ws + "/fact")
    runs = []
    for number, (batch, keep) in enumerate(((first, fact.create), (second, fact.merge_newer)), 1):
        write_table(batch, ws + "/bronze", ["check_date"], mode="append")
        bronze = read_table(spark, ws + "/bronze").select(*first.columns)
        runs.append(model_plan.publish_models(spark, bronze, f"{ws}/run{number}", keep, f"{job}_run{number}_"))
    return tuple(runs)


def fact_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after a second run that merges only probes newer than its latest probe time."""
    return incremental_models(spark, source_dir, "fact_incremental")[1][model_plan.FACT]


def silver_gold_incremental_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per model after the scheduled second model run."""
    _, models = incremental_models(spark, source_dir, "silver_gold_incremental_run")
    return model_plan.model_row_counts(spark, models)
