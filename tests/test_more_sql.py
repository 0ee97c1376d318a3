import pytest

from sitepulse.operators import sql as ref
from sitepulse.plans import answering, availability, indexing, ingest, repair, warehouse

from compare import assert_same, duck

CASES = [
    ("profile_row_count", warehouse.profile_row_count_job, ref.PROFILE_ROW_COUNT),
    ("profile_status_codes", warehouse.profile_status_codes_job, ref.PROFILE_STATUS_CODES),
    ("profile_latency_buckets", warehouse.profile_latency_buckets_job, ref.PROFILE_LATENCY_BUCKETS),
    ("profile_status_groups", warehouse.profile_status_groups_job, ref.PROFILE_STATUS_GROUPS),
    ("profile_latency_stats", warehouse.profile_latency_stats_job, ref.PROFILE_LATENCY_STATS),
    ("profile_error_split", warehouse.profile_error_split_job, ref.PROFILE_ERROR_SPLIT),
    ("latest_checks", warehouse.latest_checks_job, ref.LATEST_CHECKS),
    ("slowest_urls", warehouse.slowest_urls_job, ref.SLOWEST_URLS),
    ("recent_daily_volume", warehouse.recent_daily_volume_job, ref.RECENT_DAILY_VOLUME),
    ("bronze_profile_report", warehouse.bronze_profile_report_job, ref.BRONZE_PROFILE_REPORT),
    ("dq_not_null", warehouse.dq_not_null_job, ref.DQ_NOT_NULL),
    ("dq_unique", warehouse.dq_unique_job, ref.DQ_UNIQUE),
    ("dq_accepted_values", warehouse.dq_accepted_values_job, ref.DQ_ACCEPTED_VALUES),
    ("dq_relationships", warehouse.dq_relationships_job, ref.DQ_RELATIONSHIPS),
    ("website_status_mix", warehouse.website_status_mix_job, ref.WEBSITE_STATUS_MIX),
    ("daily_site_report", warehouse.daily_site_report_job, ref.DAILY_SITE_REPORT),
    ("weekly_health_scores", warehouse.weekly_health_scores_job, ref.WEEKLY_HEALTH_SCORES),
    ("duplicate_delivery_report", warehouse.duplicate_delivery_report_job, ref.DUPLICATE_DELIVERY_REPORT),
    ("late_arrival_report", ingest.late_arrival_report_job, ref.LATE_ARRIVAL_REPORT),
    ("scan_incremental", ingest.scan_incremental_job, ref.SCAN_INCREMENTAL),
    ("source_table_scan", ingest.source_table_scan_job, ref.SOURCE_TABLE_SCAN),
    ("scan_sql_tables", ingest.scan_sql_tables_job, ref.SCAN_SQL_TABLES),
    ("point_ids", indexing.point_ids_job, ref.POINT_IDS),
    ("bronze_full_load", ingest.bronze_full_load_job, ref.BRONZE_FULL_LOAD),
    ("load_append", ingest.load_append_job, ref.LOAD_APPEND),
    ("load_replace", ingest.load_replace_job, ref.LOAD_REPLACE),
    ("load_merge", ingest.load_merge_job, ref.LOAD_MERGE),
    ("load_upsert", ingest.load_upsert_job, ref.LOAD_UPSERT),
    ("load_insert_only", ingest.load_insert_only_job, ref.LOAD_INSERT_ONLY),
    ("load_scd2", ingest.load_scd2_job, ref.LOAD_SCD2),
    ("vector_search", answering.vector_search_job, ref.VECTOR_SEARCH),
    ("vector_search_filtered", answering.vector_search_filtered_job, ref.VECTOR_SEARCH_FILTERED),
    ("table_documents", indexing.table_documents_job, ref.TABLE_DOCUMENTS),
    ("scan_model", warehouse.scan_model_job, ref.SCAN_MODEL),
    ("probe_region_latency", warehouse.probe_region_latency_job, ref.PROBE_REGION_LATENCY),
    ("site_availability_windows", availability.site_availability_windows_job, ref.SITE_AVAILABILITY_WINDOWS),
    ("concurrent_outages", availability.concurrent_outages_job, ref.CONCURRENT_OUTAGES),
    ("monthly_site_availability", availability.monthly_site_availability_job, ref.MONTHLY_SITE_AVAILABILITY),
    ("late_data_repair_run", repair.late_data_repair_run_job, ref.LATE_DATA_REPAIR_RUN),
    ("monitoring_gaps", availability.monitoring_gaps_job, ref.MONITORING_GAPS),
    ("daily_figures_settling", warehouse.daily_figures_settling_job, ref.DAILY_FIGURES_SETTLING),
    ("latency_trends", warehouse.latency_trends_job, ref.LATENCY_TRENDS),
    ("error_remedy_report", warehouse.error_remedy_report_job, ref.ERROR_REMEDY_REPORT),
    ("lagged_merge_missed_report", ingest.lagged_merge_missed_report_job, ref.LAGGED_MERGE_MISSED_REPORT),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source), sql)


RUN_CASES = [
    ("silver_gold_build", warehouse.silver_gold_build_job, ref.SILVER_GOLD_BUILD),
    ("fact_incremental", warehouse.fact_incremental_job, ref.FACT_INCREMENTAL),
    ("silver_gold_incremental_run", warehouse.silver_gold_incremental_run_job, ref.SILVER_GOLD_INCREMENTAL_RUN),
]


@pytest.mark.parametrize("name,job,sql", RUN_CASES, ids=[c[0] for c in RUN_CASES])
def test_model_runs_match_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
