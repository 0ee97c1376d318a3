import pytest

from sitepulse.operators import sql as ref
from sitepulse.plans import warehouse as w

from compare import assert_same, duck

CASES = [
    ("drop_incomplete_checks", w.drop_incomplete_checks_job, ref.DROP_INCOMPLETE_CHECKS),
    ("url_site_map", w.url_site_map_job, ref.URL_SITE_MAP),
    ("bronze_checks", w.bronze_checks_job, ref.BRONZE_CHECKS),
    ("int_website_dedup", w.int_website_dedup_job, ref.INT_WEBSITE_DEDUP),
    ("dim_website", w.dim_website_job, ref.DIM_WEBSITE),
    ("dim_status", w.dim_status_job, ref.DIM_STATUS),
    ("dim_time", w.dim_time_job, ref.DIM_TIME),
    ("fct_website_checks", w.fct_website_checks_job, ref.FCT_WEBSITE_CHECKS),
    ("int_check_enrichment", w.int_check_enrichment_job, ref.INT_CHECK_ENRICHMENT),
    ("int_error_metrics", w.int_error_metrics_job, ref.INT_ERROR_METRICS),
    ("int_latency_metrics", w.int_latency_metrics_job, ref.INT_LATENCY_METRICS),
    ("gold_website_health_summary", w.gold_website_health_summary_job, ref.GOLD_WEBSITE_HEALTH_SUMMARY),
    ("gold_website_rankings", w.gold_website_rankings_job, ref.GOLD_WEBSITE_RANKINGS),
    ("gold_sla_monitoring", w.gold_sla_monitoring_job, ref.GOLD_SLA_MONITORING),
    ("gold_hourly_performance", w.gold_hourly_performance_job, ref.GOLD_HOURLY_PERFORMANCE),
    ("gold_error_trends", w.gold_error_trends_job, ref.GOLD_ERROR_TRENDS),
    ("gold_executive_kpis", w.gold_executive_kpis_job, ref.GOLD_EXECUTIVE_KPIS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source), sql)
