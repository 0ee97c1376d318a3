"""Whole jobs: approximation bounds, collection invariants and row counts
that must agree across jobs."""

import numpy as np
from pyspark.sql import functions as F

from sitepulse.plans import answering, daily, indexing, warehouse
from sitepulse.plans.standard import table


def test_approx_percentiles_within_rank_error(spark, sf001):
    fact = warehouse.fct_website_checks_job(spark, sf001)
    exact = {}
    for r in fact.groupBy("website_name").agg(F.sort_array(F.collect_list("response_time_ms")).alias("v")).collect():
        exact[r.website_name] = np.array(r.v)
    for r in warehouse.approx_latency_percentiles_job(spark, sf001).collect():
        values = exact[r.website_name]
        n = len(values)
        assert r.n_checks == n
        assert r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert got in values
            below = np.searchsorted(values, got, side="left")
            through = np.searchsorted(values, got, side="right")
            assert below <= q * n + 0.01 * n and through >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.check_date: r.unique_websites for r in warehouse.gold_error_trends_job(spark, sf001).collect()}
    for r in warehouse.approx_daily_unique_websites_job(spark, sf001).collect():
        assert abs(r.approx_unique_websites - exact[r.check_date]) <= 0.05 * exact[r.check_date]


def test_collection_jobs_keep_their_invariants(spark, sf001):
    stored = table(spark, sf001, "index_points")
    up = indexing.index_upsert_job(spark, sf001)
    assert up.count() == up.select("point_id").distinct().count()
    assert up.join(stored.select("point_id"), "point_id", "left_semi").count() == stored.count()
    refreshed = indexing.index_refresh_job(spark, sf001)
    s = indexing.REFRESH_TABLE
    others = stored.filter(F.col("source_table") != s)
    assert refreshed.filter(F.col("source_table") != s).count() == others.count()
    fresh = refreshed.filter(F.col("source_table") == s)
    assert fresh.filter(F.col("embed_model") != indexing.EMBED_MODEL).count() == 0
    assert fresh.filter(F.size("vector") != 384).count() == 0
    built = {r.doc_type: r.n_docs for r in indexing.gold_index_build_job(spark, sf001).collect()}
    assert built["table"] == 6
    rows = indexing.row_documents_job(spark, sf001).select("point_id").distinct().count()
    assert built["row"] == rows


def test_daily_run_counts_agree_with_the_other_jobs(spark, sf0001):
    got = {r.table_name: r.n_rows for r in daily.daily_refresh_run_job(spark, sf0001).collect()}
    models = {r.model_name: r.n_rows for r in warehouse.silver_gold_build_job(spark, sf0001).collect()}
    assert len(got) == 17
    assert got["bronze"] == warehouse.bronze_checks_job(spark, sf0001).count()
    for name, n in models.items():
        assert got[name] == n
    assert got["quality_report"] == 107
    built = sum(r.n_docs for r in indexing.gold_index_build_job(spark, sf0001).collect())
    assert got["vector_index"] == built


def test_question_job_shapes(spark, sf0001):
    qa = answering.question_answering_batch_job(spark, sf0001)
    questions = table(spark, sf0001, "questions")
    asked = questions.filter(F.trim(F.regexp_replace("question", r"\s+", " ")) != "").count()
    rows = qa.collect()
    assert len(rows) == asked
    for r in rows:
        assert r.answer == r.context
        assert r.messages[0].role == "system"
        assert r.messages[-1].role == "user"
        assert r.messages[-1].content == f"Question: {r.question}\n\nContext:\n{r.context}"
        assert all(m.role in ("user", "assistant") for m in r.messages[1:-1])
