"""Removing a site leaves what would be there if its probes had never arrived."""

from pyspark.sql import functions as F

from sitepulse.operators import documents
from sitepulse.plans import removal
from sitepulse.plans.standard import standard_bronze, table
from sitepulse.session import new_workspace


def test_store_equals_one_built_without_the_site(spark, sf0001):
    bronze = standard_bronze(spark, sf0001)
    name, domain = removal.REMOVED_SITE
    site = (F.col("website_name") == name) & (F.col("domain") == domain)
    store = removal.SiteStore(spark, sf0001, new_workspace(spark, "test_removal"))
    store.fill(bronze)
    report = {r.table_name: r for r in removal.remove_site_with_report(store, name, domain).collect()}
    assert len(report) == 16
    assert report["bronze"].rows_before == bronze.count()
    assert report["bronze"].rows_after == bronze.filter(~site).count() < report["bronze"].rows_before
    assert {r.checks_after for n, r in report.items() if n.startswith("gold_")} == {report["fct_website_checks"].rows_after}

    expected = removal.model_plan.build_marts(
        removal.model_plan.build_fact(removal.model_plan.build_silver(bronze.filter(~site)))
    )
    for mart, df in expected.items():
        assert report[mart].rows_after == df.count(), mart
    # Every point in the index describes a row that is there now.
    docs = documents.gold_documents(table(spark, sf0001, "model_catalog"), {m: store.models[m] for m in expected})
    assert {r[0] for r in store.collection.read().select("point_id").collect()} == {r[0] for r in docs.select("point_id").collect()}

    again = removal.remove_site_with_report(store, name, domain).collect()
    assert all(r.rows_before == r.rows_after for r in again)
