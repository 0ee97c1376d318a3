"""The scheduled end-to-end run: ingest, model, test, index.

Stages run in order, each reading what the previous one wrote. A failing
stage stops the run; a failed quality rule is reported, not fatal. Every run
writes to a fresh store, so rerunning gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.bronze import bronze_checks
from sitepulse.plans import models as model_plan
from sitepulse.plans.indexing import build_collection
from sitepulse.plans.standard import STANDARD_LOAD_TIME, check_log
from sitepulse.plans.warehouse import run_quality_suite
from sitepulse.session import new_workspace
from sitepulse.sinks.tables import AppendTable, read_table


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")


def daily_refresh_run(spark: SparkSession, source_dir: str, run_time=STANDARD_LOAD_TIME) -> DataFrame:
    """Run every stage once at ``run_time``; rows per produced table."""
    ws = new_workspace(spark, "daily_refresh_run")
    raw = check_log(spark, source_dir)
    bronze_new = bronze_checks(raw, run_time)
    AppendTable(spark, ws + "/bronze", partition_by=["check_date"]).append(bronze_new)
    bronze = read_table(spark, ws + "/bronze").select(*bronze_new.columns)
    models = model_plan.publish_models(spark, bronze, ws + "/models", view_prefix="daily_refresh_")
    quality_report = run_quality_suite(spark, models, ws + "/quality")
    collection = build_collection(spark, source_dir, ws + "/vector_index", "daily_refresh_run",
                                  indexed_at=F.lit(run_time), marts={m: models[m] for m in model_plan.MARTS})
    parts = [_count(bronze, "bronze")]
    parts += [_count(models[m], m) for m in model_plan.MODEL_ORDER]
    parts += [_count(quality_report, "quality_report"), _count(collection, "vector_index")]
    return reduce(DataFrame.unionByName, parts)


def daily_refresh_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled end-to-end run at the standard run time; rows per produced table."""
    return daily_refresh_run(spark, source_dir)
