"""The standard inputs most jobs start from.

``source_dir`` is a folder holding the input tables as ``<name>.parquet``.
The standard bronze table is every probe of the log cleaned with one load
time; the two-batch scenario splits the log by receipt time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.bronze import bronze_checks
from sitepulse.plans import models as model_plan
from sitepulse.session import new_workspace, pin_utc, utc
from sitepulse.sinks.tables import read_table, write_table
from sitepulse.sources.tables import read_source_table

# Load time stamped on the standard bronze table.
STANDARD_LOAD_TIME = utc("2026-06-10T00:00:00")
# Receipt time splitting the log into a first and a second batch, and the
# first batch's load time.
RECEIPT_SPLIT = utc("2026-05-01T00:00:00")
FIRST_LOAD_TIME = utc("2026-05-01T00:00:00")
SECOND_LOAD_TIME = utc("2026-06-10T00:00:00")


def check_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probe log of ``source_dir`` with its declared schema, session pinned to UTC."""
    pin_utc(spark)
    return read_source_table(spark, source_dir, "check_log")


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Another input table of ``source_dir``."""
    pin_utc(spark)
    return read_source_table(spark, source_dir, name)


def standard_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze of the whole log with the standard load time."""
    return bronze_checks(check_log(spark, source_dir), STANDARD_LOAD_TIME)


def receipt_batches(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bronze of rows received before the split, and of the rest."""
    raw = check_log(spark, source_dir)
    early = raw.filter(F.col("received_at") < F.lit(RECEIPT_SPLIT))
    late = raw.filter(~(F.col("received_at") < F.lit(RECEIPT_SPLIT)))
    return bronze_checks(early, FIRST_LOAD_TIME), bronze_checks(late, SECOND_LOAD_TIME)


def standard_models(spark: SparkSession, source_dir: str, job: str) -> model_plan.Models:
    """Every model published from standard bronze in a fresh workspace."""
    workspace = new_workspace(spark, job)
    return model_plan.publish_models(
        spark, standard_bronze(spark, source_dir), workspace, view_prefix=f"{job}_"
    )


def standard_fact(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The stored fact of a full build over standard bronze."""
    workspace = new_workspace(spark, job)
    bronze = standard_bronze(spark, source_dir)
    lazy = model_plan.build_silver(bronze)
    dims = {}
    for name in model_plan.DIMENSIONS:
        write_table(lazy[name], f"{workspace}/{name}")
        dims[name] = read_table(spark, f"{workspace}/{name}")
    fact = model_plan.build_fact({**lazy, **dims})
    return model_plan.store_fact(spark, fact, f"{workspace}/{model_plan.FACT}")
