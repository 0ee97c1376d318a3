"""Jobs that follow sites through time: outages, shared failures and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import availability
from sitepulse.plans.standard import standard_fact
from sitepulse.session import new_workspace
from sitepulse.sinks.tables import read_table, write_table


def stored_instants(spark: SparkSession, fact: DataFrame, workspace: str) -> DataFrame:
    """Each site's moments with a probe, written once."""
    write_table(availability.site_instants(fact), f"{workspace}/instants")
    return read_table(spark, f"{workspace}/instants")


def stored_outages(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The outages of all sites, written once, and the fact they come from."""
    fact = standard_fact(spark, source_dir, job)
    workspace = new_workspace(spark, job)
    instants = stored_instants(spark, fact, workspace)
    found = availability.outages(instants, slice_by=availability.slice_length(instants))
    write_table(found, f"{workspace}/outages")
    return read_table(spark, f"{workspace}/outages"), fact


def site_availability_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every outage of every site, with its failed probes and the time of recovery."""
    return stored_outages(spark, source_dir, "site_availability_windows")[0]


def concurrent_outages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how many sites were down at the same moment at most, and when."""
    return availability.concurrent_outages(*stored_outages(spark, source_dir, "concurrent_outages"))


def monthly_site_availability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outages, downtime and availability per site and calendar month."""
    return availability.monthly_site_availability(*stored_outages(spark, source_dir, "monthly_site_availability"))


def monitoring_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Times in which a site was not probed, open ones included."""
    job = "monitoring_gaps"
    instants = stored_instants(spark, standard_fact(spark, source_dir, job), new_workspace(spark, job))
    return availability.monitoring_gaps(instants, slice_by=availability.slice_length(instants))
