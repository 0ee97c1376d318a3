"""Repairing probe days that the daily ingest left incomplete.

A strict cursor never goes back, so probes that arrive late are missing from bronze and
from everything built on it. The repair compares row counts per day, reloads the
days that lack rows, and carries the change through the fact and the marts. Tables are
kept in folders by day, and days that were complete keep their files.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import gold, silver
from sitepulse.operators.bronze import bronze_checks, drop_incomplete_checks
from sitepulse.plans import models as model_plan
from sitepulse.plans.standard import STANDARD_LOAD_TIME, check_log
from sitepulse.session import new_workspace
from sitepulse.sinks.keyed import PartitionedTable
from sitepulse.sinks.tables import VersionedTable, read_table, write_table
from sitepulse.sources import incremental

DAY = "check_date"
#: Marts with rows of their own for each day; the others sum over all days.
DAILY_MARTS = ("gold_sla_monitoring", "gold_hourly_performance", "gold_error_trends")
FIGURES = ("bronze_rows", "total_checks", "total_errors")
REPORT_TYPE = f"{DAY} date, " + ", ".join(f"{f}_{when} long" for f in FIGURES for when in ("before", "after"))


class DailyWarehouse:
    """Bronze, fact and marts below one folder, changed day by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.bronze = PartitionedTable(spark, f"{self.root}/bronze", DAY)
        self.fact = PartitionedTable(spark, f"{self.root}/{model_plan.FACT}", DAY, silver.FACT_COLUMNS)
        self.daily = {m: PartitionedTable(spark, f"{self.root}/{m}", DAY) for m in DAILY_MARTS}
        self.overall = {m: VersionedTable(spark, f"{self.root}/{m}") for m in gold.GOLD_MARTS if m not in DAILY_MARTS}

    def load(self, bronze: DataFrame) -> None:
        """Fill an empty warehouse."""
        self.bronze.append(bronze.hint("rebalance", F.col(DAY)))
        self.fact.append(self._fact_of(self.bronze.read()))
        for name, table in self.daily.items():
            table.append(gold.GOLD_MARTS[name](self.fact.read()))
        self._sum_over_days()

    def replace_days(self, bronze: DataFrame, days: list[date]) -> None:
        """Make ``bronze`` the whole content of ``days``, and correct what is built on them.

        Probes are deduplicated within their day, so facts of other days stay right.
        Bronze itself is changed last: until then the days count as incomplete, and a run
        that stopped is simply repeated.
        """
        staged = f"{new_workspace(self.spark, 'repair')}/bronze"
        write_table(bronze, staged)
        rows = read_table(self.spark, staged)
        self.fact.replace_partitions(self._fact_of(rows), days)
        changed = self.fact.read().filter(F.col(DAY).isin(days))
        for name, table in self.daily.items():
            table.replace_partitions(gold.GOLD_MARTS[name](changed), days)
        self._sum_over_days()
        self.bronze.replace_partitions(rows.hint("rebalance", F.col(DAY)), days)

    def marts(self) -> dict[str, DataFrame]:
        return {name: {**self.daily, **self.overall}[name].read() for name in gold.GOLD_MARTS}

    def figures(self, days: list[date]) -> DataFrame:
        """Bronze rows, checks and errors of each of ``days`` that has any."""
        rows = self.bronze.read().filter(F.col(DAY).isin(days)).groupBy(DAY).agg(F.count(F.lit(1)).alias("bronze_rows"))
        trends = self.daily["gold_error_trends"].read().select(DAY, "total_checks", "total_errors")
        return rows.join(trends, DAY, "left")

    def _fact_of(self, bronze: DataFrame) -> DataFrame:
        # Dimension keys are hashes of the values, so those of the rows at hand are enough.
        return model_plan.build_fact(model_plan.build_silver(bronze)).hint("rebalance", F.col(DAY))

    def _sum_over_days(self) -> None:
        for name, table in self.overall.items():
            table.publish(gold.GOLD_MARTS[name](self.fact.read()))


def incomplete_days(log: DataFrame, bronze: DataFrame) -> list[date]:
    """Days of which bronze holds fewer rows than the log has complete ones; one number per day is compared."""
    expected = drop_incomplete_checks(log).groupBy(F.to_date("checked_at").alias(DAY)).agg(F.count(F.lit(1)).alias("n"))
    held = bronze.groupBy(DAY).agg(F.count(F.lit(1)).alias("held"))
    lacking = expected.join(held, DAY, "left").filter(F.coalesce("held", F.lit(0)) < F.col("n"))
    return sorted(r[0] for r in lacking.select(DAY).collect())


def repair_late_days(warehouse: DailyWarehouse, log: DataFrame, load_time: datetime) -> DataFrame:
    """Reload incomplete days from the log and correct all that is built on them.

    Returns each repaired day's figures before and after, written as a table. With no
    incomplete day nothing is changed and the report is empty.
    """
    spark = warehouse.spark
    days = incomplete_days(log, warehouse.bronze.read())
    if not days:
        return spark.createDataFrame([], REPORT_TYPE)
    reports = f"{new_workspace(spark, 'repair')}/report"
    write_table(warehouse.figures(days), f"{reports}-before")
    warehouse.replace_days(bronze_checks(log.filter(F.to_date("checked_at").isin(days)), load_time), days)
    before = read_table(spark, f"{reports}-before")
    after = warehouse.figures(days)
    report = after.select(DAY, *[F.col(f).alias(f"{f}_after") for f in FIGURES]).join(
        before.select(DAY, *[F.col(f).alias(f"{f}_before") for f in FIGURES]), DAY, "left"
    )
    columns = [F.coalesce(f"{f}_{when}", F.lit(0)).alias(f"{f}_{when}") for f in FIGURES for when in ("before", "after")]
    write_table(report.select(DAY, *columns), reports)
    return read_table(spark, reports)


def late_data_repair_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair what daily strict-cursor loads of the log have missed.

    Which rows those loads take, and when, follows from one pass over the log.
    """
    log = check_log(spark, source_dir)
    taken = incremental.strict_cursor_taken(log).filter("taken").drop("taken")
    warehouse = DailyWarehouse(spark, new_workspace(spark, "late_data_repair_run"))
    warehouse.load(bronze_checks(taken, incremental.receipt_day_end(F.col("received_at"))))
    return repair_late_days(warehouse, log, STANDARD_LOAD_TIME)
