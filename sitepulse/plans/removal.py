"""Removing one site from every stored layer and from the search index.

Only days on which the site was probed are rewritten in bronze and in the fact. The
figures over all sites counted its probes too, so dimensions and marts are built again
from what is left, and the index follows by embedding only documents that have changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.vector_index import COLLECTION_COLUMNS
from sitepulse.plans import indexing
from sitepulse.plans import models as model_plan
from sitepulse.plans.standard import STANDARD_LOAD_TIME, standard_bronze
from sitepulse.session import new_workspace
from sitepulse.sinks.keyed import PartitionedTable
from sitepulse.sinks.tables import read_table, write_table

DAY = "check_date"
#: The site that the scheduled removal takes out.
REMOVED_SITE = ("status", "test")


class SiteStore:
    """Everything that is kept about sites: bronze, models, marts and the search index."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark, self.source_dir, self.root, self.runs = spark, source_dir, root.rstrip("/"), 0
        self.bronze = PartitionedTable(spark, f"{self.root}/bronze", DAY)
        self.fact = model_plan.FactTable(spark, f"{self.root}/fact")
        self.collection = PartitionedTable(spark, f"{self.root}/vector_index", "source_table", COLLECTION_COLUMNS)
        self.models = model_plan.Models()

    def fill(self, bronze: DataFrame) -> None:
        """Store bronze and all that is built on it."""
        self.bronze.append(bronze.hint("rebalance", F.col(DAY)))
        self._publish(self.fact.create)
        indexing.build_collection(
            self.spark, self.source_dir, self.collection.root, "site_store", indexed_at=STANDARD_LOAD_TIME, marts=self._marts()
        )

    def remove_site(self, name: str, domain: str) -> None:
        """Delete a site's rows, then bring models and index in line; without such rows nothing changes."""
        site = (F.col("website_name") == name) & (F.col("domain") == domain)
        days = [r[0] for r in self.bronze.read().filter(site).select(DAY).distinct().collect()]
        if not days:
            return
        # Bronze comes last: as long as it holds the site, a run that stopped is repeated.
        self.fact.replace_partitions(self._without(self.fact, site, days), days)
        kept = self._without(self.bronze, site, days)
        rest = self.bronze.read().filter(~site)
        self._publish(lambda _: self.fact.read(), rest)
        indexing.sync_collection(
            self.spark, self.collection, indexing.gold_docs(self.spark, self.source_dir, "site_store", self._marts()),
            indexing.INDEXED_AT, f"{self.root}/sync-{self.runs}",
        )
        self.bronze.replace_partitions(kept, days)
        # The views read bronze, whose files are new.
        model_plan.publish_views(self.spark, self.bronze.read(), "site_store_", self.models)

    def row_counts(self) -> DataFrame:
        """Rows of each table, and the checks that each mart sums to."""
        counts = [("bronze", self.bronze.read()), *self.models.tables.items(), ("vector_index", self.collection.read())]
        parts = [
            df.agg(
                F.count(F.lit(1)).alias("n"),
                (F.coalesce(F.sum("total_checks"), F.lit(0)) if name in model_plan.MARTS else F.lit(None)).cast("long").alias("checks"),
            ).select(F.lit(name).alias("table_name"), "n", "checks")
            for name, df in counts
        ]
        return reduce(DataFrame.unionByName, parts)

    def _without(self, table: PartitionedTable, site: Column, days: list) -> DataFrame:
        return table.read().filter(F.col(DAY).isin(days) & ~site)

    def _marts(self) -> dict[str, DataFrame]:
        return {m: self.models[m] for m in model_plan.MARTS}

    def _publish(self, keep_fact, bronze: DataFrame | None = None) -> None:
        self.runs += 1
        bronze = self.bronze.read() if bronze is None else bronze
        self.models = model_plan.publish_models(self.spark, bronze, f"{self.root}/run{self.runs}", keep_fact, "site_store_")


def remove_site_with_report(store: SiteStore, name: str, domain: str) -> DataFrame:
    """Remove a site and write the rows of every table before and after."""
    root = new_workspace(store.spark, "removal")
    write_table(store.row_counts(), f"{root}/before")
    store.remove_site(name, domain)
    before = read_table(store.spark, f"{root}/before").select("table_name", F.col("n").alias("rows_before"))
    after = store.row_counts().select("table_name", F.col("n").alias("rows_after"), F.col("checks").alias("checks_after"))
    write_table(before.join(after, "table_name"), f"{root}/report")
    return read_table(store.spark, f"{root}/report")


def site_removal_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole store, remove one site from it and report every table's rows."""
    store = SiteStore(spark, source_dir, new_workspace(spark, "site_removal_run"))
    store.fill(standard_bronze(spark, source_dir))
    return remove_site_with_report(store, *REMOVED_SITE)
