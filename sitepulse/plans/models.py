"""Model runs: bronze -> silver views and tables -> fact -> gold marts.

``build_silver``, ``build_fact`` and ``build_marts`` declare the chain as DataFrames. ``publish_models``
materializes it the way the models are meant to be served: the four silver
views as temporary views, the three dimensions and the six marts as tables,
and the fact as a table written before any mart reads it, so the marts fan out
from the stored fact instead of recomputing deduplication six times.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import gold, silver
from sitepulse.session import from_collected
from sitepulse.sinks.keyed import KeyIndex, PartitionedTable
from sitepulse.sinks.tables import read_table, write_table

VIEW_MODELS = ("int_website_dedup", "int_check_enrichment", "int_error_metrics", "int_latency_metrics")
DIMENSIONS = ("dim_website", "dim_status", "dim_time")
FACT = "fct_website_checks"
MARTS = tuple(gold.GOLD_MARTS)
MODEL_ORDER = VIEW_MODELS + DIMENSIONS + (FACT,) + MARTS
MATERIALIZATION = {
    **{m: "view" for m in VIEW_MODELS},
    **{m: "table" for m in DIMENSIONS},
    FACT: "incremental",
    **{m: "table" for m in MARTS},
}


@dataclass
class Models:
    """The silver and gold models of one run, by name."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_silver(bronze: DataFrame) -> dict[str, DataFrame]:
    """Silver views and dimensions over a bronze DataFrame (lazy)."""
    dedup = silver.int_website_dedup(bronze)
    return {
        "int_website_dedup": dedup,
        "int_check_enrichment": silver.int_check_enrichment(dedup),
        "int_error_metrics": silver.int_error_metrics(dedup),
        "int_latency_metrics": silver.int_latency_metrics(dedup),
        "dim_website": silver.dim_website(bronze),
        "dim_status": silver.dim_status(bronze),
        "dim_time": silver.dim_time(bronze),
    }


def build_fact(models: dict[str, DataFrame]) -> DataFrame:
    """The probe fact from deduplicated probes and the three dimensions (lazy)."""
    return silver.fct_website_checks(
        models["int_website_dedup"], models["dim_website"], models["dim_time"], models["dim_status"]
    )


def build_marts(fact: DataFrame) -> dict[str, DataFrame]:
    """The six gold marts over a fact (lazy)."""
    return {name: fn(fact) for name, fn in gold.GOLD_MARTS.items()}


def store_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact and return the stored copy.

    This fact is read whole by every mart and by the quality rules and never
    changed, so it is stored without day folders: each writing task produces one
    file instead of one per day it holds. ``FactTable`` is for facts that grow.
    """
    write_table(fact, path)
    return read_table(spark, path, columns=silver.FACT_COLUMNS)


class FactTable(PartitionedTable):
    """The probe fact in folders by day, for runs that only add newer probes.

    Such a run rewrites the days of its new probes and those of the check keys it
    replaces; all other days keep their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        index = KeyIndex(spark, f"{root.rstrip('/')}_keys", "check_key", "check_date")
        super().__init__(spark, root, "check_date", silver.FACT_COLUMNS, index)

    def create(self, fact: DataFrame) -> DataFrame:
        """Store a whole fact, each day in as few files as its size asks for."""
        self.append(fact.hint("rebalance", F.col("check_date")))
        return self.read()

    def newest(self) -> datetime | None:
        """Latest probe time, read from the latest day alone."""
        fact = self.read()
        last = fact.agg(F.max("check_date")).first()[0]
        return from_collected(fact.filter(F.col("check_date") == F.lit(last)).agg(F.max("checked_at")).first()[0])

    def merge_newer(self, fact: DataFrame) -> DataFrame:
        """Add the rows of ``fact`` newer than all stored ones, replacing those with the same check key.

        Late probes and corrections at or before that time are left out; an empty table takes
        everything. The time becomes a filter on the log, so older probes are not read.
        """
        newest = self.newest()
        self.merge(fact if newest is None else fact.filter(F.col("checked_at") > F.lit(newest)), "check_key")
        return self.read()


def publish_views(spark: SparkSession, bronze: DataFrame, view_prefix: str, models: Models) -> dict[str, DataFrame]:
    """Publish the silver views over ``bronze`` in ``models``; returns all silver models, not yet computed."""
    lazy = build_silver(bronze)
    for name in VIEW_MODELS:
        lazy[name].createOrReplaceTempView(view_prefix + name)
        models.tables[name] = spark.table(view_prefix + name)
    return lazy


def publish_models(
    spark: SparkSession,
    bronze: DataFrame,
    workspace: str,
    keep_fact: Callable[[DataFrame], DataFrame] | None = None,
    view_prefix: str = "",
) -> Models:
    """Publish every model of one run below ``workspace``.

    Dimensions are written first, the fact is built against the stored
    dimensions and written next, and the marts read only the stored fact.
    ``keep_fact`` stores the fact and returns the stored table, for runs that
    add to an earlier one; by default the fact is written anew.
    """
    models = Models()
    lazy = publish_views(spark, bronze, view_prefix, models)
    out = models.tables
    for name in DIMENSIONS:
        write_table(lazy[name], f"{workspace}/{name}")
        out[name] = read_table(spark, f"{workspace}/{name}")
    fact = build_fact({**lazy, **{d: out[d] for d in DIMENSIONS}})
    out[FACT] = keep_fact(fact) if keep_fact else store_fact(spark, fact, f"{workspace}/{FACT}")
    for name, mart in build_marts(out[FACT]).items():
        write_table(mart, f"{workspace}/{name}")
        out[name] = read_table(spark, f"{workspace}/{name}")
    return models


def model_row_counts(spark: SparkSession, models: Models) -> DataFrame:
    """One row per model: name, materialization and the rows it returns.

    All counts run as branches of a single job.
    """
    parts = [
        models[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("model_name"),
            F.lit(MATERIALIZATION[name]).alias("materialization"),
            "n_rows",
        )
        for name in MODEL_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

