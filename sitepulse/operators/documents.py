"""Searchable documents built from the model catalog and the gold marts.

Table documents describe a model; row documents turn each mart row into one
sentence with a content hash, the row's key values and its grain. Everything
is built with column expressions, one narrow projection per mart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import serialize

# Grain label of each gold mart as shown in documents; any other model gets
# the generic label.
GRAIN_LABELS = {
    "gold_hourly_performance": "website_name + check_date + check_hour",
    "gold_sla_monitoring": "website_name + check_date",
    "gold_website_rankings": "website_name",
    "gold_website_health_summary": "website_name",
    "gold_error_trends": "check_date",
    "gold_executive_kpis": "single snapshot row",
}
GENERIC_GRAIN = "table specific grain"

# Columns that identify a mart row, in the order documents carry them.
KEY_COLUMNS = ("website_name", "check_date", "check_hour", "domain", "website_key")

CLOSING_LINE = "Use this document to find which table answers a monitoring question."

DOCUMENT_COLUMNS = [
    "point_id",
    "doc_type",
    "source_table",
    "model_name",
    "grain",
    "text",
    "row_hash",
    *KEY_COLUMNS,
]


def grain_label(model: Column) -> Column:
    """Grain label shown in a model's documents."""
    expr = None
    for name, label in GRAIN_LABELS.items():
        expr = F.when(model == name, label) if expr is None else expr.when(model == name, label)
    return expr.otherwise(GENERIC_GRAIN)


def table_documents(catalog: DataFrame) -> DataFrame:
    """One document per catalog model: name, purpose, grain and its columns."""
    lines = F.concat(
        F.array(
            F.concat(F.lit("Model: "), F.col("model_name")),
            F.lit("Type: table"),
            F.concat(F.lit("Purpose: "), F.coalesce(F.col("description"), F.lit(""))),
            F.concat(F.lit("Grain: "), grain_label(F.col("model_name"))),
            F.lit("Columns:"),
        ),
        F.transform(
            F.coalesce(F.col("columns"), F.array()),
            lambda c: F.concat(
                F.lit("- "),
                F.coalesce(c["name"], F.lit("")),
                F.lit(": "),
                F.coalesce(c["description"], F.lit("")),
            ),
        ),
        F.array(F.lit(CLOSING_LINE)),
    )
    return catalog.select(
        F.concat(F.lit("table::"), F.col("model_name")).alias("point_id"),
        F.lit("table").alias("doc_type"),
        F.col("model_name").alias("source_table"),
        F.col("model_name"),
        grain_label(F.col("model_name")).alias("grain"),
        F.array_join(lines, "\n").alias("text"),
    )


def key_values(mart: DataFrame) -> list[Column]:
    """The five key columns as text; NULL where the mart lacks the column."""
    out = []
    for k in KEY_COLUMNS:
        if k in mart.columns:
            dtype = mart.schema[k].dataType
            text = serialize.value_text(F.col(k), dtype)
            out.append(F.when(F.col(k).isNotNull(), text).cast("string").alias(k))
        else:
            out.append(F.lit(None).cast("string").alias(k))
    return out


def row_documents(mart: DataFrame, model: str) -> DataFrame:
    """One sentence per mart row with its hash, key values and grain."""
    schema = mart.schema
    grain = GRAIN_LABELS.get(model, GENERIC_GRAIN)
    h = serialize.row_hash(schema)
    text = F.concat(
        F.lit(f"Model {model} row summary. Grain {grain}. Values: "),
        serialize.row_pairs(schema),
        F.lit("."),
    )
    return mart.select(
        F.concat(F.lit(f"row::{model}::"), h).alias("point_id"),
        F.lit("row").alias("doc_type"),
        F.lit(model).alias("source_table"),
        F.lit(model).alias("model_name"),
        F.lit(grain).alias("grain"),
        text.alias("text"),
        h.alias("row_hash"),
        *key_values(mart),
    )


def all_row_documents(marts: dict[str, DataFrame]) -> DataFrame:
    """Row documents of several marts, unioned."""
    return reduce(DataFrame.unionByName, [row_documents(df, name) for name, df in marts.items()])


def row_text(mart: DataFrame) -> Column:
    """A mart row as '- column: value' lines in table order."""
    return serialize.row_pairs(mart.schema, key_sep=": ", pair_sep="\n", prefix="- ")


def gold_documents(catalog: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Table documents of the gold marts plus all their row documents,
    one row per distinct point id."""
    tables = table_documents(catalog.filter(F.col("model_name").isin(list(marts)))).select(
        "*", F.lit(None).cast("string").alias("row_hash"),
        *[F.lit(None).cast("string").alias(k) for k in KEY_COLUMNS],
    )
    docs = tables.unionByName(all_row_documents(marts))
    return docs.dropDuplicates(["point_id"]).select(*DOCUMENT_COLUMNS)
