"""The vector collection: embedded documents keyed by point id.

The collection is a Parquet table partitioned by ``source_table``; a refresh
of one mart rewrites only that mart's partition, and filtered searches prune
to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.keys import point_id_number
from sitepulse.operators import documents

COLLECTION_COLUMNS = [
    "point_id",
    "source_table",
    "doc_type",
    "model_name",
    "grain",
    "text",
    "website_name",
    "domain",
    "check_date",
    "check_hour",
    "website_key",
    "row_hash",
    "embed_model",
    "vector",
    "indexed_at",
]


def as_points(embedded_docs: DataFrame, embed_model: str, indexed_at: datetime) -> DataFrame:
    """Embedded documents in the collection's layout."""
    return embedded_docs.select(
        "point_id",
        "source_table",
        "doc_type",
        "model_name",
        "grain",
        "text",
        F.col("website_name"),
        F.col("domain"),
        F.col("check_date"),
        F.col("check_hour"),
        F.col("website_key"),
        F.col("row_hash"),
        F.lit(embed_model).alias("embed_model"),
        F.col("vector").cast("array<float>").alias("vector"),
        F.lit(indexed_at).cast("timestamp").alias("indexed_at"),
    )


def has_dimension(dimension: int):
    """Vector present with exactly ``dimension`` elements."""
    return F.col("vector").isNotNull() & (F.size("vector") == dimension)


def split_valid(points: DataFrame, dimension: int) -> tuple[DataFrame, DataFrame]:
    """(points with a vector of the collection's size, rejected points)."""
    ok = has_dimension(dimension)
    return points.filter(ok), points.filter(~ok | F.col("vector").isNull())


def require_dimension(points: DataFrame, dimension: int) -> DataFrame:
    """Fail the job when any point lacks a vector of ``dimension`` floats."""
    bad = F.raise_error(
        F.concat(F.lit(f"point without a vector of size {dimension}: "), F.col("point_id"))
    )
    return points.withColumn(
        "vector", F.when(has_dimension(dimension), F.col("vector")).otherwise(bad)
    )


def upsert(collection: DataFrame, points: DataFrame) -> DataFrame:
    """Points replace collection rows with the same id or are added."""
    fresh = points.dropDuplicates(["point_id"])
    return collection.join(fresh.select("point_id"), "point_id", "left_anti").unionByName(fresh)


def refresh(collection: DataFrame, points: DataFrame, source_table: str) -> DataFrame:
    """All points of ``source_table`` replaced by the new points of that table."""
    keep = collection.filter(F.col("source_table") != source_table)
    return keep.unionByName(points.filter(F.col("source_table") == source_table).dropDuplicates(["point_id"]))


def staleness(stored: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Each stored row point as current (its hash is current), stale (its keys
    are current under another hash) or orphan (neither)."""
    rows = stored.filter(F.col("doc_type") == "row")
    hashes = current_docs.select("source_table", F.col("row_hash").alias("_h")).distinct()
    keys = current_docs.select("source_table", *[F.col(k).alias(f"_{k}") for k in documents.KEY_COLUMNS]).distinct()
    by_hash = rows.join(
        hashes.withColumn("_hash_hit", F.lit(True)),
        (rows["source_table"] == hashes["source_table"]) & (rows["row_hash"] == hashes["_h"]),
        "left",
    ).select(rows["*"], "_hash_hit")
    cond = by_hash["source_table"] == keys["source_table"]
    for k in documents.KEY_COLUMNS:
        cond = cond & by_hash[k].eqNullSafe(keys[f"_{k}"])
    by_keys = by_hash.join(keys.withColumn("_key_hit", F.lit(True)), cond, "left").select(
        by_hash["point_id"], by_hash["source_table"], "_hash_hit", "_key_hit"
    )
    status = (
        F.when(F.col("_hash_hit"), "current").when(F.col("_key_hit"), "stale").otherwise("orphan")
    )
    return by_keys.groupBy("point_id", "source_table").agg(
        F.max(F.when(status == "current", 3).when(status == "stale", 2).otherwise(1)).alias("_s")
    ).select(
        "point_id",
        "source_table",
        F.when(F.col("_s") == 3, "current").when(F.col("_s") == 2, "stale").otherwise("orphan").alias("status"),
    )


def changes(stored: DataFrame, docs: DataFrame, indexed_at: datetime) -> DataFrame:
    """What a sync of ``stored`` points with current documents does with each point id.

    ``kept`` if the text is the same, ``replaced`` if not, ``added`` if only a document
    has the id, ``removed`` if only a point has it. ``indexed_at`` is the point's time after
    the sync, null once it is removed. Vectors are not read.
    """
    old = stored.select("point_id", F.struct("source_table", "doc_type", "text", "indexed_at").alias("old"))
    new = docs.select("point_id", F.struct("source_table", "doc_type", "text").alias("new"))
    change = (
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added")
        .when(F.col("old.text") == F.col("new.text"), "kept").otherwise("replaced")
    )
    return old.join(new, "point_id", "full_outer").withColumn("change", change).select(
        "point_id",
        *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("source_table", "doc_type")],
        "change",
        F.when(F.col("change") == "kept", F.col("old.indexed_at"))
        .when(F.col("change") != "removed", F.lit(indexed_at).cast("timestamp")).alias("indexed_at"),
    )


def point_ids(points: DataFrame) -> DataFrame:
    """Distinct point ids with their unsigned 64-bit numeric id."""
    return points.select("point_id").distinct().select("point_id", point_id_number(F.col("point_id")).alias("id"))
