"""Indexing jobs: documents of the gold marts, their embeddings and the
vector collection.

The marts are rebuilt from the probe log (through the stored fact) and each
mart is read back from its written table, so documents, hashes and lookups all
see the same stored values.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import documents, embedding, vector_index
from sitepulse.operators.gold import GOLD_MARTS
from sitepulse.plans.standard import standard_fact, table
from sitepulse.plans.warehouse import incremental_models
from sitepulse.session import new_workspace, utc
from sitepulse.sinks.keyed import PartitionedTable
from sitepulse.sinks.tables import publish_text, read_table, write_table

DIMENSION = embedding.LEXICAL_DIMENSION
EMBED_MODEL = embedding.LEXICAL_MODEL
# Time stamped on points written by the upsert and refresh jobs.
INDEXED_AT = utc("2026-06-20T00:00:00")
REFRESH_TABLE = "gold_hourly_performance"


def stored_marts(spark: SparkSession, source_dir: str, job: str) -> dict[str, DataFrame]:
    """The six gold marts, built from the stored fact and written once."""
    fact = standard_fact(spark, source_dir, job)
    ws = new_workspace(spark, job + "_marts")
    out = {}
    for name, fn in GOLD_MARTS.items():
        write_table(fn(fact), f"{ws}/{name}")
        out[name] = read_table(spark, f"{ws}/{name}")
    return out


def gold_docs(spark: SparkSession, source_dir: str, job: str,
              marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Table documents of the gold marts and all their row documents, one per point id."""
    catalog = table(spark, source_dir, "model_catalog")
    return documents.gold_documents(catalog, marts or stored_marts(spark, source_dir, job))


def embedded_points(docs: DataFrame, indexed_at) -> DataFrame:
    """Documents embedded by the lexical embedder, in the collection's layout."""
    return vector_index.as_points(embedding.lexical_embed(docs, "point_id", "text", DIMENSION), EMBED_MODEL, indexed_at)


def embedded_gold_points(spark: SparkSession, source_dir: str, job: str, *, indexed_at,
                         marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """All gold documents as points, stored so that no later step embeds a document again."""
    path = new_workspace(spark, job) + "/points"
    write_table(embedded_points(gold_docs(spark, source_dir, job, marts), indexed_at), path)
    return read_table(spark, path)


def table_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One descriptive document per model of the catalog."""
    return documents.table_documents(table(spark, source_dir, "model_catalog"))


def row_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sentence document per row of the six gold marts, with content hash and keys."""
    marts = stored_marts(spark, source_dir, "row_documents")
    return documents.all_row_documents(marts).select(
        "point_id", "doc_type", "source_table", "model_name", "grain", "text", "row_hash",
        *documents.KEY_COLUMNS,
    )


def point_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored point id with its unsigned 64-bit numeric id."""
    return vector_index.point_ids(table(spark, source_dir, "index_points"))


def embed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexical embedding of every gold document, one vector per point id."""
    docs = gold_docs(spark, source_dir, "embed_documents")
    return embedding.lexical_embed(docs, "point_id", "text", DIMENSION).select("point_id", "vector")


def embed_with_provider_job(spark: SparkSession, source_dir: str,
                            provider_factory=embedding.LexicalProvider) -> DataFrame:
    """Gold documents embedded by a pluggable provider (built once per task)."""
    docs = gold_docs(spark, source_dir, "embed_with_provider").select("point_id", "text")
    provider = provider_factory()
    out = embedding.embed_with_provider(docs, "text", provider_factory)
    return out.select("point_id", F.lit(provider.name).alias("embed_model"), "vector")


def _collection_copy(spark: SparkSession, job: str) -> tuple[PartitionedTable, str]:
    ws = new_workspace(spark, job)
    return PartitionedTable(spark, ws + "/collection", "source_table", vector_index.COLLECTION_COLUMNS), ws


def index_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert freshly embedded gold documents into a copy of the stored collection."""
    coll, ws = _collection_copy(spark, "index_upsert")
    coll.append(table(spark, source_dir, "index_points").select(*vector_index.COLLECTION_COLUMNS))
    points = embedded_gold_points(spark, source_dir, "index_upsert", indexed_at=INDEXED_AT)
    valid, rejected = vector_index.split_valid(points, DIMENSION)
    write_table(rejected, ws + "/rejected")
    coll.merge(valid, "point_id")
    return coll.read()


def index_refresh_job(spark: SparkSession, source_dir: str, source_table: str = REFRESH_TABLE) -> DataFrame:
    """Replace every point of one mart with its fresh documents."""
    coll, ws = _collection_copy(spark, "index_refresh")
    coll.append(table(spark, source_dir, "index_points").select(*vector_index.COLLECTION_COLUMNS))
    points = embedded_gold_points(spark, source_dir, "index_refresh", indexed_at=INDEXED_AT)
    valid, _ = vector_index.split_valid(points.filter(F.col("source_table") == source_table), DIMENSION)
    coll.replace_partitions(valid.dropDuplicates(["point_id"]), [source_table])
    return coll.read()


def index_staleness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored row point classified as current, stale or orphan against the current marts."""
    marts = stored_marts(spark, source_dir, "index_staleness")
    current = documents.all_row_documents(marts)
    return vector_index.staleness(table(spark, source_dir, "index_points"), current)


def build_collection(spark: SparkSession, source_dir: str, root: str, job: str, *, indexed_at,
                     marts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write a fresh collection of all gold documents at ``root`` and record
    its embedder. Equal inputs and ``indexed_at`` give equal collections; the
    build fails if any document lacks a vector of the right size."""
    points = embedded_points(gold_docs(spark, source_dir, job, marts), indexed_at)
    checked = vector_index.require_dimension(points, DIMENSION)
    write_table(checked, root, ["source_table"])
    publish_text(
        spark, f"{root}/_EMBEDDER", json.dumps({"embed_model": EMBED_MODEL, "dimension": DIMENSION})
    )
    return read_table(spark, root).select(*vector_index.COLLECTION_COLUMNS)


def gold_index_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a fresh collection and count its documents per type."""
    ws = new_workspace(spark, "gold_index_build")
    coll = build_collection(spark, source_dir, ws + "/collection", "gold_index_build", indexed_at=INDEXED_AT)
    return coll.groupBy("doc_type").agg(F.count(F.lit(1)).alias("n_docs"))


def gold_index_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all six marts in a copy of the stored collection; points per table and type."""
    coll, _ = _collection_copy(spark, "gold_index_refresh")
    coll.append(table(spark, source_dir, "index_points").select(*vector_index.COLLECTION_COLUMNS))
    points = embedded_gold_points(spark, source_dir, "gold_index_refresh", indexed_at=INDEXED_AT)
    valid, _ = vector_index.split_valid(points, DIMENSION)
    fresh = valid.filter(F.col("source_table").isin(list(GOLD_MARTS))).dropDuplicates(["point_id"])
    coll.replace_partitions(fresh, list(GOLD_MARTS))
    return coll.read().groupBy("source_table", "doc_type").agg(F.count(F.lit(1)).alias("n_points"))


#: When the points of the first scheduled model run were written, and when the second run's changes are.
FIRST_INDEXED_AT, SYNCED_AT = utc("2026-05-01T00:00:00"), utc("2026-06-10T00:00:00")


def sync_collection(
    spark: SparkSession, collection: PartitionedTable, docs: DataFrame, indexed_at, workspace: str,
    embed: Callable[[DataFrame, datetime], DataFrame] = embedded_points,
) -> DataFrame:
    """Bring a collection up to date with ``docs``, embedding only new and changed ones.

    ``embed`` turns documents into points of the collection's layout. Source tables
    without a change keep their files; in the others, points of unchanged documents are
    copied with their vectors. The report of ``vector_index.changes`` is written first
    and returned, with the time each point was last written.
    """
    write_table(vector_index.changes(collection.read(), docs, indexed_at), f"{workspace}/changes")
    report = read_table(spark, f"{workspace}/changes")
    changed = report.filter("change <> 'kept'")
    tables = [r[0] for r in changed.select("source_table").distinct().collect()]
    if tables:
        wanted = changed.filter("change <> 'removed'").select("point_id")
        fresh = embed(docs.join(wanted, "point_id", "left_semi"), indexed_at)
        # Embedded once, though the table's new content is staged and then moved.
        write_table(vector_index.require_dimension(fresh, DIMENSION), f"{workspace}/fresh")
        kept = collection.read().filter(F.col("source_table").isin(tables)).join(changed.select("point_id"), "point_id", "left_anti")
        collection.replace_partitions(kept.unionByName(read_table(spark, f"{workspace}/fresh")), tables)
    return report


def index_change_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index the marts of one model run, then sync the collection with the next run's marts."""
    job = "index_change_sync"
    before, after = ({m: run[m] for m in GOLD_MARTS} for run in incremental_models(spark, source_dir, job))
    workspace = new_workspace(spark, job)
    build_collection(spark, source_dir, f"{workspace}/collection", job, indexed_at=FIRST_INDEXED_AT, marts=before)
    collection = PartitionedTable(spark, f"{workspace}/collection", "source_table", vector_index.COLLECTION_COLUMNS)
    return sync_collection(spark, collection, gold_docs(spark, source_dir, job, after), SYNCED_AT, workspace)


def reembed_collection(
    collection: PartitionedTable, indexed_at, workspace: str, embed: Callable[[DataFrame, datetime], DataFrame] = embedded_points
) -> DataFrame:
    """Give every point that another embedder made, or whose vector is missing, a vector of the current one.

    All else about the points stays. Source tables without such points keep their files, so a
    run that stopped goes on where it was, and a further run embeds nothing.
    """
    spark = collection.spark
    done = F.coalesce((F.col("embed_model") == EMBED_MODEL) & vector_index.has_dimension(DIMENSION), F.lit(False))
    tables = [r[0] for r in collection.read().filter(~done).select("source_table").distinct().collect()]
    if tables:
        held = collection.read().filter(F.col("source_table").isin(tables))
        fresh = embed(held.filter(~done).drop("vector", "embed_model", "indexed_at"), indexed_at)
        write_table(vector_index.require_dimension(fresh, DIMENSION), f"{workspace}/reembedded")
        collection.replace_partitions(held.filter(done).unionByName(read_table(spark, f"{workspace}/reembedded")), tables)
    return collection.read()


def index_reembed_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move a copy of the stored collection to the current embedder."""
    coll, ws = _collection_copy(spark, "index_reembed_run")
    coll.append(table(spark, source_dir, "index_points").select(*vector_index.COLLECTION_COLUMNS))
    return reembed_collection(coll, INDEXED_AT, ws)
