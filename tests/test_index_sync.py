"""Syncing a collection with changed documents."""

import datetime as dt

from pyspark.sql import functions as F

from sitepulse.operators import documents, embedding, vector_index
from sitepulse.plans import indexing
from sitepulse.session import new_workspace
from sitepulse.sinks.keyed import PartitionedTable

FIRST, LATER = (dt.datetime(2026, 5, d, tzinfo=dt.timezone.utc) for d in (1, 9))


def docs(spark, texts):
    """Documents made up for the test, from {(table, number): text}."""
    rows = [(f"row::{t}::{n}", "row", t, t, "g", text, str(n), None, None, None, None, None) for (t, n), text in texts.items()]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in documents.DOCUMENT_COLUMNS))


def files(collection, table):
    return {p for p in collection.read().inputFiles() if f"source_table={table}/" in p}


def test_only_changed_texts_are_embedded(spark):
    embedded = spark.sparkContext.accumulator(0)

    class CountingProvider(embedding.LexicalProvider):
        def embed(self, texts):
            embedded.add(len(texts))
            return super().embed(texts)

    def embed(changed, indexed_at):
        vectors = embedding.embed_with_provider(changed, "text", CountingProvider)
        return vector_index.as_points(vectors, "counting", indexed_at)

    ws = new_workspace(spark, "test_sync")
    collection = PartitionedTable(spark, ws + "/collection", "source_table", vector_index.COLLECTION_COLUMNS)
    before = {("a", 1): "one", ("a", 2): "two", ("a", 3): "three", ("b", 1): "same"}
    collection.append(indexing.embedded_points(docs(spark, before), FIRST))
    untouched = files(collection, "b")
    after = docs(spark, {("a", 1): "one", ("a", 2): "two changed", ("a", 4): "four", ("b", 1): "same", ("c", 1): "new table"})

    report = indexing.sync_collection(spark, collection, after, LATER, ws + "/1", embed).collect()
    assert {r.point_id[5:]: r.change for r in report} == {
        "a::1": "kept", "a::2": "replaced", "a::3": "removed", "a::4": "added", "b::1": "kept", "c::1": "added"}
    assert embedded.value == 3
    assert files(collection, "b") == untouched
    fresh = {r.point_id: (r.text, r.vector) for r in indexing.embedded_points(after, LATER).collect()}
    stored = {r.point_id: (r.text, r.vector) for r in collection.read().collect()}
    assert stored == fresh
    times = {r.point_id[5:]: r.indexed_at.astimezone(dt.timezone.utc) for r in collection.read().collect()}
    assert times == {"a::1": FIRST, "a::2": LATER, "a::4": LATER, "b::1": FIRST, "c::1": LATER}

    again = indexing.sync_collection(spark, collection, after, LATER, ws + "/2", embed)
    assert again.filter("change <> 'kept'").count() == 0 and again.count() == 5
    assert embedded.value == 3


def test_whole_job_leaves_what_a_new_build_gives(spark, sf0001):
    report = indexing.index_change_sync_job(spark, sf0001)
    counts = {r.change: r["count"] for r in report.groupBy("change").count().collect()}
    assert counts["kept"] > 0 and counts["added"] > 0 and counts["removed"] > 0
    assert report.filter("change = 'removed'").agg(F.count("indexed_at")).first()[0] == 0
    assert report.count() == report.select("point_id").distinct().count()


def test_reembedding_leaves_finished_points_alone(spark, sf0001):
    points = {r.point_id: r for r in indexing.table(spark, sf0001, "index_points").collect()}
    moved = indexing.index_reembed_run_job(spark, sf0001)
    rows = moved.collect()
    assert len(rows) == len(points) and {r.point_id for r in rows} == set(points)
    assert all(len(r.vector) == 384 and r.embed_model == indexing.EMBED_MODEL for r in rows)
    assert all((r.text, r.row_hash, r.check_date) == (p.text, p.row_hash, p.check_date) for r in rows for p in (points[r.point_id],))

    def fail(docs, indexed_at):
        raise AssertionError("nothing is left to embed")

    ws = new_workspace(spark, "test_reembed")
    collection = PartitionedTable(spark, ws + "/collection", "source_table", vector_index.COLLECTION_COLUMNS)
    collection.append(moved)
    assert indexing.reembed_collection(collection, LATER, ws, fail).count() == len(rows)
