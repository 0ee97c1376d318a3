"""Row and table documents against a plain-Python build from the same rows."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import documents, retrieval
from sitepulse.plans import indexing
from sitepulse.plans.standard import table


def py_value(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def py_json_value(v):
    return v.isoformat() if isinstance(v, dt.date) else v


@pytest.fixture(scope="module")
def marts(spark, sf001):
    return indexing.stored_marts(spark, sf001, "test_documents")


def test_row_documents_match_python(spark, marts):
    for name, mart in marts.items():
        cols = mart.columns
        got = {r.point_id: r for r in documents.row_documents(mart, name).collect()}
        for row in mart.collect():
            obj = {c: py_json_value(row[c]) for c in cols}
            h = hashlib.sha1(json.dumps(obj, sort_keys=True).encode("utf-8")).hexdigest()
            doc = got[f"row::{name}::{h}"]
            grain = documents.GRAIN_LABELS[name]
            pairs = ", ".join(f"{c}={py_value(row[c])}" for c in cols)
            assert doc.text == f"Model {name} row summary. Grain {grain}. Values: {pairs}."
            assert doc.row_hash == h
            for k in documents.KEY_COLUMNS:
                expect = py_value(row[k]) if k in cols and row[k] is not None else None
                assert doc[k] == expect


def test_lookup_finds_current_rows(spark, marts):
    hourly = marts["gold_hourly_performance"].limit(3).collect()
    hits = spark.createDataFrame(
        [(1, i + 1, "p", "gold_hourly_performance", r.website_name, None, r.check_date.isoformat(),
          str(r.check_hour), None) for i, r in enumerate(hourly)]
        + [(1, 9, "t", "gold_executive_kpis", None, None, None, None, None),
           (1, 10, "u", None, "x", None, None, None, None)],
        "question_id long, hit_rank int, point_id string, source_table string, website_name string, "
        "domain string, check_date string, check_hour string, website_key string")
    out = {r.hit_rank: r for r in retrieval.lookup_exact_rows(hits, marts).collect()}
    for i, r in enumerate(hourly):
        assert out[i + 1].found
        assert out[i + 1].row_text.startswith(f"- website_name: {r.website_name}\n- check_date: ")
    assert not out[9].found and out[9].row_text is None
    assert not out[10].found


def test_table_documents_text(spark, sf001):
    cat = table(spark, sf001, "model_catalog")
    docs = {r.point_id: r for r in documents.table_documents(cat).collect()}
    for r in cat.collect():
        d = docs["table::" + r.model_name]
        lines = d.text.split("\n")
        assert lines[0] == "Model: " + r.model_name
        assert lines[2] == "Purpose: " + (r.description or "")
        assert lines[4] == "Columns:"
        assert len(lines) == 6 + len(r.columns)
        assert lines[-1] == documents.CLOSING_LINE
