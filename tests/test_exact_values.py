"""Values that are easily lost: large latencies, microseconds and vectors without a direction."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sitepulse.functions.keys import check_key
from sitepulse.functions.text import normalize_url, strip_whitespace, url_host
from sitepulse.operators.retrieval import cosine_top_k
from sitepulse.sources.incremental import row_fingerprint


def test_check_key_spells_latencies_plainly(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(None, "u", at, 200, 12_000_000.0, "ok"), (None, "u", at, 200, 0.0005, "ok")],
        "id long, url string, at timestamp, code int, ms double, message string",
    )
    keys = [r[0] for r in rows.select(check_key(*[F.col(c) for c in rows.columns])).collect()]
    texts = ("12000000.0", "0.0005")
    assert keys == [hashlib.md5(f"u|2026-03-01 00:00:00|200|{t}|ok".encode()).hexdigest() for t in texts]


def test_fingerprints_tell_microseconds_apart(spark):
    rows = spark.sql("SELECT timestamp_micros(id) AS at FROM range(1, 3)")
    assert rows.select(row_fingerprint(["at"])).distinct().count() == 2


@pytest.mark.parametrize("n_points", [3, 20])
def test_a_zero_question_has_no_hits(spark, n_points):
    points = spark.createDataFrame([(f"p{i}", [1.0, float(i)]) for i in range(n_points)], "point_id string, vector array<float>")
    questions = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "question_id long, vector array<float>")
    hits = cosine_top_k(questions, points, 8).collect()
    assert {h.question_id for h in hits} == {2} and len(hits) == min(8, n_points)


def test_addresses_are_cleaned_without_searching_patterns(spark):
    # Addresses made up for the test: every kind of white space, and hosts written in every form.
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
    raw = [f"{s}a{s}b{s}" for s in spaces] + ["\u200bx\u200b", "".join(spaces), ""]
    rows = spark.createDataFrame([(r,) for r in raw], "raw string")
    stripped = rows.select("raw", strip_whitespace(F.col("raw")).alias("clean"), normalize_url(F.col("raw")))
    assert "regexp" not in stripped._jdf.queryExecution().executedPlan().toString()
    assert all(r.clean == r.raw.strip() for r in stripped.collect())

    hosts = {
        " HTTPS://A.test//": "a.test", "u:p@b.test:80/x@y": "b.test", "c.test?q=d/e": "c.test", "d.test#f?g/": "d.test",
        "http://[::1]:80/": "::1", "/path": "", "": "",
    }
    rows = spark.createDataFrame([(u,) for u in hosts], "raw string")
    got = rows.select("raw", url_host(normalize_url(F.col("raw"))).alias("host")).collect()
    assert {r.raw: r.host for r in got} == hosts
