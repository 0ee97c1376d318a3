"""Retrieval against a brute-force numpy search and the formats around it."""

import numpy as np
import pytest

from sitepulse.operators import embedding, retrieval
from sitepulse.plans import answering


@pytest.fixture(scope="module")
def result(spark, sf0001):
    return answering.retrieve(spark, sf0001, "test_retrieval")


def test_hits_equal_brute_force(result):
    points = [r for r in result.collection.select("point_id", "vector").collect()
              if r.vector is not None and any(x != 0 for x in r.vector)]
    ids = np.array([r.point_id for r in points])
    pm = np.array([r.vector for r in points], dtype=np.float64)
    questions = result.questions.select("question_id", "question").collect()
    qv = embedding.LexicalProvider().embed([q.question for q in questions])
    got = {}
    for r in result.hits.collect():
        got.setdefault(r.question_id, []).append((r.hit_rank, r.point_id, r.score))
    for q, v in zip(questions, qv):
        v = np.array(v, dtype=np.float64)
        if not v.any():
            continue
        scores = pm @ v / (np.linalg.norm(pm, axis=1) * np.linalg.norm(v))
        order = sorted(range(len(ids)), key=lambda i: (-round(scores[i], 12), ids[i]))[:6]
        hits = sorted(got[q.question_id])
        assert [h[1] for h in hits] == [ids[i] for i in order]
        assert np.allclose([h[2] for h in hits], [scores[i] for i in order], atol=1e-12)


def test_context_blocks(spark, result):
    ctx = {r.question_id: r for r in
           retrieval.assemble_context(result.questions, result.hits, result.looked_up).collect()}
    looked = {(r.question_id, r.hit_rank): r for r in result.looked_up.collect()}
    for h in result.hits.filter("hit_rank <= 5").collect():
        c = ctx[h.question_id]
        header = f"[score={h.score:.3f}] {h.source_table} ({h.doc_type})"
        assert header in c.context or abs(round(h.score, 3) - h.score) < 1e-9
        found = looked[(h.question_id, h.hit_rank)]
        if found.found:
            assert "Current row:\n" + found.row_text in c.context
    for c in ctx.values():
        assert c.n_hits == (0 if c.context == retrieval.NO_DATA_MESSAGE else c.context.count("\n\n---\n\n") + 1)


def test_score_label_rounds_exact_binary_values(spark):
    df = spark.createDataFrame([(0.0625,), (1.0005,), (0.12345,), (-0.0005,)], "s double")
    got = [r[0] for r in df.select(retrieval.score_label("s")).collect()]
    assert got == ["0.063", "1.000", "0.123", "-0.001"]


def test_questions_name_sites_by_whole_words(spark):
    questions = spark.createDataFrame(
        [(1, "Is ÉCLAIR up? éclair!"), (2, "why-not failed, not why"), (3, "café and api_v2"), (4, "nothing named"), (5, "API down")],
        "question_id long, question string",
    )
    sites = spark.createDataFrame([(s,) for s in ("éclair", "why-not", "not", "cafe", "café", "api", "api_v2", None)], "website_name string")
    hits = spark.createDataFrame(
        [(1, 1, None), (1, 2, "éclair"), (1, 3, "éclair"), (2, 1, "api"), (3, 1, "cafe"), (3, 2, "api_v2"), (4, 1, "api")],
        "question_id long, hit_rank int, website_name string",
    )
    found = {r.question_id: tuple(r)[1:] for r in retrieval.retrieval_quality(questions, hits, sites).collect()}
    assert found == {
        1: (["éclair"], 2, 2), 2: (["not", "why-not"], 0, None), 3: (["api_v2", "café"], 1, 2), 5: (["api"], 0, None),
    }


def test_only_rows_that_hits_name_are_printed(spark):
    days = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("b", "x", 3), (None, "x", 4)], "website_name string, check_date string, n long"
    )
    sites = spark.createDataFrame([("a", 5), ("b", 6)], "website_name string, n long")
    marts = {"days": days, "sites": sites, "total": spark.createDataFrame([(9,)], "n long")}
    hits = spark.createDataFrame(
        [(1, 1, "p1", "days", "a", "y"), (1, 2, "p2", "days", "a", None), (2, 1, "p3", "sites", "b", None),
         (2, 2, "p4", "sites", "c", None), (2, 3, "p5", "total", None, None), (2, 4, "p6", None, "a", None)],
        "question_id long, hit_rank int, point_id string, source_table string, website_name string, check_date string",
    ).selectExpr("*", *[f"cast(null as string) as {c}" for c in ("check_hour", "domain", "website_key")])
    wanted = hits.select("source_table", retrieval.hit_signature().alias("_sig")).distinct()
    assert retrieval.mart_lookup_rows(marts, wanted).count() == 4
    found = {r.point_id: r.row_text for r in retrieval.lookup_exact_rows(hits, marts).collect()}
    assert found == {
        "p1": "- website_name: a\n- check_date: y\n- n: 2", "p2": "- website_name: a\n- check_date: x\n- n: 1",
        "p3": "- website_name: b\n- n: 6", "p4": None, "p5": None, "p6": None,
    }
