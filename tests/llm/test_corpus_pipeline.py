"""Stages of the corpus pipeline."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_any_label_stay(spark, documents):
    docs = documents(["some words", "12 !?", None, "слова"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 3]


def through_all_stages(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    return docs


def test_all_stages_take_nulls_repeats_and_other_columns(spark, documents):
    rng = random.Random(1)
    words = ["river", "bridge", "council", "meeting", "town", "street", "market", "winter", "garden", "letter", "window", "morning"]

    def text(n):
        return " ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(n))

    shared, first = text(40), text(80)
    rows = [
        (1, first), (1, first), (2, first), (3, f"{text(50)} {shared}"), (4, f"{text(50)} {shared}"),
        (5, None), (6, ""), (7, "12 !?"), (None, text(60)), (8, text(3000)), (9, "too short"),
    ]
    pieces = through_all_stages(spark, documents(rows)).collect()
    assert {r.doc_id for r in pieces} == {1, 3, 4, None, 8}
    tokens = {r.doc_id: r.doc_tokens for r in pieces}
    assert tokens[4] < 0.8 * tokens[3]
    assert sum(r.length for r in pieces) == sum(tokens.values())


def test_all_stages_take_an_empty_table(spark, documents):
    assert through_all_stages(spark, documents([])).count() == 0


def test_each_text_is_labelled_once(spark, documents, capsys):
    corpus_pipeline.known_language(spark, documents(["some plain words", "a few more"]), "").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
