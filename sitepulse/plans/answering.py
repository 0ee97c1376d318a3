"""Question jobs: search the collection for a table of questions, look up
the current mart rows behind the hits, and assemble context and prompts.

Everything runs as one Spark plan per job; no question is answered by a
driver-side loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.text import strip_whitespace
from sitepulse.operators import embedding, retrieval
from sitepulse.plans.indexing import DIMENSION, INDEXED_AT, build_collection, stored_marts
from sitepulse.plans.standard import table
from sitepulse.session import new_workspace
from sitepulse.sinks.tables import read_table, write_table

SEARCH_K = 8
RETRIEVE_K = 6


def vector_search_job(spark: SparkSession, source_dir: str, k: int = SEARCH_K) -> DataFrame:
    """Exact top-k points of the stored collection for every question vector."""
    questions = table(spark, source_dir, "questions")
    points = table(spark, source_dir, "index_points")
    return retrieval.cosine_top_k(questions, points, k)


def vector_search_filtered_job(spark: SparkSession, source_dir: str, k: int = SEARCH_K) -> DataFrame:
    """Top-k points among those of the question's source-table filter."""
    questions = table(spark, source_dir, "questions").filter(F.col("filter_source_table").isNotNull())
    points = table(spark, source_dir, "index_points")
    return retrieval.cosine_top_k(questions, points, k, match=[("filter_source_table", "source_table")])


def asked_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions with trimmed, non-blank text."""
    q = table(spark, source_dir, "questions").withColumn("question", strip_whitespace(F.col("question")))
    return q.filter(F.col("question") != "")


@dataclass
class Retrieval:
    questions: DataFrame
    hits: DataFrame
    looked_up: DataFrame
    marts: dict[str, DataFrame]
    collection: DataFrame


def retrieve(spark: SparkSession, source_dir: str, job: str, k: int = RETRIEVE_K) -> Retrieval:
    """Build the marts and a fresh collection, embed the questions with the
    collection's embedder and search; hits are written once and reused."""
    marts = stored_marts(spark, source_dir, job)
    ws = new_workspace(spark, job)
    collection = build_collection(
        spark, source_dir, ws + "/collection", job, indexed_at=INDEXED_AT, marts=marts
    )
    questions = asked_questions(spark, source_dir)
    embedded = embedding.lexical_embed(
        questions.select("question_id", "question"), "question_id", "question", DIMENSION
    )
    top = retrieval.cosine_top_k(embedded.select("question_id", "vector"), collection, k)
    write_table(top, ws + "/top")
    write_table(retrieval.hits_with_payload(read_table(spark, ws + "/top"), collection), ws + "/hits")
    hits = read_table(spark, ws + "/hits")
    looked_up = retrieval.lookup_exact_rows(hits, marts)
    return Retrieval(questions, hits, looked_up, marts, collection)


def retrieve_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top six hits per non-blank question from a freshly built collection, with text, type, source table and keys."""
    return retrieve(spark, source_dir, "retrieve_batch").hits


def lookup_exact_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each retrieved hit, whether a current mart row has the hit's keys, and that row as text."""
    return retrieve(spark, source_dir, "lookup_exact_rows").looked_up


def assemble_context_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One context text per non-blank question from its best five hits in rank order."""
    r = retrieve(spark, source_dir, "assemble_context")
    return retrieval.assemble_context(r.questions, r.hits, r.looked_up)


def build_prompts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat messages per question (system, earlier turns, question with context) and the fallback answer."""
    r = retrieve(spark, source_dir, "build_prompts")
    contexts = retrieval.assemble_context(r.questions, r.hits, r.looked_up)
    turns = table(spark, source_dir, "chat_turns")
    return retrieval.build_prompts(r.questions, contexts, turns)


def question_answering_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every non-blank question; without a chat model the answer is the context.

    Hits stay in the job's workspace; answers are written as a table.
    """
    r = retrieve(spark, source_dir, "question_answering_batch")
    contexts = retrieval.assemble_context(r.questions, r.hits, r.looked_up)
    prompts = retrieval.build_prompts(r.questions, contexts, table(spark, source_dir, "chat_turns"))
    answers = (
        r.questions.select("question_id", "question")
        .join(contexts.select("question_id", "context"), "question_id")
        .join(prompts.select("question_id", "messages"), "question_id")
        .select("question_id", "question", "context", "messages", F.col("context").alias("answer"))
    )
    path = new_workspace(spark, "question_answering_batch") + "/answers"
    write_table(answers, path)
    return read_table(spark, path)


def retrieval_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the hits of each question that names sites are about those sites, written as a table."""
    r = retrieve(spark, source_dir, "retrieval_quality_report")
    path = new_workspace(spark, "retrieval_quality_report") + "/evaluation"
    write_table(retrieval.retrieval_quality(r.questions, r.hits, r.marts["gold_website_rankings"]), path)
    return read_table(spark, path)
