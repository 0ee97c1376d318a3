"""Jobs over the text tables, each taking ``(spark, source_dir)``.

``source_dir`` holds the tables as ``<name>.parquet``. Vocabulary files are
taken from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import (
    centroids, language, main_text, nearest, packing, piece_bpe, quality_rules, repeated_spans, simhash, spelling,
    token_counts, word_bpe,
)
from sitepulse.session import new_workspace, ship_package
from sitepulse.sources.tables import table_path

#: Longest context, in tokens, of the model that documents are measured for.
CONTEXT_TOKENS = 4096
#: Every so many vector ids one is a query.
QUERY_STEP = 100


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(source_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_pages(_table(spark, source_dir, "pages"))


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again; digests of both."""
    return word_bpe.round_trip_documents(
        _table(spark, source_dir, "documents"), _vocabulary("word_bpe_49k.json")
    )


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(
        spark, _table(spark, source_dir, "documents"), new_workspace(spark, "near-duplicates")
    )


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece."""
    return packing.pack(
        spark, _table(spark, source_dir, "documents"), _vocabulary("word_bpe_49k.json"),
        new_workspace(spark, "packing"),
    )


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the passages that occur elsewhere too."""
    return repeated_spans.removal_report(
        spark, _table(spark, source_dir, "documents"), new_workspace(spark, "repeats")
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    return language.identify(_table(spark, source_dir, "documents"))


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the model's context."""
    return token_counts.with_token_counts(
        _table(spark, source_dir, "documents"), _vocabulary("piece_bpe_32k.model"), CONTEXT_TOKENS
    )


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the standard policy for every document."""
    judged = quality_rules.judge(_table(spark, source_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_exclamations", "n_lines", "failures",
    )


def search_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def cluster_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every vector around 40 centroids that have moved five times."""
    return centroids.cluster_vectors(
        spark, _table(spark, source_dir, "embeddings"), new_workspace(spark, "centroids"), clusters=40, rounds=5, size=64, seed=2
    )


def group_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent words of all documents with the form that each is a misspelling of."""
    return spelling.spelling_variants(spark, _table(spark, source_dir, "documents"), new_workspace(spark, "spelling"))


def encode_and_decode_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the piece vocabulary and decode it again; digests of both."""
    return piece_bpe.round_trip_documents(_table(spark, source_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
