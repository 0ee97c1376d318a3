"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame. All but the
last return documents with the columns they came with. ``run`` writes every
stage's result as Parquet below ``spark.checkpoint.dir`` and gives it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import language, packing, quality_rules, repeated_spans, simhash
from sitepulse.llm.stored import store
from sitepulse.session import new_workspace, ship_package
from sitepulse.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` set to it.

    Without labelled documents to learn from, all that have a letter stay as they are.
    """
    ship_package(spark)
    model = language.train(docs.filter(~language.held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = docs.select(F.struct("*").alias("row"), language.label_language(F.col("text"), model).alias("label"))
    columns = [F.col("label.lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    return labelled.filter(F.col("label.lang_pred") != language.UNKNOWN).select(*columns)


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    ship_package(spark)
    return simhash.keep_one_of_each(spark, docs, new_workspace(spark, "near-duplicates"))


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has already."""
    ship_package(spark)
    cut = repeated_spans.without_repeats(spark, docs, new_workspace(spark, "repeats"), keep_first=True)
    text = F.when(F.col("row.text").isNotNull(), F.col("removal.kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens."""
    ship_package(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(spark, docs, vocabulary, new_workspace(spark, "packing"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    workspace = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, source_dir), f"{workspace}/{number}")
    return docs
