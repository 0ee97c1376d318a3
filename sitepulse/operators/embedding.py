"""Text embedders for the search index.

The default embedder is lexical: tokens are maximal runs of Unicode letters
or digits of the lowercased text, each token counts once into bucket
``int(md5(token)[:8], 16) % 384``, and the counts are scaled to unit length
(a text without tokens gets zeros). It runs as an Arrow-batched column
function: a narrow projection with no shuffle, where each distinct token of a batch is
hashed once and numpy counts the buckets.

Any other model plugs in through ``embed_with_provider``: a provider object
with ``name``, ``dimension`` and ``embed(list[str]) -> list[list[float]]`` is
built once per task and fed Arrow batches of texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.session import ship_package

LEXICAL_MODEL = "lexical-md5-384"
LEXICAL_DIMENSION = 384
TOKEN = regex.compile(r"[\p{L}\p{N}]+")
#: The same on ASCII text, where Python's own engine is faster.
ASCII_TOKEN = re.compile("[a-z0-9]+")


class _Buckets(dict):
    """Bucket of each token; a token is hashed when it is first asked for."""

    def __missing__(self, token: str) -> int:
        bucket = self[token] = int.from_bytes(hashlib.md5(token.encode("utf-8")).digest()[:4], "big") % LEXICAL_DIMENSION
        return bucket


def lexical_matrix(texts: list[str]) -> np.ndarray:
    """One unit-length row of token counts per text; each distinct token is hashed once."""
    buckets = _Buckets()
    found, lengths = [], []
    for text in texts:
        lower = text.lower()
        tokens = (ASCII_TOKEN if lower.isascii() else TOKEN).findall(lower)
        found.extend(map(buckets.__getitem__, tokens))
        lengths.append(len(tokens))
    cells = np.repeat(np.arange(len(texts)) * LEXICAL_DIMENSION, lengths) + np.array(found, dtype=np.int64)
    counts = np.bincount(cells, minlength=len(texts) * LEXICAL_DIMENSION).reshape(-1, LEXICAL_DIMENSION).astype(np.float64)
    norms = np.sqrt((counts * counts).sum(axis=1, keepdims=True))
    return np.divide(counts, norms, out=counts, where=norms > 0)


class LexicalProvider:
    """The lexical embedder; also an example of the provider interface."""

    name = LEXICAL_MODEL
    dimension = LEXICAL_DIMENSION

    def embed(self, texts: list[str]) -> list[list[float]]:
        return lexical_matrix([text or "" for text in texts]).tolist()


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _lexical_vectors(texts: pa.Array) -> pa.Array:
    vectors = lexical_matrix(texts.fill_null("").to_pylist()).astype(np.float32)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * LEXICAL_DIMENSION
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.ravel()))


def lexical_vector(text: Column) -> Column:
    """The lexical embedding of a text column as array<float>."""
    return _lexical_vectors(text)


def lexical_embed(docs: DataFrame, id_col: str, text_col: str,
                  dimension: int = LEXICAL_DIMENSION) -> DataFrame:
    """``docs`` plus ``vector``, the lexical embedding of ``text_col``."""
    if dimension != LEXICAL_DIMENSION:
        raise ValueError(f"the lexical embedder has {LEXICAL_DIMENSION} dimensions")
    ship_package(docs.sparkSession)
    return docs.withColumn("vector", lexical_vector(F.col(text_col)))


def embed_with_provider(
    docs: DataFrame,
    text_col: str,
    provider_factory: Callable[[], object],
    batch_size: int = 256,
) -> DataFrame:
    """``docs`` plus ``vector`` from a pluggable provider.

    The provider is constructed once per task and called on batches of at
    most ``batch_size`` texts; it must return one vector of its declared
    dimension per text (a wrong size fails the task).
    """
    ship_package(docs.sparkSession)
    out_schema = T.StructType(docs.schema.fields + [T.StructField("vector", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        provider = provider_factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size].copy()
                texts = [t if isinstance(t, str) else "" for t in chunk[text_col].tolist()]
                vectors = provider.embed(texts)
                if len(vectors) != len(texts) or any(len(v) != provider.dimension for v in vectors):
                    raise ValueError(
                        f"provider {provider.name} returned vectors of the wrong number or size"
                    )
                chunk["vector"] = [np.asarray(v, dtype=np.float32) for v in vectors]
                yield chunk

    return docs.mapInPandas(run, out_schema)
