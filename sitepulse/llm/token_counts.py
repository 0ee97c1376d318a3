"""Counting the tokens of whole texts, however long.

A BPE tokenizer needs the whole text in memory several times over. A very long
document is therefore encoded in overlapping chunks. Every token's place in the
text is known from its piece, so the two encodings of an overlap can be compared:
where both hold the same token at the same place, the chunks are spliced. BPE
gives a sequence of tokens exactly when it gives each pair of neighbours, and
every neighbouring pair of the spliced sequence comes from one of the two
encodings, so the result is the encoding of the whole text. If an overlap holds
no common token, it is widened and encoded again, if need be to the whole rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitepulse.llm.ragged import offsets_of, text_slices

#: Characters of a chunk, and of the overlap first tried.
CHUNK_CHARS = 200_000
OVERLAP_CHARS = 200
#: Bytes of short texts encoded in one call.
SLICE_BYTES = 4 << 20


class ChunkedCounter:
    """Token counts of whole texts for one sentencepiece model."""

    def __init__(self, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = SentencePieceProcessor(model_file=model)
        self.chunk, self.overlap = chunk, overlap
        self.widths = np.array([self._width(i) for i in range(self.model.get_piece_size())])

    def _width(self, number: int) -> int:
        """Characters a token covers; of a character spelled in bytes, the first byte has it."""
        piece = self.model.id_to_piece(number)
        if not self.model.is_byte(number):
            return len(piece)
        return 0 if 0x80 <= int(piece[1:-1], 16) < 0xC0 else 1

    def tokens(self, text: str, begin: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and id of each token of a chunk that begins at character ``begin``.

        The model puts a space before what it encodes, which is no character of the text.
        """
        ids = np.array(self.model.encode(text), dtype=np.int64)
        return offsets_of(self.widths[ids])[:-1] - 1 + begin, ids

    def count(self, text: str, chunk: int | None = None) -> int:
        """Tokens of one text, encoded in chunks if it is long."""
        chunk = chunk or self.chunk
        if len(text) <= chunk:
            return len(self.model.encode(text))
        total, stop = 0, chunk
        left = self.tokens(text[:chunk], 0)
        while stop < len(text):
            overlap, common = self.overlap, None
            while common is None and overlap <= chunk // 2:
                begin = stop - overlap
                right = self.tokens(text[begin : begin + chunk], begin)
                common = self.first_common(left, right)
                overlap *= 2
            if common is None:
                return self.count(text, 2 * chunk)
            total += common[0] + 1
            left = tuple(column[common[1] + 1 :] for column in right)
            stop = begin + chunk
        return total + len(left[0])

    def first_common(self, left: tuple, right: tuple) -> tuple[int, int] | None:
        """Indexes, in both encodings, of the first token they share at the same place."""
        a, b = (np.flatnonzero(self.widths[ids]) for _, ids in (left, right))
        _, i, j = np.intersect1d(left[0][a], right[0][b], assume_unique=True, return_indices=True)
        same = np.flatnonzero(left[1][a[i]] == right[1][b[j]])
        return (int(a[i[same[0]]]), int(b[j[same[0]]])) if len(same) else None


def token_count(texts: Column, model: str) -> Column:
    """Number of tokens of each whole text; 0 for a null or empty text."""

    @F.arrow_udf("long")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = ChunkedCounter(model)
        for batch in batches:
            counts: list[int] = []
            for texts in text_slices(batch, SLICE_BYTES):
                counts.extend(counter.count(text) for text in texts.to_pylist())
            yield pa.array(counts, pa.int64())

    return apply(texts)


def with_token_counts(docs: DataFrame, model: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    One row per input row, repeats included; other input columns are ignored.
    """
    counted = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_column), model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
