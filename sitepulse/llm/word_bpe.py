"""Encoding and decoding text with a word-level BPE vocabulary.

The vocabulary's tokenizer never merges across white space, so a text's ids are
the ids of its words one after another. Natural text repeats its words: a task
splits its texts into words, keeps a table of the distinct ones, encodes each of
those once, and joins the ids back to every position by the word's number in the
table. Decoding joins each id with its piece of the vocabulary.

The word table belongs to a task and is emptied at a fixed size, so memory does not
grow with the input, and a lost executor costs only its tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm.ragged import offsets_of, release_memory, text_slices

#: Distinct words a task keeps before it starts a new table.
TABLE_WORDS = 1_000_000
#: Bytes of text handled at once in a task.
SLICE_BYTES = 4 << 20
#: Words joined into one call of the tokenizer, and the digit that parts them.
#: The tokenizer makes every digit a token of its own, so the digit's id marks
#: the end of a word; words that hold the digit are encoded one by one.
JOINED_WORDS = 200
DIVIDER = "0"

ROUND_TRIP_TYPE = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class WordEncoder:
    """Encodes batches of texts through a table of distinct words."""

    def __init__(self, tokenizer: Tokenizer, table_words: int = TABLE_WORDS):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.divider,) = self.tokenizer.encode(DIVIDER, add_special_tokens=False).ids
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table_words = table_words
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _needs_own_call(self, words: pa.Array) -> np.ndarray:
        held = pc.match_substring(words, DIVIDER)
        for token in self.special:
            held = pc.or_(held, pc.match_substring(words, token))
        return held.to_numpy(zero_copy_only=False)

    def _add(self, words: pa.Array) -> None:
        """Encode words that are not in the table yet and append them."""
        alone = self._needs_own_call(words)
        plain = words.filter(pa.array(~alone))
        single = words.filter(pa.array(alone))
        flat, lengths = [], []
        texts = plain.to_pylist()
        joined = [f" {DIVIDER} ".join(texts[at : at + JOINED_WORDS]) for at in range(0, len(texts), JOINED_WORDS)]
        for encoded in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = np.flatnonzero(ids == self.divider)
            flat.append(np.delete(ids, ends))
            lengths.append(np.diff(np.concatenate(([-1], ends, [len(ids)]))) - 1)
        for encoded in self.tokenizer.encode_batch(single.to_pylist(), add_special_tokens=False):
            flat.append(np.array(encoded.ids, dtype="<u4"))
            lengths.append(np.array([len(encoded.ids)]))
        self.words = pa.concat_arrays([self.words, plain, single])
        encoded = pa.ListArray.from_arrays(
            pa.array(offsets_of(np.concatenate(lengths)).astype(np.int32)), pa.array(np.concatenate(flat))
        )
        self.ids = pa.concat_arrays([self.ids, encoded])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets of each text."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        coded = words.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        if known.null_count:
            if len(self.words) + known.null_count > self.table_words:
                self.clear()
                known = pc.index_in(coded.dictionary, value_set=self.words)
            self._add(coded.dictionary.filter(pc.is_null(known)))
            known = pc.index_in(coded.dictionary, value_set=self.words)
        placed = self.ids.take(known.take(coded.indices))
        return placed.flatten().to_numpy(), placed.offsets.to_numpy()[offsets_of(n_words)]


_TOKENIZERS: dict[str, Tokenizer] = {}


@contextmanager
def task_encoder(vocabulary: str) -> Iterator[WordEncoder]:
    """An encoder for one task.

    Its word table goes with the task, as a Python worker lives on and other jobs need the
    memory. The tokenizer, which takes long to read, stays in the worker.
    """
    if vocabulary not in _TOKENIZERS:
        _TOKENIZERS[vocabulary] = Tokenizer.from_file(vocabulary)
    encoder = WordEncoder(_TOKENIZERS[vocabulary])
    try:
        yield encoder
    finally:
        encoder.clear()
        release_memory()


class PieceDecoder:
    """Joins ids with their vocabulary pieces; pieces are parted by one space."""

    def __init__(self, tokenizer: Tokenizer):
        if tokenizer.decoder is not None:
            raise ValueError("the vocabulary names a decoder; only plain joins of pieces are supported")
        pieces = [""] * (max(tokenizer.get_vocab(True).values()) + 1)
        for piece, number in tokenizer.get_vocab(True).items():
            pieces[number] = piece
        self.pieces = pa.array(pieces, pa.string())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        rows = pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), self.pieces.take(pa.array(ids))
        )
        return pc.binary_join(rows, " ")


def round_trip(texts: Column, vocabulary: str) -> Column:
    """Token count and digests of the ids and of the text decoded from them.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8. A null text counts as empty:
    no tokens, and the digests of nothing.
    """

    @F.arrow_udf(ROUND_TRIP_TYPE)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_encoder(vocabulary) as encoder:
            decoder = PieceDecoder(encoder.tokenizer)
            for batch in batches:
                counts, id_digests, text_digests = [], [], []
                for texts in text_slices(batch, SLICE_BYTES):
                    ids, offsets = encoder.encode(texts)
                    raw = memoryview(ids).cast("B")
                    counts.extend((offsets[1:] - offsets[:-1]).tolist())
                    id_digests.extend(
                        hashlib.sha256(raw[4 * a : 4 * b]).hexdigest()
                        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
                    )
                    text_digests.extend(
                        hashlib.sha256(text.as_buffer()).hexdigest() for text in decoder.decode(ids, offsets)
                    )
                yield pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                    ["n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return apply(texts)


def round_trip_documents(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every document and decode its ids again.

    One row per input row, repeats included: document id, ``n_tokens`` and the
    two digests of ``round_trip``. Other input columns are ignored.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"), round_trip(F.col(text_column), vocabulary).alias("coded")
    ).select("doc_id", "coded.*")
