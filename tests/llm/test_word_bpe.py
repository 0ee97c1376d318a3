"""Encoding through a table of distinct words equals encoding whole texts with the library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sitepulse.llm.word_bpe import PieceDecoder, WordEncoder, round_trip_documents

PIECES = [
    "a", "B", "th", "'s", "'", "0", "00", "12", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", " ",
    "́", "é", "Σ", "İ", "½", "漢", "😀", "<|endoftext|>", "<|", "|>", "!!", "​", "\x00",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("table_words", [50, 100_000])
def test_ids_and_decoded_text_equal_the_library(vocabulary, table_words):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(1500)]
    encoder = WordEncoder(Tokenizer.from_file(vocabulary), table_words)
    decoder = PieceDecoder(encoder.tokenizer)
    for start in range(0, len(texts), 300):
        part = texts[start : start + 300]
        ids, offsets = encoder.encode(pa.array(part))
        decoded = decoder.decode(ids, offsets).to_pylist()
        for k, text in enumerate(part):
            expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert ids[offsets[k] : offsets[k + 1]].tolist() == expected, text
            assert decoded[k] == encoder.tokenizer.decode(expected, skip_special_tokens=False)


def test_documents_with_nulls_repeats_and_long_texts(documents, vocabulary):
    texts = [None, "", "one two", "one two", "word0 " * 50_000, " \n "]
    rows = round_trip_documents(documents(texts), vocabulary).orderBy("doc_id").collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [r.n_tokens for r in rows][:4] == [0, 0, 2, 2]
    assert rows[0].ids_sha256 == rows[1].ids_sha256 == rows[5].decoded_sha256 == empty
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = np.array(tokenizer.encode(texts[4], add_special_tokens=False).ids, dtype="<u4")
    assert rows[4].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()


def test_empty_table(documents, vocabulary):
    assert round_trip_documents(documents([]), vocabulary).collect() == []
