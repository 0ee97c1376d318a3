"""Prefix tables give the ids and texts that the library gives."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from sitepulse.llm.piece_bpe import PieceEncoder, round_trip_documents

PIECES = [
    "a", "B", "th", "ing", "eting", " ", "  ", "     ", "\n", "\t", "é", "ß", "漢", "😀", "ﬁ", "\x00", "▁", "<s>", "</s>",
    "<0x0A>", ".", "'s", "12", "​", "́",
]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("parts, pairs", [(20, 50), (100_000, 100_000)])
def test_ids_and_decoded_text_equal_the_library(model, parts, pairs):
    rng = random.Random(parts)
    library, encoder = SentencePieceProcessor(model_file=model), PieceEncoder(model, parts, pairs)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(1500)]
    texts += ["x" + " " * n + "\n" for n in range(70)] + ["", " ", "a" * 2000]
    for start in range(0, len(texts), 300):
        part = texts[start : start + 300]
        ids, offsets = encoder.encode(pa.array(part))
        decoded = encoder.decode(ids, offsets)
        for k, text in enumerate(part):
            expected = library.encode(text)
            assert ids[offsets[k] : offsets[k + 1]].tolist() == expected, text
            assert decoded[k].decode() == library.decode(expected)


def test_documents_with_nulls_repeats_and_long_texts(documents, model):
    texts = ["same words", "same words", None, "", "word " * 50_000, "x" * 30_000]
    found = {r.doc_id: r for r in round_trip_documents(documents(texts), model).collect()}
    library = SentencePieceProcessor(model_file=model)
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        row = found[number]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert round_trip_documents(documents([]), model).count() == 0
