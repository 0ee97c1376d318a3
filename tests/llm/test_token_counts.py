"""Counting in overlapping chunks equals encoding the whole text."""

import os
import random

import pytest

from sitepulse.llm.token_counts import ChunkedCounter, with_token_counts

PIECES = ["a", "b", "th", "ing", " ", "  ", "\n", "é", "漢", "😀", "aa", "    ", "\x00", "▁", "<s>", ".", "́"]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chunk, overlap", [(20, 4), (33, 1), (8, 8)])
def test_chunks_agree_with_whole_texts(model, chunk, overlap):
    rng = random.Random(chunk)
    counter = ChunkedCounter(model, chunk, overlap)
    for _ in range(1500):
        alphabet = rng.sample(PIECES, rng.randrange(1, 6))
        text = "".join(rng.choices(alphabet, k=rng.randrange(120)))
        assert counter.count(text) == len(counter.model.encode(text)), text


def test_text_without_any_common_token(model):
    """Runs of one letter encode differently from every start; the chunk must grow."""
    counter = ChunkedCounter(model, 50, 5)
    for n in (49, 51, 500, 5001):
        assert counter.count("a" * n) == len(counter.model.encode("a" * n))


def test_documents(documents, model):
    texts = [None, "", "two words", "é" * 10, "many words here " * 40_000]
    rows = with_token_counts(documents(texts), model, limit=4096).orderBy("doc_id").collect()
    whole = ChunkedCounter(model).model
    assert [r.n_tokens for r in rows] == [len(whole.encode(t or "")) for t in texts]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [False] * 4 + [True]
    assert with_token_counts(documents([]), model, limit=1).count() == 0
