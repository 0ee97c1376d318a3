"""Packing places every id once, without gaps and without padding."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitepulse.llm.packing import best_filling, pack, plan_filling


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_filling_equals_trying_all_choices():
    rng = random.Random(1)
    for _ in range(200):
        room = rng.randrange(1, 30)
        counts = {rng.randrange(1, 20): rng.randrange(1, 4) for _ in range(4)}
        items = [length for length, n in counts.items() for _ in range(n)]
        sums = {sum(choice) for k in range(len(items) + 1) for choice in itertools.combinations(items, k)}
        taken = best_filling(counts, room)
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[length] for length, n in taken.items())


def test_plan_uses_every_tail_once():
    rng = random.Random(2)
    for _ in range(100):
        capacity = rng.choice([8, 64, 2048])
        counts = {rng.randrange(1, capacity): rng.randrange(1, 60) for _ in range(30)}
        plan = plan_filling(counts, capacity)
        placed = defaultdict(int)
        for length, low, high, *_ in plan.ranges:
            assert low == placed[length]
            placed[length] = high
        assert all(low == placed[length] for length, low, _ in plan.stream)
        in_ranges = sum(length * n for length, n in placed.items())
        assert in_ranges == plan.sequences * capacity
        assert in_ranges + plan.stream_length == sum(length * n for length, n in counts.items())


@pytest.mark.parametrize("capacity", [16, 2048])
def test_pieces_restore_the_documents(spark, documents, workspace, vocabulary, capacity):
    rng = random.Random(3)
    texts = [None, "", "same", "same"] + [" ".join(rng.choices(["a", "tree", "zyx9"], k=rng.randrange(60))) for _ in range(80)]
    texts.append("long " * 5000)
    pieces = pack(spark, documents(texts), vocabulary, workspace, capacity=capacity).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert len(by_doc) == len(texts)
    for number, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for p in sorted(by_doc[number], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_one_length_that_never_fills_a_sequence(spark, documents, workspace, vocabulary):
    """Tails of 10 tokens in sequences of 16 are laid end to end and cut."""
    pieces = pack(spark, documents(["a b c d e f g h i"] * 40), vocabulary, workspace, capacity=16).collect()
    assert sum(p.length for p in pieces) == 400
    assert len({p.sequence_id for p in pieces}) == 25


def test_repeated_ids_and_empty_table(spark, documents, workspace, vocabulary):
    pieces = pack(spark, documents([(1, "a b"), (1, "a b"), (None, "c")]), vocabulary, f"{workspace}/a").collect()
    assert sorted((p.doc_id or 0, p.doc_tokens) for p in pieces if p.start == 0) == [(0, 2), (1, 3), (1, 3)]
    assert sum(p.length for p in pieces) == 8
    assert pack(spark, documents([]), vocabulary, f"{workspace}/b").collect() == []
