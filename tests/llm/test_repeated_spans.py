"""Removal of repeated passages against a count of every window of every text."""

import hashlib
import random
from collections import Counter

import pytest

from sitepulse.llm import repeated_spans


def plain_report(texts, length):
    """Bytes, removed bytes, removed runs and digest of the rest, for each text."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    rows = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        rest = bytes(b for b, g in zip(r, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        rows.append((len(r), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return rows


def random_texts():
    """Texts sharing passages of lengths around the limit, with periodic and accented ones."""
    rng = random.Random(8)
    letters = "abcdefé "
    passages = ["".join(rng.choices(letters, k=k)) for k in (150, 180, 190, 199, 200, 201, 260, 900)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 230, "xyz " * 90, "xyz " * 90]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts.append("".join(rng.choices(letters, k=rng.randrange(120))))
            parts.append(rng.choice(passages))
        texts.append("".join(parts))
    return texts + texts[-3:]


@pytest.fixture(params=[False, True], ids=["few partitions", "many partitions"])
def partitions(spark, request):
    """Small inputs usually fill one partition; spread out, equal ranges meet at the borders too."""
    names = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    before = {name: spark.conf.get(name) for name in names}
    if request.param:
        for name, value in zip(names, ("false", "23")):
            spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("widths", [(1,), (25, 5, 1)])
def test_every_repeated_window_is_removed(spark, documents, workspace, monkeypatch, partitions, widths):
    monkeypatch.setattr(repeated_spans, "WIDTHS", widths)
    texts = random_texts()
    report = repeated_spans.removal_report(spark, documents(texts), workspace).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in report] == plain_report(texts, repeated_spans.LENGTH)


def test_no_task_compares_a_whole_large_group(spark, documents, workspace, monkeypatch):
    """A passage in many different surroundings is found without its group in one task."""
    compare = repeated_spans._compare_neighbours

    def limited(batches):
        def counted():
            seen = Counter()
            for batch in batches:
                seen.update(batch.column("gram").to_pylist())
                # Each of the 40 texts has at least one range in the group.
                assert max(seen.values(), default=0) < 40
                yield batch

        yield from compare(counted())

    monkeypatch.setattr(repeated_spans, "_compare_neighbours", limited)
    monkeypatch.setattr(repeated_spans, "neighbours_in_order", spread(spark, repeated_spans.neighbours_in_order))
    rng = random.Random(11)
    passage = "".join(rng.choices("abcdef ", k=300))
    texts = ["".join(rng.choices("abcdef ", k=250)) + passage + "".join(rng.choices("abcdef ", k=250)) for _ in range(40)]
    report = repeated_spans.removal_report(spark, documents(texts), workspace).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in report] == plain_report(texts, repeated_spans.LENGTH)


def spread(spark, function):
    """Run ``function`` with 60 partitions that stay apart although they are small."""

    def apply(*args):
        settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "60"}
        before = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            return function(*args)
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)

    return apply


def test_pieces_of_a_very_long_text(spark, documents, workspace, monkeypatch):
    """Reading a text in pieces finds the same anchors as reading it at once."""
    import numpy as np

    rng = random.Random(9)
    data = np.frombuffer("".join(rng.choices("abc ", k=5000)).encode(), dtype=np.uint8)
    whole = repeated_spans.anchors(data, 200)
    monkeypatch.setattr(repeated_spans, "PIECE_BYTES", 300)
    parts = repeated_spans.anchors(data, 200)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_the_first_copy_can_stay(spark, documents, workspace):
    """Three texts share a passage: one keeps it, and no text loses its own words."""
    rng = random.Random(10)
    passage, *own = ("".join(rng.choices("abcdef ", k=400)) for _ in range(4))
    docs = documents([o + passage + o[::-1] for o in own])
    cut = repeated_spans.without_repeats(spark, docs, workspace, keep_first=True).collect()
    assert sorted(passage in r.removal.kept for r in cut) == [False, False, True]
    assert all(own[r.row.doc_id][:390] in r.removal.kept for r in cut)


def test_the_smallest_id_keeps_a_passage(spark, documents, workspace, partitions):
    """Ids against the order of the rows, and equal rows without an id, which come last."""
    texts = random_texts()
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[20] + "z" * 250)] * 2
    seen, expected = set(), []
    for number, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 199):
            if raw[i : i + 200] in seen:
                gone[i : i + 200] = b"\1" * 200
            seen.add(raw[i : i + 200])
        expected.append((number or 0, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest()))
    cut = repeated_spans.without_repeats(spark, documents(rows), workspace, keep_first=True).collect()
    assert sorted((r.row.doc_id or 0, r.removal.kept_sha256) for r in cut) == sorted(expected)


def test_empty_table(spark, documents, workspace):
    assert repeated_spans.removal_report(spark, documents([]), workspace).collect() == []
