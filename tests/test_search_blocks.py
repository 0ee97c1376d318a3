"""Vector search over several blocks of questions, lengths and filters."""

import math
import random

import numpy as np
import pytest

from sitepulse.operators.retrieval import cosine_top_k


@pytest.mark.parametrize("per_block", [3, 1000])
def test_blocks_and_filters_equal_brute_force(spark, per_block):
    rng = random.Random(per_block)

    def vector():
        return [float(rng.randint(-3, 3)) for _ in range(rng.choice((2, 3)))]

    points = [(f"p{i:03}", vector(), rng.choice(("a", "b", None))) for i in range(200)] + [("none", None, "a")]
    questions = [(i, vector(), rng.choice(("a", "b", "missing", None))) for i in range(25)]
    q = spark.createDataFrame(questions, "question_id long, vector array<float>, wanted string")
    p = spark.createDataFrame(points, "point_id string, vector array<float>, kind string").repartition(3)

    def expected(wanted):
        out = set()
        for number, v, kind in questions:
            scored = []
            for name, w, have in points:
                if w is None or len(v) != len(w) or not any(v) or not any(w) or (wanted and (kind is None or kind != have)):
                    continue
                cosine = sum(a * b for a, b in zip(v, w)) / math.sqrt(sum(a * a for a in v) * sum(b * b for b in w))
                scored.append((-round(cosine, 9), name))
            out |= {(number, rank, name) for rank, (_, name) in enumerate(sorted(scored)[:4], 1)}
        return out

    for match in ([], [("wanted", "kind")]):
        hits = cosine_top_k(q, p, 4, match, questions_per_block=per_block)
        assert {(h.question_id, h.hit_rank, h.point_id) for h in hits.collect()} == expected(match)


def test_searches_each_different_question_once_and_equals_brute_force_on_many_points(spark, monkeypatch):
    from sitepulse.operators import retrieval

    rng = random.Random(5)

    def vector():
        return [float(rng.choice((0, 0, 0, 1, 2))) for _ in range(11)] + [1.0]

    points = [(f"p{rng.randrange(10**9):010}", vector()) for _ in range(3000)]
    different = [vector() for _ in range(6)]
    questions = [(i, different[i % 6]) for i in range(30)]
    sent = []
    blocks = retrieval._question_blocks
    monkeypatch.setattr(retrieval, "_question_blocks", lambda *args: (sent.append(len(b[1][0])) or b for b in blocks(*args)))
    hits = cosine_top_k(
        spark.createDataFrame(questions, "question_id long, vector array<float>"),
        spark.createDataFrame(points, "point_id string, vector array<float>").repartition(2), 5,
    ).collect()

    def best(v):
        def cosine(w):
            return sum(a * b for a, b in zip(v, w)) / math.sqrt(sum(a * a for a in v) * sum(b * b for b in w))
        return [name for _, name in sorted((-round(cosine(w), 9), name) for name, w in points)[:5]]

    assert sum(sent) == len({tuple(v) for v in different})
    assert {(h.question_id, h.hit_rank, h.point_id) for h in hits} == {
        (i, rank, name) for i, v in questions for rank, name in enumerate(best(v), 1)
    }


def test_many_copies_of_a_point_are_held_within_the_steps_and_ordered_by_id(monkeypatch):
    from sitepulse.operators import retrieval

    monkeypatch.setattr(retrieval, "PRODUCTS_PER_STEP", 100)
    monkeypatch.setattr(retrieval, "QUESTIONS_PER_STEP", 3)
    names = [f"p{i:04}" for i in range(900)]
    random.Random(1).shuffle(names)
    search = retrieval._Search(np.eye(4)[[0, 1, 2, 3, 0]], 3)
    for at in range(0, len(names), 150):
        search.add(np.array(names[at:at + 150], dtype=object), np.full((150, 4), 0.5), np.arange(5))
    assert search.points.tolist() == [["p0000", "p0001", "p0002"]] * 5
    assert (search.scores == 0.5).all()
