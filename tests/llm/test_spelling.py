"""Near words from the index equal a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from sitepulse.llm import spelling


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [5, 1000])
def test_pairs_equal_brute_force(spark, workspace, block):
    rng = random.Random(block)
    words = {"".join(rng.choices(letters, k=rng.randint(7, 10))) for letters in ("ab", "abé", "xyzÿ") for _ in range(80)}
    words |= {"a" * 7, "a" * 8, "a" * 9, "q" * 3000, "q" * 3001}
    vocabulary = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long").repartition(3)
    found = [(r.word, r.near) for r in spelling.near_pairs(vocabulary, workspace, block).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_error_apart(a, b)}


def expected(rows: list[tuple[int, str | None]]) -> dict[str, tuple]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{doc_id}:{run}".encode())
            if draw % 31 == 0:
                run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-words[v], v) for v in words if one_error_apart(w, v)) for w in words}
    forms = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None for w, n in words.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def test_variants_follow_their_forms_to_the_root(spark, documents, workspace):
    rng = random.Random(8)
    frequent = ["Étranger", "straßen", "language", "languages", "LANGUAGE", "short", "größere"]
    rows = [(i, " ".join(rng.choices(frequent, k=120))) for i in range(60)]
    rows += [(100, "languagex " * 20 + "lnguagex " * 2), (101, None), (102, ""), (103, "12 _"), (104, rows[0][1]), (104, rows[0][1])]
    found = spelling.spelling_variants(spark, documents(rows), workspace).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(rows)
    assert any(r.form and r.root != r.form for r in found)


def test_no_documents(spark, documents, workspace):
    assert spelling.spelling_variants(spark, documents([]), workspace).count() == 0
