"""Fingerprints and components against a plain computation over all pairs."""

import itertools
import random
import re

import pytest
import xxhash

from sitepulse.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, distance):
    """Smallest index reachable from each value over close pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= distance:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def test_documents_against_all_pairs(spark, documents, workspace):
    rng = random.Random(5)
    base = [rng.choice(["the", "Cat", "É", "dog", "ran", "x1"]) + str(rng.randrange(40)) for _ in range(300)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "one\x0btwo three"]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(base, k=200)) for _ in range(20)]
    rows = simhash.near_duplicates(spark, documents(texts), workspace).orderBy("doc_id").collect()
    values = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{v:016x}" for v in values]
    assert [r.component_id for r in rows] == plain_components(values, 3)


@pytest.mark.parametrize("tile", [4, 2000])
def test_links_connect_all_close_values(spark, workspace, monkeypatch, tile):
    """Chains and dense clusters of values, with groups split into tiles and not."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(6)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "value long")).collect()
    place = {v: i for i, v in enumerate(signed)}
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        i, j = find(place[a]), find(place[b])
        root[max(i, j)] = min(i, j)
    assert [find(i) for i in range(len(values))] == plain_components(values, 3)


def test_repeated_and_null_ids(spark, documents, workspace):
    docs = documents([(4, "a b c d"), (4, "a b c d"), (2, "A b c d"), (None, "a b c d"), (None, "other words here")])
    rows = simhash.near_duplicates(spark, docs, f"{workspace}/a").collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 2), (2, 2), (4, 2), (4, 2)]
    kept = simhash.keep_one_of_each(spark, docs, f"{workspace}/b")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2]
    assert simhash.near_duplicates(spark, documents([]), f"{workspace}/c").count() == 0


def test_different_texts_with_one_id_are_judged_apart(spark, documents, workspace):
    docs = documents([(1, "a b c d"), (2, "a b c d"), (2, "other words here"), (3, "x y z"), (3, "some more of them"), (3, "x y z")])
    kept = simhash.keep_one_of_each(spark, docs, workspace).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [
        (1, "a b c d"), (2, "other words here"), (3, "some more of them"), (3, "x y z"),
    ]
