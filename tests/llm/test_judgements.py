"""Languages, quality rules, page text, addresses and neighbours on small hand-made rows."""

import collections
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sitepulse.llm import language, main_text, nearest, quality_rules, url_filters

# Invented vocabularies that stand for languages.
WORDS = {"xa": ["kalo", "mira", "tuno", "sela"], "xb": ["grund", "schaft", "welt", "zeit"], "xc": ["мир", "дом", "лес", "река"]}


def sentence(rng, lang, n=30):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_language_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(list(WORDS) * 40)]
    rows += [(500, None, "xa"), (501, "12 !?", None), (502, sentence(rng, "xa") + " " + sentence(rng, "xb", 60), None), (None, "kalo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:120])
    assert 20 < sum(r.held_out for r in found.values()) < 60
    assert [found[i].lang_pred for i in (500, 501)] == ["und", "und"]
    assert [(s.lang, s.n_words) for s in found[502].spans] == [("xa", 30), ("xb", 60)]
    assert language.identify(docs.limit(0)).count() == 0


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(2)
    for _ in range(50):
        scores = rng.normal(size=(5, 3)) * 3
        labels = language.viterbi(scores, np.array([0, 5]), np.zeros(3), 2.0)
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert np.isclose(value(labels), max(map(value, itertools.product(range(3), repeat=5))))


def test_quality_measures_against_plain_python(documents):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b c d e f g h a b c d e f g h i", "x\ny\nx\n \n ", "word " * 3000]
    texts += [" ".join(rng.choices(["a", "é#", "b!", "\n", "c"], k=rng.randrange(90))) for _ in range(80)]
    rows = quality_rules.judge(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(covered) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = quality_rules.keep_good(documents(texts)).collect()
    assert {r.doc_id for r in kept} == {r.doc_id for r in rows if r.kept}


def test_minimum_cut_against_all_labellings():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randrange(1, 7)
        evidence = [rng.randrange(-8, 9) / 2 for _ in range(n)]
        edges = [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if rng.random() < 0.5:
                edges[i][j] = edges[j][i] = rng.randrange(1, 5) / 2

        def cost(side):
            cut = sum(c for i in range(n) for j, c in edges[i].items() if i < j and side[i] != side[j])
            return cut + sum(abs(e) for e, s in zip(evidence, side) if e and (e > 0) != bool(s))

        assert cost(main_text.minimum_cut(evidence, edges)) == min(map(cost, itertools.product([0, 1], repeat=n)))


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><a href=/>Home</a></nav>
    <article><h1>Head&shy;line</h1><p>One &amp; two,
    with <b>bo</b>ld words in it.<p>Short.</article><div class="comments"><p>I liked this article a lot, thank you.</p></div></body>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<p>unfinished <a hre")]
    pages = spark.createDataFrame([(i, "u", h, "x") for i, h in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_pages(pages).collect()}
    assert found[1] == "Head\u00adline\nOne & two, with bold words in it.\nShort."
    assert found[2] == found[3] == ""


def test_drawings_and_custom_elements_end_where_they_are_closed():
    text = "These are words of an article that follows a small drawing on its page."
    for before in (
        "<svg-icon name=x></svg-icon>", "<svg class=i/>", '<svg class="a>b" />', "<svg/>", "<title-bar></title-bar>",
        "<svg><text>drawn</text></svg>", '<svg class="i"><path d="M0"/><text>drawn</text></svg >',
    ):
        assert main_text.extract(f"<article>{before}<p>{text}</p></article>") == text


def test_wrappers_that_look_like_boilerplate():
    long = "This article tells at some length, over many plain words, what happened in the town that day. " * 4
    text = long.strip()
    nav, side = "<nav><a href=/>Home</a> <a href=/b>More</a></nav>", "<div class=sidebar><p>Some other words about this site and its many authors.</p></div>"
    comments = f"<div id=comments><div class=comment><p>{'I liked this one a lot, thank you for it. ' * 9}</p></div></div>"
    for page in (
        f"{nav}<div class='has-sidebar'><article><p>{text}</p></article>{side}</div><footer>All rights reserved by us.</footer>",
        f"{nav}<article class='post comments-open'><p>{text}</p></article>{comments}",
        f"<form id=all>{nav}<div><p>{text}</p></div>{side}</form>",
        f"<form>{nav}<div class=has-sidebar><article class='post comments-open'><p>{text}</p></article>{side}{comments}</div></form>",
        f"<aside><article><p>A teaser of another page, in a few words.</p></article></aside><div><p>{text}</p></div>",
        f"<div class=content><p>{text}</p></div><div id=comments>{f'<p>{long}</p>' * 20}</div>",
        f"<div class=post><p>{text}</p></div>{comments}",
    ):
        assert main_text.extract(f"<html><body>{page}</body></html>") == text, page
    several = "".join(f"<article class='post-{i} comments-open'><p>{text}</p></article>" for i in range(3))
    assert main_text.extract(f"<body>{nav}{several}") == "\n".join([text] * 3)
    assert main_text.extract(f"<body>{nav}<div class=cookie-consent><p>{text}</p></div>") == ""


def test_addresses(spark):
    urls = [None, "no address", "http://A.example.COM/en/1", "https://www.example.com/en/", "http://b.net/es/x?y", "x://bad.org/p.html?q=1", "x://good.org/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("http://bad.org/p/",), (None,)], "url string")
    rows = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_pages(spark, pages, listed).collect()}
    assert rows == {
        0: (None, "allow"), 1: (None, "allow"), 2: ("example.com/en/", "block"), 3: ("www.example.com/en/", "allow"),
        4: ("net/es/", "block"), 5: (None, "block"), 6: (None, "allow"),
    }
    assert url_filters.judge_pages(spark, pages, listed.limit(0)).filter("page_id = 5").first().verdict == "allow"


def test_neighbours_against_all_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=6).astype(np.float32).tolist() for i in range(300)}
    for i in range(40, 60):
        vectors[i] = vectors[0]
    odd = [(900, None), (910, []), (920, [0.0] * 6), (930, [float("nan")] * 6), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest.nearest(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 300, 10))
    for query, near in found.items():
        distance = lambda i: np.sqrt(((np.array(vectors[i]) - np.array(vectors[query])) ** 2).sum())
        assert near == sorted((i for i in vectors if i != query), key=lambda i: (distance(i), i))[:5]


def test_wrappers_count_less_the_more_of_the_page_they_hold():
    sentence = "The council met to discuss the new bridge over the river and its cost."
    article = "".join(f"<p>{sentence} Part {i}.</p>" for i in range(8))
    comments = "".join(f"<p>I do not agree with this at all, said reader {i}.</p>" for i in range(3))
    expected = "\n".join(f"{sentence} Part {i}." for i in range(8))
    for page in (
        f"<div class='has-sidebar'>{article}</div><div class='comments'>{comments}</div>",
        f"<div class='search-page'>{article}</div><footer><p>{sentence * 5}</p></footer>",
        f"<div class='has-sidebar'><article>{article}</article><div class='comments'>{comments * 5}</div></div>",
        f"<article>{article}</article><div class='comments'>{comments * 15}</div>",
    ):
        assert main_text.extract(f"<body>{page}</body>") == expected
