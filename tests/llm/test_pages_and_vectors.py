"""Page text, URL filter and vector searches on small rows, against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import vectors
from tillroll.llm.html_text import extract_text, main_text
from tillroll.llm.urls import filter_urls, fit_urls, score_urls
from tillroll.llm.vectors import exact_top_k, permutation_search


def test_main_text_leaves_page_furniture_out(spark):
    # A made-up page without an article element.
    long = "Running text that goes on for a while, so that it stands out. " * 3
    page = (
        "<html><head><title>T</title></head><body><div class='menu'><a href='/'>Home</a></div><ul><li><a>One</a><li><a>Two</a></ul>"
        f"<h1>Head &amp; line</h1><p>{long}<p>Short.<div class=\"ad-box\"><p>Buy</p></div><p>{long}</p>"
        "<form>Your name</form><script>if (a < b) { x('</p>') }</script><div id='comments'><p>First!</p></div><footer>(c)</footer>"
    )
    text = " ".join(long.split())
    assert main_text(page) == f"Head & line\n{text}\nShort.\n{text}"
    assert main_text("<nav><a>x</a></nav><article><h1>A</h1><p>b\n c<br>d</article><p>" + long) == "A\nb c d"
    pages = spark.createDataFrame([(1, None, "u"), (2, "", None), (3, "<p>x", "")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, ""), (2, ""), (3, "x")]
    assert extract_text(pages.limit(0)).count() == 0


def test_main_text_keeps_short_paragraphs_around_furniture():
    # Made-up pages without an article element.
    long = " ".join(["Running text that goes on for a while, so that it stands out."] * 3)
    advert, links = "<div class='ad'><p>Buy</p></div>", "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a><li><a>Four</a></ul>"
    assert main_text(f"{links}<p>Intro.</p>{advert}<p>{long}</p>{advert}<p>The end.</p>{links}") == f"Intro.\n{long}\nThe end."
    linked = "<p>See <a>a page with quite a long name</a>.</p>"
    assert main_text(f"<p>{long}</p>{advert}{linked}{advert}") == f"{long}\nSee a page with quite a long name."
    between = f"<p>{long}</p>{links}<p>Short.</p>{links}<p>{long}</p>"
    assert main_text(between) == "\n".join([long, "One", "Two", "Three", "Four", "Short.", "One", "Two", "Three", "Four", long])


@pytest.mark.parametrize(
    "page,text",
    [
        ("<head><title>T</title><body><article><p>Real text.", "Real text."),
        ("<article><p>One.<p class=ad>Buy<p>Two.<p>Three.</article>", "One.\nTwo.\nThree."),
        ("<article><ul><li>One.<li class='share'>Buy<li>Two.</ul><p>Three.</article>", "One.\nTwo.\nThree."),
        ("<article><p>Text.</article><div class='comments'><article>First!</article></div>", "Text."),
        ("<article><p>Press <button>OK</button> now.</article>", "Press now."),
        ("<article><section class='related-work'><p>Old work.</section><div class='related-posts'>More</div></article>", "Old work."),
        ("<article><table><tr><td>1<td class=ad>2<tr><td>3</table><p><b>b<p>c</b> d</article>", "1\n3\nb\nc d"),
    ],
)
def test_main_text_follows_the_rules_for_omitted_tags(page, text):
    # Made-up pages.
    assert main_text(page) == text


def test_url_rules_and_models(spark):
    # Made-up URLs.
    urls = [f"https://{h}.example.org/en/{i}" for i in range(40) for h in ("garden", "kitchen", "www.casino-win", "free-bets")]
    urls += ["http://A.Example.NET/en/x?q", "http://b.example.net/de/", None, "no scheme", "x://c.org/fr/1#a"]
    rules = [("net", "/", False), ("example.net", "/en/", True), ("org", "/fr/", True)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, rules, ["casino", "bets"]).collect()}
    assert [found[i].verdict for i in range(4)] == ["allow", "allow", "block", "block"]
    last = [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(160, 165)]
    assert last == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("b.example.net", "/de/", "net/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("c.org", "/fr/1", "org/fr/", "allow"),
    ]


def test_junk_paths_and_queries_on_clean_hosts_are_blocked(spark):
    # Made-up URLs of one host.
    ends = ["garden/roses", "kitchen/soups", "Casino/Poker", "go?to=casino-poker"]
    urls = [f"https://forum.example.info/{end}/{i}" for i in range(40) for end in ends]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in filter_urls(pages, [], ["casino"]).collect()}
    assert found == {i: ("allow", "allow", "block", "block")[i % 4] for i in range(160)}


def test_junk_words_count_only_as_whole_words(spark):
    # Made-up URLs; the last three kinds of junk hold no word of the list.
    clean = ["www.music.example.com/soundtrack", "www.trains.example.com/railroads", "files.example.com/downloads", "garden.example.com/roses"]
    junk = ["www.ads-track.example.com/win", "m.casino-poker.example.com/win", "m.casinos-pokers.example.com/win", "www.adstracker.example.com/win"]
    urls = [f"https://{url}/{i}" for i in range(40) for url in clean + junk]
    urls += ["casino-poker.example.com/win", "garden.example.com/roses", "", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [r.verdict for r in filter_urls(pages, [], ["ads", "track", "casino"]).orderBy("page_id").collect()]
    assert all(verdict == "allow" for i, verdict in enumerate(found[:320]) if i % 8 < 4)
    assert all(verdict == "block" for i, verdict in enumerate(found[:320]) if i % 8 in (4, 5))
    assert found[320:] == ["block", "allow", "allow", "allow"]
    assert filter_urls(pages.limit(0), [], ["ads"]).count() == 0


def test_url_models_know_unseen_spellings(spark):
    # Made-up hosts.
    hosts = [("garden.example", True), ("www.kitchen.example", True), ("casino-win.example", False), ("www.free-bets.example", False)]
    model = fit_urls(spark.createDataFrame(hosts * 20, "text string, accepted boolean"))
    asked = spark.createDataFrame([("www.kasino-wins.example",), ("gardens.example",), ("",)], "text string")
    assert [r.score >= model.cut for r in score_urls(asked, model).collect()] == [False, True, True]


def test_url_scores_equal_plain_counts_of_many_contexts(spark):
    # Made-up texts of random letters, with more contexts than 100,000.
    rng = random.Random(3)
    texts = [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30)), i % 3 > 0) for i in range(5000)]
    pairs, contexts = Counter(), Counter()
    for text, accepted in texts:
        padded = "^" * 5 + text
        for i in range(5, len(padded)):
            for order in range(6):
                pairs[accepted, padded[i - order : i + 1]] += 1
                contexts[accepted, padded[i - order : i]] += 1

    def chance(accepted, padded, i):
        found = 1 / 256
        for order in range(6):
            found = (pairs[accepted, padded[i - order : i + 1]] + 8 * found) / (contexts[accepted, padded[i - order : i]] + 8)
        return found

    asked = [text for text, _ in texts[:20]] + ["abc", "zzzzzzzzzz"]
    expected = {}
    for text in asked:
        places = range(5, 5 + len(text))
        ratios = [math.log(chance(True, "^" * 5 + text, i) / chance(False, "^" * 5 + text, i)) for i in places]
        expected[text] = sum(ratios) / len(text)
    model = fit_urls(spark.createDataFrame(texts, "text string, accepted boolean"))
    found = score_urls(spark.createDataFrame([(text,) for text in asked], "text string"), model).collect()
    assert {r.text: r.score for r in found} == pytest.approx(expected, abs=1e-6)


def test_vector_searches(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(600, 16)) * rng.uniform(0.1, 3, size=(600, 1))
    rows[100:140] = rows[100]
    vectors = [(i, row.tolist()) for i, row in enumerate(rows)]
    odd = [(1000, None), (1020, [1.0] * 15 + [None]), (1040, [float("nan")] * 16), (1060, [float("inf")] * 16), (1080, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = exact_top_k(frame, "vec_id % 20 = 0", k=20, scale=64).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * rows)
    expected = []
    for query in range(0, 600, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(order, start=1)]
    assert [tuple(r) for r in found] == expected

    near = permutation_search(frame, "vec_id % 20 = 0", k=20).collect()
    products = rows @ rows.T
    np.fill_diagonal(products, -np.inf)
    least = np.sort(products, axis=1)[:, -20]
    assert len(near) == 600
    assert np.mean([r.score >= least[r.query_id] - 1e-9 for r in near]) >= 0.9
    assert permutation_search(frame.limit(0), "true").count() == 0
    assert exact_top_k(frame.limit(0), "true").count() == 0


def test_permutation_search_finds_most_neighbours_among_2000_vectors(spark):
    rows = np.random.default_rng(3).normal(size=(2000, 64))
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    products = rows @ rows.T
    np.fill_diagonal(products, -np.inf)
    least = np.sort(products, axis=1)[:, -20]
    near = permutation_search(frame, "vec_id % 20 = 0", k=20).collect()
    assert np.mean([r.score >= least[r.query_id] - 1e-9 for r in near]) >= 0.9


def test_searches_over_many_blocks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 40)
    monkeypatch.setattr(vectors, "AT_ONCE", 7)
    rng = np.random.default_rng(5)
    rows = np.round(rng.normal(size=(500, 8)) * rng.uniform(0.1, 9, size=(500, 1)), 1)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    whole = np.floor(64 * rows)
    expected = []
    for query in range(0, 500, 5):
        scores = whole @ whole[query]
        expected += [(query, i, scores[i]) for i in [i for i in np.lexsort((np.arange(500), -scores)) if i != query][:6]]
    found = exact_top_k(frame, "vec_id % 5 = 0", k=6, scale=64).orderBy("query_id", "rank")
    assert [(r.query_id, r.vec_id, r.score) for r in found.collect()] == expected
    # With every vector reranked, the permutation index is exact as well.
    near = permutation_search(frame, "vec_id % 5 = 0", k=6, reranked=1.0).collect()
    least = {query: np.sort(np.delete(rows @ rows[query], query))[-6] for query in range(0, 500, 5)}
    assert len(near) == 600 and all(r.score >= least[r.query_id] - 1e-9 for r in near)
