"""Vector search, near-duplicate vectors, URL rules and page texts; all rows are made up for the tests."""

import time

import numpy as np
import pytest

from feedrank.llm import main_text, near_vectors, top_products, url_rules

SCHEMA = "vec_id long, embedding array<float>, cell long, id string"


def vectors(spark, values):
    return spark.createDataFrame([(i, v, 0, "clash") for i, v in values], SCHEMA)


@pytest.fixture(scope="module")
def planted():
    """Random vectors with near copies, equal vectors, and rows that cannot be compared."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 12))
    x[200:400] = x[rng.integers(0, 40, 200)] + rng.normal(size=(200, 12)) * 0.12
    x[400:420] = x[5]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    return rows, [(1000, None), (1001, []), (1002, [0.0] * 12), (1003, [None] + [1.0] * 11), (1004, [float("nan")] * 12), (1005, [1.0, 2.0])]


def test_top_products_equal_brute_force(spark, planted, monkeypatch):
    monkeypatch.setattr(top_products, "SHARD", 150)
    rows, odd = planted
    every = vectors(spark, rows + odd)
    got = {}
    for r in top_products.top_products(every, every.where("vec_id % 50 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    x = np.floor(1024 * np.array([v for _, v in rows + [odd[2]]], np.float64))
    ids = np.array([i for i, _ in rows] + [1002])
    assert set(got) == {i for i in range(0, 600, 50)}
    for q, found in got.items():
        score = x @ x[q]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:7]
        assert found == [(n + 1, ids[i], int(score[i])) for n, i in enumerate(best)]


def test_top_products_of_repeated_ids_and_large_components(spark, monkeypatch):
    monkeypatch.setattr(top_products, "SHARD", 4)
    monkeypatch.setattr(top_products, "QUERIES", 2)
    values = [(1, [0.5, 0.0]), (1, [0.5, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [2.0, 5.0]), (4, [1e13, 0.0]), (5, [0.5, 0.0])]
    every = vectors(spark, values)
    got = {}
    for r in top_products.top_products(every, every.where("vec_id = 1"), k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r["rank"], set()).add((r["id"], r["score"]))
    large = int(np.float32(1e13)) * 1024
    assert got == {1: {(4, 512 * large), (3, 5 * 1024**2)}, 2: {(2, 3 * 512 * 1024), (2, 1024**2)}, 3: {(3, 1024**2), (4, 0)}}


@pytest.mark.parametrize("cell", [near_vectors.CELL, 40])
def test_near_duplicate_vectors_equal_brute_force(spark, planted, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    monkeypatch.setattr(near_vectors, "BLOCK", 64)
    rows, odd = planted
    got = {r["id"]: r for r in near_vectors.near_duplicate_vectors(vectors(spark, rows + odd)).collect()}
    x = np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], 10**6).min(1))
        if (new == root).all():
            break
        root = new
    assert linked.any() and len(got) == len(rows) + len(odd)
    for i in range(len(x)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (linked[i].sum(), root[i], root[i] == i)
    for i, _ in odd:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_near_duplicate_vectors_across_borders(spark, monkeypatch):
    """Long vectors that differ in two directions only, so that all cell borders lie across their differences."""
    monkeypatch.setattr(near_vectors, "CELL", 40)
    x = np.zeros((600, 64))
    angle = np.random.default_rng(3).uniform(0, 2 * np.pi, 600)
    x[:, 0], x[:, 1] = np.cos(angle), np.sin(angle)
    found = near_vectors.near_duplicate_vectors(vectors(spark, [(i, v.tolist()) for i, v in enumerate(x)]))
    got = {r["id"]: r["n_links"] for r in found.collect()}
    assert [got[i] for i in range(600)] == ((x @ x.T >= 0.95).sum(1) - 1).tolist()


def test_no_vectors(spark):
    none = vectors(spark, [])
    assert top_products.top_products(none, none).collect() == [] and near_vectors.near_duplicate_vectors(none).collect() == []


def test_url_rules(spark):
    urls = {1: "http://A.Example.ORG/es/1?x", 2: "https://example.org/en/12", 3: "http://example.org/en/2", 4: "http://x.com/de/1", 5: "http://com/fr/#a",
            6: "http://org", 7: None, 8: "no scheme", 9: "http://notexample.org/es/", 10: "http://x.net/de/7"}
    rows = [(i, u, "clash") for i, u in urls.items()] + [(100 + i, f"http://h{i % 5}.com/de/{i}", "clash") for i in range(50)] \
        + [(200 + i, f"http://h{i % 5}.com/fr/{i}", "clash") for i in range(50)] + [(1, urls[1], "clash")]
    got = {r["id"]: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, tokens string")).collect()}
    assert [got[i]["rule"] for i in range(1, 11)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", None, None, None, "org/", None]
    assert [got[i]["verdict"] for i in range(1, 6)] == ["block", "block", "allow", "block", "allow"]
    assert (got[1]["host"], got[1]["path"], got[7]["host"], got[8]["path"]) == ("a.example.org", "/es/1", "", "")
    assert got[10]["verdict"] == "block" and got[10]["confidence"] > 0.8  # learned from the blocked /de/ pages


def test_a_long_common_path_is_one_item(spark):
    """Forty tokens that always occur together have 2^40 subsets, all as frequent."""
    path = "/".join(f"part{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(40))
    rows = [(i, f"http://h{i % 7}.com/de/{path}/{i}") for i in range(60)] + [(100 + i, f"http://h{i % 7}.com/fr/{i}") for i in range(60)]
    rows += [(300, "http://a.net/x/partc/1"), (301, "http://a.net/fr/1"), (302, "http://a.net/none")]
    got = {r["id"]: r["verdict"] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[300], got[301], got[302]) == ("block", "allow", "allow") and len(got) == 123


def test_url_rules_without_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><ul><li><a href=/a>Menu</a></ul></nav>
<div class="ad">Buy this now, it is cheap.</div><article><h1>A &amp; B</h1><p>One <b>bold</b>
 word<br>here.<p>Two.</p><form>Name <input></form></article><section class="comments"><p>I liked this a lot.</p></section><footer>End</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<div>" * 3000, "x"), (1, PAGE, "x"), (None, "<p>Only text</p>", "x")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [(r["id"], r["text"]) for r in got] == [(1, "A & B\n\nOne bold word here.\n\nTwo."), (2, ""), (3, ""), (4, ""),
                                                   (1, "A & B\n\nOne bold word here.\n\nTwo."), (None, "Only text")]


@pytest.mark.parametrize("drawing", [
    '<svg class="icon"/>', "<svg />", "<svg hidden/>", "<svg class=icon/>", "<svg><path d='M0 0'>", "<svg><text>Hidden</text></svg>",
    "<svg><svg><text>Hidden</text></svg><text>Hidden</text></svg>", "<svg><foreignObject><p>Hidden</p></foreignObject><g/></svg>"])
def test_text_after_a_drawing(drawing):
    page = f"<body>{drawing}<article><h1>Title</h1><p>First.</p>{drawing}<p>Second.</p></article></body>"
    assert main_text.main_text(page, main_text.fit_pages()) == "Title\n\nFirst.\n\nSecond."


@pytest.mark.parametrize("broken", ["<a ", '<a "> "', "<!x", "<svg><a '", "<div>", "</script", "<!-- x -- "])
def test_time_grows_with_the_page(broken):
    """Half a megabyte of a mistake repeated, which a search from every tag to the page's end would take hours for."""
    started = time.process_time()
    main_text.read_page(broken * (500_000 // len(broken)) + "</x>" * 50_000)
    assert time.process_time() - started < 20


def test_text_around_broken_tags():
    model = main_text.fit_pages()
    assert main_text.main_text('<article><p>One <a title="x>two</a></p><p>Three</p></article>', model).endswith("Three")
    assert main_text.main_text("<article><p>One</p><p>Two</p><!-- <p>Three</p>", model) == "One\n\nTwo"


def test_message_passing_equals_enumeration():
    """Marginals of a small tree against the sum over all its states."""
    page, model = main_text.read_page("<article><p>One</p><div class=ad>Two</div></article>"), main_text.fit_pages()
    n, total, main = len(page.parents), 0.0, np.zeros(len(page.parents))
    for states in np.ndindex(*[2] * n):
        p = model.root if states[0] else 1 - model.root
        for i, s in enumerate(states):
            if s:
                p *= np.prod([model.ratios.get(f, 1.0) for f in page.features[i]])
            if i:
                up = model.stays_main if states[page.parents[i]] else model.turns_main
                p *= up if s else 1 - up
        total += p
        main += p * np.array(states)
    assert model.main_chances(page) == pytest.approx((main / total).tolist())
