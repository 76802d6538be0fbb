"""Embedding links, URL rules and page text on small made-up rows."""

import time

import numpy as np
import pytest

from marketfin.llm import embedding_dedup
from marketfin.llm.embedding_dedup import cap_code, cap_filters, linked_vectors, product_codes
from marketfin.llm.page_text import common_lines, extract_text, page_blocks
from marketfin.llm.url_filter import judge_urls


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((60, 32))
    x = np.concatenate([centres, centres[:30] + 0.2 * random.standard_normal((30, 32)), centres[:1], centres[:1]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [None] * 32), (204, []), (205, [1.0]), (206, [3.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == reach.argmax(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(200, 205))
    assert got[206]["component_id"] == 205 and not got[206]["kept"]


@pytest.mark.parametrize("vectors", [80_000, 5_000_000, 100_000_000])
def test_pairs_at_the_threshold_share_filters_at_any_table_size(vectors):
    random = np.random.default_rng(7)
    codewords, edge = cap_code(vectors, 0.95, 64)
    codes = product_codes(64, codewords)
    shared = []
    for _ in range(60):
        a, b = np.linalg.qr(random.standard_normal((64, 2)))[0].T
        near = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * b
        shared.append(len(np.intersect1d(cap_filters(a, codes, edge), cap_filters(near, codes, edge))))
    assert min(shared) > 0 and 22 < np.mean(shared) < 35


def test_filter_sizes_are_not_forced_into_a_broadcast(spark, monkeypatch):
    plans, deal = [], embedding_dedup.work_units

    def watched(*args, **named):
        units = deal(*args, **named)
        plans.append(units._jdf.queryExecution().optimizedPlan().toString())
        return units

    monkeypatch.setattr(embedding_dedup, "work_units", watched)
    linked_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<double>"))
    assert len(plans) == 1 and "Join" in plans[0] and "strategy=broadcast" not in plans[0]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "/x/", "allow"), ("b", "/x/y", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://WWW.example.net/en/1?q", "http://example.net/fr/", "https://net", "x://a.b/x/y", "x://c.b/x/yz#t", "no scheme", None, "http://notnet.org/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {0: ("www.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/fr/", "net/", "block"),
                   2: ("net", "", None, "allow"), 3: ("a.b", "/x/y", "a.b/x/", "allow"), 4: ("c.b", "/x/yz", "b/x/y", "block"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("notnet.org", "/", None, "allow")}
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_page_text(spark):
    article = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><li>Menu</li></nav><div class='ad'>Buy</div>"
               "<article><h1>A &amp; B</h1><p>One <b>bold</b>\n text<p>Two<div class=comments>me too</div></article><footer>F</footer></body>")
    plain = "<div>Site name</div><p>{}</p><div>All rights</div>"
    rows = [(1, "http://h/a", article), (2, "http://p/1", plain.format("first story")), (3, "http://p/2", plain.format("second story")),
            (4, None, None), (5, "http://q/", ""), (6, "http://q/x", "<p>cut off<sp")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "A & B\nOne bold text\nTwo" and (got[4], got[5], got[6]) == ("", "", "cut off")
    assert "first story" in got[2] and "second story" in got[3]


def test_every_page_sees_its_neighbours(spark):
    """Three pages a host, so that parts of about ten pages end inside hosts."""
    rows = [(i, f"http://h{i // 3:03}.org/{i}", f"<p>Menu {i // 3}</p><p>Story {i}</p><p>Imprint {i // 3}</p>") for i in range(150)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [(i, f"Story {i}") for i in range(150)]


def test_articles_are_compared_too(spark):
    """No name or element tells the repeated notice from the article around it; only the other page does."""
    page = ("<nav><li>Home</li></nav><article><h1>Report {0}</h1><div class=x7>Sign up for our letter</div><p>As always.</p>"
            "<div>Story {0}</div></article><footer>Imprint</footer>")
    rows = [(i, f"http://h.org/{i}", page.format(i)) for i in range(3)]
    rows += [(i, "http://copies.org/1", page.format(9)) for i in (10, 11, 12)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == ({i: f"Report {i}\nAs always.\nStory {i}" for i in range(3)}
                   | {i: "Report 9\nSign up for our letter\nAs always.\nStory 9" for i in (10, 11, 12)})


def test_names_never_set_the_article_apart():
    story = "<article><p>Story</p><p class='share-price'>Price</p><section id=related-work>Work</section></article>"
    for frame in ("<body class='no-sidebar'>{}</body>", "<body class=sidebar>{}</body>", "<div class='has-comments'>{}</div>",
                  "<div class='menu'><div>{}</div></div>"):
        assert page_blocks(frame.format(story)) == (["Story", "Price", "Work"], [])
    extras = "<div class=related><article>Teaser</article></div>"
    assert page_blocks(extras + story + extras)[0] == ["Story", "Price", "Work"]
    assert page_blocks("<article>Story<div class='wide comments'>Me <article>too</article></div><p>End</article>")[0] == ["Story", "End"]
    assert page_blocks("<div class='site_footer'>F</div><p>Text") == ([], ["Text"])


def test_common_lines_are_a_longest_subsequence():
    assert common_lines(list("abcbdab"), list("bdcaba")) and len(common_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert common_lines([], ["a"]) == set()


def test_common_lines_of_random_and_repetitive_pages():
    random = np.random.default_rng(5)
    for _ in range(300):
        a, b = ([str(x) for x in random.integers(0, 4, random.integers(0, 12))] for _ in range(2))
        lengths = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1, j + 1] = lengths[i, j] + 1 if x == y else max(lengths[i, j + 1], lengths[i + 1, j])
        shared = sorted(common_lines(a, b))
        rest = iter(b)
        assert len(shared) == lengths[-1, -1] and all(a[i] in rest for i in shared)
    start = time.perf_counter()
    assert len(common_lines(["a", *["0"] * 6000, "b"], ["c", *["0"] * 5000, "d"])) == 5000
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("piece", ["<a b ", '<a b "', "<a ' ", "<!x ", "<a \"'"])
def test_broken_markup_is_read_in_linear_time(piece):
    start = time.perf_counter()
    page_blocks(piece * 300_000 + '">')
    assert time.perf_counter() - start < 10


def test_comment_and_advert_boxes_go():
    boxes = "".join(f'<div class="{name}"><p>not the page\'s own</p></div>' for name in (
        "comment-section", "comments-section", "user-comments", "ad-wrapper", "adsbygoogle"))
    page = f'<body class="has-comments no-sidebar"><article><p title="a > b">First.</p>{boxes}<p>Last.</p></article></body>'
    assert page_blocks(page)[0] == ["First.", "Last."]
