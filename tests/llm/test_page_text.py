"""Main text of small made-up pages, by site templates and by tags and class names."""

from __future__ import annotations

import re

import pytest

from kerbside.llm.page_text import extract_text

from .rows import prose

SCHEMA = "page_id long, url string, html string, host string, templates string"


def texts(spark, pages):
    rows = extract_text(spark.createDataFrame([(i, *page, "x", "x") for i, page in enumerate(pages)], SCHEMA)).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in rows)
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_recurring_elements_of_a_host_are_deleted(spark, monkeypatch, most):
    """The frames have neither telling tags nor class names; only their repetition gives them away."""
    monkeypatch.setattr("kerbside.llm.page_text.BROADCAST_ROWS", most)
    page = lambda host, i: (f"http://{host}/{i}", f"<body><div>Home <i>of</i> {host}</div><div><p>{prose(i, 8)}</p>"
                            f"<p>Quoted {i % 10}.</p></div><ul><li>One<li>Two</ul></body>")
    pages = [page("a.example", i) for i in range(200)] + [page("b.example", i) for i in range(2)]
    found = texts(spark, pages + pages[:30])
    assert found[:200] == [prose(i, 8) for i in range(200)] and found[202:] == found[:30]
    assert found[200:202] == [f"Home of b.example\n\n{prose(i, 8)}\n\nQuoted {i}.\n\nOne\n\nTwo" for i in range(2)]


def test_articles_keep_what_other_pages_quote(spark):
    html = "<article><h1>{0}</h1><p>Often quoted.</p><div>Read more on this site</div><p>{0} ends</article>"
    found = texts(spark, [("http://a.example/", html.format(prose(i, 3))) for i in range(12)])
    assert found == [f"{prose(i, 3)}\n\nOften quoted.\n\n{prose(i, 3)} ends" for i in range(12)]


def test_rules_take_out_what_does_not_recur(spark):
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><header>No</header>
    <nav><ul><li><a href="/">No</a></ul></nav><form><div class="content no-ads"><!-- no --><div class="ad-slot">No</div>
    <article class="post"><header><h1 id="search-results">A &amp; b&amp</h1></header><p><b>One<br>two &lt;p&gt; <i>th</i>ree&nbsp;&#8364;
    <p>four <script>var no = "</p>";</script>five<table><tr><td>six<td>seven</table><section id="related-work">eight</section>
    <div class="cookieNotice">No</div><div id="comments"><p>No</div><aside>No</aside></article><article class="comment">No</article>
    </div></form><footer>No</footer><p>No"""
    assert texts(spark, [("http://a.example/", html)]) == [
        "A & b&\n\nOne two <p> three €\n\nfour five\n\nsix\n\nseven\n\neight"]


def test_odd_pages(spark):
    odd = [None, "", "plain  text &am", "</p></div>x</article>", "<p>cut <b", "<div>" * 5000 + "deep", "<article></article>",
           "<p>" + "long " * 60_000, "<script>never closed", "<main>y</main>z"]
    expected = ["", "", "plain text &am", "x", "cut", "deep", "", ("long " * 60_000).strip(), "", "y"]
    for url in (None, "no scheme", "http://a.example/"):
        assert texts(spark, [(url, html) for html in odd]) == expected
    assert texts(spark, []) == []


def test_articles_of_the_sample_pages(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    plain = lambda html: " ".join(re.sub("<[^>]*>", " ", html).split())
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        assert plain(article).replace("&amp;", "&").replace("&quot;", '"').replace("&amp", "&") == " ".join(found[r.page_id].split())
