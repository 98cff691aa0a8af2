"""Main text of pages with known articles."""

from __future__ import annotations

import html
import os
import re

import numpy as np
import pytest

from statpanel.llm.main_text import extract_main_text, main_blocks, train_page_model
from statpanel.llm.pages import labelled_pages, read_blocks


@pytest.fixture(scope="module")
def model():
    return train_page_model()


def test_held_out_layouts(model):
    pages = list(labelled_pages(300, seed=9))
    found = main_blocks(model, [[b for b, _ in page] for page in pages])
    exact = np.mean([f == [b.text for b, y in page if y] for f, page in zip(found, pages, strict=True)])
    print("pages without any wrong block", exact)
    assert exact > 0.8


# Made-up pages for the test.
LONG = "This sentence stands for a paragraph of an article that goes on for a while. " * 3
PAGES = [
    (
        "<header><h1>Site</h1><nav><a href=/>Home</a></nav></header><div id=cookie-banner>We use cookies.</div>"
        f"<main><article><h1>Title &amp; more</h1><p>{LONG}<p>Short.<p>a<b>b</b>c&nbsp;d<br>e"
        "<form>Mail: <input><button>Go</button></form></article></main>"
        f"<section class='comments'><p>{LONG}</p></section><aside>Read more</aside><footer>(c) 2020</footer>",
        f"Title & more {LONG.strip()} Short. abc d e",
    ),
    (f"<div class='post'><h2>One</h2><p>{LONG}</p><script>if (a < b) '<p>no</p>'</script><ul><li>first<li>second</ul>"
     f"<div class='share'><a>Share</a></div></div><div class='sidebar'><p>{LONG}</p></div>", f"One {LONG.strip()} first second"),
    ("", ""),
    (None, ""),
    ("<p", ""),
    ("<nav><a>x</a></nav>", ""),
]


def test_small_pages(spark, model):
    frame = spark.createDataFrame([(k, "u", h, 1) for k, (h, _) in enumerate(PAGES)], "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(frame, model).collect()}
    assert got == {k: text for k, (_, text) in enumerate(PAGES)}
    assert extract_main_text(frame.limit(0), model).count() == 0


def test_deep_and_long_pages(model):
    deep = "<div>" * 5000 + f"<p>{LONG}</p>"
    assert read_blocks(deep)[0].text == LONG.strip()
    many = "<article>" + f"<p>{LONG}</p>" * 20000 + "</article>"
    assert len(main_blocks(model, [read_blocks(many)])[0]) == 20000


def test_given_pages(spark, model, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    wrong = []
    for r in extract_main_text(pages, model, carry=("html",)).collect():
        article = re.search("<article>(.*?)(</article>|$)", r.html, re.S)[1]
        want = " ".join(html.unescape(re.sub("</?(b|i|a|em|strong|span)( [^>]*)?>", "", article) and re.sub("<[^>]*>", " ", re.sub("</?(b|i|a|em|strong|span)( [^>]*)?>", "", article))).split())
        if r.text != want:
            wrong.append((r.text[:200], want[:200]))
    assert not wrong, (len(wrong), wrong[:3])


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<a href=/>", "<img src=x>", ""])
def test_head_without_end_tag(start):
    # Made-up page for the test.
    head = "<html><head><meta charset=utf-8><title>Name</title><style>p {}</style><script>no</script>\n"
    assert [b.text for b in read_blocks(f"{head}{start}All of it.")] == ["All of it."]


def test_formulas_are_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1 in source</annotation></semantics></math>"
    assert [b.text for b in read_blocks(f"<p>We know that {formula} holds.</p>")] == ["We know that x=1 holds."]
