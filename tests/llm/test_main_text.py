"""Main text of made-up pages, and cuts against every labelling of small networks."""

from __future__ import annotations

import itertools
import random

from notice_lake.llm.main_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li><li>News</ul></nav>
<div class="cookie-notice">We use cookies to make this page better for every reader of this site.</div>
<article class="post"><h1>A &amp; B</h1><p>First   <b>bold</b>\n paragraph.<p>Second&nbsp;one.<br>Same block.</p><p>Ok.</p>
<div class="ad-slot">Buy this now, it is a wonderful thing that everybody wants to have.</div>
<ul><li>Point one<li>Point two</ul><section id="comments"><p>I read this article and liked it a lot, thank you for it.</p></section></article>
<aside><p>Other stories that you may want to read after this one.</p></aside><form><label>Mail</label></form><footer>&copy; Site</footer></body></html>"""


def test_page():
    assert main_text(PAGE) == "A & B\nFirst bold paragraph.\nSecond one. Same block.\nOk.\nPoint one\nPoint two"


def test_page_without_telling_elements():
    body = "This is a long sentence of the story that holds enough words to count as prose for any reader. " * 2
    page = f"<div><a href=x>One</a> <a href=y>Two</a></div><div><p>{body}</p><p>Short.</p><p>{body}</p></div><div><a href=z>More</a></div>"
    assert main_text(page) == "\n".join([body.strip(), "Short.", body.strip()])


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(200):
        size = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(size)]
        edges = {(a, b): rng.uniform(0, 2) for a in range(size) for b in range(a + 1, size) if rng.random() < 0.5}

        def cost(labels, scores=scores, edges=edges):
            lost = sum(max(s, 0) if not keep else max(-s, 0) for s, keep in zip(scores, labels, strict=True))
            return lost + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        best = min(map(cost, itertools.product([False, True], repeat=size)))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-9


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "<"), (4, "<article>" + "<div>" * 3000 + "deep" + "</div>" * 10), (5, PAGE), (5, PAGE)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, html string, Text int")
    got = [(r.page_id, r.text) for r in extract_main_text(pages).orderBy("page_id").collect()]
    assert [text for _, text in got[:2]] == ["", ""] and got[3][1] == "deep" and got[4] == got[5] == (5, main_text(PAGE))
    assert extract_main_text(pages.limit(0)).count() == 0
