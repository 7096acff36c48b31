"""URL rules against a direct reading of the rules, and main text on pages the trees have not seen."""

from __future__ import annotations

import random
import re

import numpy as np

from slotwise.llm import main_text, url_rules
from slotwise.llm.dom import Page

RULES = [("org", "/", "allow"), ("a.org", "/es/", "block"), ("a.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("b.com", "", "block")]
URLS = ["http://a.org/es/x", "https://w.a.org/en/12?q#f", "http://A.ORG/es/", "http://xa.org/es/", "http://a.org", "x", None, "", "http://b.com",
        "http://c.b.com/fr/1", "http://b.com.org/#/es/", "ftp://u:p@a.org:80/es/", "http://a.org?x=/es/", "a://b://a.org/", "http://a.org//es/",
        "http://é.com/fr/ü", "http://" + "s." * 60 + "com/fr/" + "p" * 5000, "http://" + "s." * 40_000 + "a.org/es/"]


def slow_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    rows = sorted(url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES)).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [slow_verdict(u) for u in URLS * 2]
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, RULES)).count() == 0


def test_trees_on_unseen_layouts():
    rng, trees = random.Random(99), main_text.train_trees()
    right = []
    for _ in range(200):
        layout = main_text._Layout(rng)
        page = Page("".join(layout.parts))
        kept = main_text.choose_nodes(page, trees.score(np.array(main_text.node_features(page), float)))
        roles = [True, *layout.roles[1:]]
        right += [kept[node] == roles[node] for node, _ in page.blocks]
    assert np.mean(right) >= 0.97


# A made-up page with the parts that usually surround an article.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body>
<div id="cookie-notice">We use cookies <button>OK</button></div><header class="site-header"><a href="/">Logo</a></header>
<nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav>
<div class="content"><h1>The  headline &amp; more</h1><p>First <b>paragraph<br>of text, which tells the story at some length &lt;here&gt;.
<p>Second&nbsp;paragraph with <a href="#">a link</a> and enough words to read like an article.</p>
<div class="advert">Buy now</div><ul><li>Point one of the story<li>Point two of the story</ul><script>var t="</p>";</script>
<p>Third paragraph closes the article with a few more words.</p></div>
<aside class="sidebar"><p>Popular stories this week</p></aside><section id="comments"><h3>Comments</h3><p>Reader says that this was a nice story to read.</p>
<form><label>Name</label><textarea>x</textarea></form></section><footer>&copy; 2025 Somebody</footer></body></html>"""


def test_page_with_all_parts(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>"), (5, "<div>" * 3000 + "deep"), (6, PAGE)]
    got = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1].text == "\n\n".join([
        "The headline & more", "First paragraph of text, which tells the story at some length <here>.",
        "Second paragraph with a link and enough words to read like an article.", "Point one of the story", "Point two of the story",
        "Third paragraph closes the article with a few more words."])
    assert got[6].text == got[1].text and got[2].text == got[3].text == ""


# Made-up pages whose text was marked by hand: unclosed, nested and self-closed hidden parts.
STORY = "The harbour opened again on Monday after three weeks of repairs to its northern wall."
HIDDEN_PARTS = [
    f"<article><h1>Harbour</h1><p>{STORY} <button>Share</p><p>{STORY}</p></article>",
    f"<article><h1>Harbour</h1><button>Share<p>{STORY}</p><p>{STORY}</p></article>",
    f"<article><h1>Harbour</h1><div><button><div>Share</div> now</button></div><p>{STORY}</p><p>{STORY}</p></article>",
    f"<article><h1>Harbour</h1><div><svg><g><svg><text>a</text></svg><text>b</text></g></svg></div><p>{STORY}</p><p>{STORY}</p></article>",
    f"<article><h1>Harbour</h1><div><video><source src=x><p>Too old</p></div><p>{STORY}</p><p>{STORY}</p></article>",
    f"<article><h1>Harbour</h1><p>{STORY}</p><select><option>One<option>Two</select><svg/><p>{STORY}</p></article>",
    f"<article><h1>Harbour</h1><p>{STORY}</p><div><noscript></b><img src=x>Turn it on</noscript></div><p>{STORY}</p></article>",
]


def test_hidden_parts_end_with_their_parent():
    for text in main_text.main_texts(HIDDEN_PARTS, main_text.train_trees()):
        assert text == f"Harbour\n\n{STORY}\n\n{STORY}"
