"""The main text of web pages: boosted trees judge the page's elements, the tree decides as a whole.

Each block element is described by its tag, the words in its attributes, text and link density of its
subtree, depth and siblings. Boosted trees give the odds that it holds main text. The final choice is the
most likely one in which nothing inside a dropped element is kept. The trees learn from page layouts
composed here, in which every part's role is known.
"""

from __future__ import annotations

import functools
import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotwise.llm import boosting
from slotwise.llm.common import slices, with_fields
from slotwise.llm.dom import Page

# Words in class names, ids and roles that mark parts around an article.
AROUND = set(
    "ad ads advert advertisement advertising alert author banner bio breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright discussion disqus feedback footer form gdpr header links login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup popular privacy promo promoted recommended related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toc toolbar topbar trending widget".split())

# Words that mark the article itself.
MAIN = set("article articlebody blog body content entry main post story text".split())

AROUND_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog", "fieldset"}
MAIN_TAGS = {"article", "main"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}
LAYOUTS = 700


def node_features(page: Page) -> list[list[float]]:
    """One row of numbers per element."""
    rows: list[list[float]] = []
    whole = max(page.nodes[0].chars, 1)
    for node in page.nodes:
        above = page.nodes[max(node.parent, 0)]
        inherited = rows[node.parent] if node.parent >= 0 else [0.0] * 8
        around = sum(t in AROUND for t in node.tokens)
        main = sum(t in MAIN for t in node.tokens)
        chars = max(node.chars, 1)
        rows.append([
            node.tag in AROUND_TAGS, node.tag in MAIN_TAGS, around, main,
            max(inherited[0], inherited[4]), max(inherited[1], inherited[5]),
            inherited[2] + inherited[6], inherited[3] + inherited[7],
            node.tag in TEXT_TAGS, node.tag in ("li", "ul", "ol"), math.log1p(node.chars), node.linked / chars,
            node.chars / node.tags, node.chars / whole, node.chars / max(above.chars, 1), node.paragraphs,
            node.depth, above.children, node.place / max(above.children, 1)])
    return rows


def choose_nodes(page: Page, odds: np.ndarray) -> list[bool]:
    """The most likely choice of elements in which every kept one lies in kept ones only.

    `odds` are log odds; against dropping a whole subtree, an element gains its own odds and the best of
    its children's.
    """
    gain = odds.tolist()
    for i in range(len(gain) - 1, 0, -1):
        gain[page.nodes[i].parent] += max(gain[i], 0.0)
    kept = [True]
    for node, value in zip(page.nodes[1:], gain[1:]):
        kept.append(value > 0 and kept[node.parent])
    return kept


def main_texts(pages: list[str | None], trees: boosting.Trees) -> list[str]:
    """Main text of each page: its blocks in page order, with an empty line between; empty if there is none."""
    parsed = [Page(html or "") for html in pages]
    odds = trees.score(np.array([row for page in parsed for row in node_features(page)], float))
    texts, at = [], 0
    for page in parsed:
        kept = choose_nodes(page, odds[at:at + len(page.nodes)])
        at += len(page.nodes)
        texts.append("\n\n".join(text for node, text in page.blocks if kept[node]))
    return texts


class _Layout:
    """A made-up page; `roles` tells for each element, in page order, whether it holds main text."""

    def __init__(self, rng: random.Random):
        self.rng, self.parts, self.roles = rng, [], []
        self.named = rng.random() < 0.6  # pages that use semantic tags
        self.page()

    def words(self, low: int, high: int) -> str:
        return " ".join("w" * self.rng.randint(1, 9) for _ in range(self.rng.randint(low, high)))

    def element(self, tag: str, role: bool, body, name: str = "") -> None:
        self.roles.append(role)
        self.parts.append(f'<{tag} class="{name}">' if name else f"<{tag}>")
        body() if callable(body) else self.parts.append(body)
        self.parts.append(f"</{tag}>")

    def around(self, kind: str) -> None:
        """A menu, notice, advert, form, comment section or other part around the article."""
        rng = self.rng
        tags = {"nav": "nav", "menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "related": "aside", "form": "form"}
        tag = tags[kind] if kind in tags and (self.named or kind == "form") else rng.choice(["div", "div", "section"])
        semantic = tag not in ("div", "section")
        name = "" if semantic and rng.random() < 0.6 else rng.choice([kind, f"{kind} box", f"site-{kind}", f"{kind}-{rng.randint(1, 9)}"])

        def body() -> None:
            if kind in ("nav", "menu", "related", "share", "breadcrumb") or kind in ("sidebar", "footer") and rng.random() < 0.5:
                items = rng.randint(2, 12)
                self.element("ul", False, lambda: [self.element("li", False, f"<a href='#'>{self.words(1, 6)}</a>") for _ in range(items)])
            elif kind in ("comments", "comment") or rng.random() < 0.4:
                for _ in range(rng.randint(1, 6)):
                    self.element(rng.choice(["p", "div"]), False, self.words(3, 70))
            else:
                self.parts.append(self.words(2, 40))

        self.element(tag, False, body, name)

    def article(self) -> None:
        rng = self.rng
        if rng.random() < 0.9:
            heading = lambda: self.element("h1", True, self.words(2, 12))
            self.element("header", True, heading) if self.named and rng.random() < 0.2 else heading()
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
            pick = rng.random()
            if pick < 0.06:
                self.element("ul", True, lambda: [self.element("li", True, self.words(2, 25)) for _ in range(rng.randint(2, 6))])
            elif pick < 0.14:
                self.element(rng.choice(["h2", "h3"]), True, self.words(1, 8))
            elif pick < 0.18:
                self.element("blockquote", True, self.words(5, 50))
            elif pick < 0.26:
                self.around(rng.choice(["ad", "share", "related", "newsletter", "promo", "form"]))
            else:
                self.element("p", True, self.words(1, 9) if rng.random() < 0.2 else self.words(8, 120))

    def page(self) -> None:
        rng = self.rng
        some = lambda kinds, most: [self.around(k) for k in rng.sample(kinds, rng.randint(0, most))]
        name = rng.choice(["", "", "content", "post", "entry-content", "article-body", "main", "story text", "page", "col-8"])

        def middle() -> None:
            some(["breadcrumb", "ad", "sidebar", "notice"], 2)
            self.element(rng.choice(["article", "main"]) if self.named else "div", True, self.article, name)
            some(["comments", "sidebar", "related", "ad", "newsletter", "share", "author"], 4)

        def body() -> None:
            some(["cookie", "header", "nav", "menu", "banner", "ad", "search"], 5)
            self.element("div", True, middle, rng.choice(["", "wrapper", "container", "page"])) if rng.random() < 0.5 else middle()
            some(["comments", "footer", "copyright", "cookie", "popup", "form", "related"], 4)

        self.roles.append(True)
        self.element("body", True, body)


@functools.lru_cache(maxsize=1)
def train_trees(seed: int = 1) -> boosting.Trees:
    """Fit the trees on LAYOUTS made-up layouts; equal seeds give equal trees."""
    rng = random.Random(seed)
    rows, roles = [], []
    for _ in range(LAYOUTS):
        layout = _Layout(rng)
        rows += node_features(Page("".join(layout.parts)))
        roles += layout.roles
    return boosting.fit(np.array(rows, float), np.array(roles, float))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` by `text`, the page's main text, and keep all other columns.

    Null and empty pages have an empty text. Character references are decoded and white space within a
    block becomes one space. Repeated rows give repeated results.
    """
    trees = train_trees()
    kept = [c for c in pages.columns if c not in ("html", "text")]
    schema = with_fields(pages.select(*kept).schema, {"text": "string"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = main_texts(part.column("html").to_pylist(), trees)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*kept, "html").mapInArrow(run, schema)
