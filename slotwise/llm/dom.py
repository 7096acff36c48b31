"""Block elements of a web page as a tree, with the text blocks they hold."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that begin a new block of text.
BLOCK_TAGS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())

# Elements whose text a reader never sees as text of the page.
HIDDEN_TAGS = set("script style noscript template title textarea select button svg iframe object canvas audio video".split())

# Hidden elements that hold no blocks of text, and what therefore shows that an end tag is missing.
_NO_BLOCKS = {"button", "select", "title", "textarea"}
_TEXT_BLOCKS = set("article blockquote h1 h2 h3 h4 h5 h6 main ol p pre section table ul".split())

# Elements that never have an end tag.
_VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())

# Elements without an end tag, and what ends them: a new element of the same set, looked for up to a boundary.
_ENDED_BY_LIKE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Node:
    """A block element; counts cover its whole subtree once `finish` has run."""

    __slots__ = ("tag", "tokens", "parent", "depth", "children", "place", "chars", "linked", "tags", "paragraphs")

    def __init__(self, tag: str, tokens: list[str], parent: int, depth: int, place: int):
        self.tag, self.tokens, self.parent, self.depth, self.place = tag, tokens, parent, depth, place
        self.children = self.chars = self.linked = self.paragraphs = 0
        self.tags = 1


class Page(HTMLParser):
    """`nodes` in page order (parents first; the root is node 0) and `blocks` as (node, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks = [Node("root", [], -1, 0, 0)], []
        self.open, self.text = [0], []
        self.hidden, self.link = [], False  # open elements from the outermost hidden one on
        self.feed(html)
        self.close()
        self._flush()
        for node in reversed(self.nodes[1:]):
            above = self.nodes[node.parent]
            above.chars += node.chars
            above.linked += node.linked
            above.tags += node.tags
            above.paragraphs += node.paragraphs + (node.tag == "p")

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.open[-1], text))

    def _end(self, tags: set[str], boundary: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in boundary:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and self.hidden[0] in _NO_BLOCKS and tag in _TEXT_BLOCKS:
            self.hidden = []
        if self.hidden:
            if tag not in _VOID_TAGS:
                self.hidden.append(tag)
        elif tag in HIDDEN_TAGS:
            self.hidden = [tag]
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.text.append(" ")
        elif tag == "hr":
            self._flush()
        elif tag in BLOCK_TAGS or "-" in tag:
            self._flush()
            self._end({"p"}, BLOCK_TAGS - {"p"})
            if tag in _ENDED_BY_LIKE:
                self._end(*_ENDED_BY_LIKE[tag])
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role", "itemprop", "aria-label") and v)
            tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", f"{tag} {named}" if "-" in tag else named)
            parent = self.open[-1]
            above = self.nodes[parent]
            self.open.append(len(self.nodes))
            self.nodes.append(Node(tag, [t.lower() for t in tokens], parent, above.depth + 1, above.children))
            above.children += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
            return
        if self.hidden:  # an end tag from outside closes the hidden part with its parent
            if all(self.nodes[i].tag != tag for i in self.open):
                return
            self.hidden = []
        if tag == "a":
            self.link = False
        elif tag in BLOCK_TAGS or "-" in tag:
            self._flush()
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            node, n = self.nodes[self.open[-1]], len(data.strip())
            node.chars += n
            node.linked += n * self.link
