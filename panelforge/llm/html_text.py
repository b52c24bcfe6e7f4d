"""The main text of web pages, by a graphical model over the tree of their elements.

Each block element is a node that is either content or not. What a node looks like (its tag, words
in its class and id, the length of its own text, the share of that text in links) speaks for one
or the other, and a potential ties each node to its parent. Messages pass once from the leaves to
the root and once back, which gives each node's exact chance to be content. All potentials are
counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.labelled_pages import LABELLED_PAGES

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: In a tag: its end, or the beginning of a quoted value. A quote elsewhere is a character like any other.
_IN_TAG = re.compile(r""">|=\s*(["'])""")
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_KEEP = re.compile(r'data-keep="([01])"')
_WORD = re.compile(r"[a-z]+")
#: HTML's white space characters.
_BLANKS = re.compile(r"[ \t\n\f\r]+")

#: Elements without tags inside, which run to their end tag or else to the end of the page; never text of the page.
_RAW = {"script", "style", "title", "textarea", "iframe"}
#: Other elements whose content is never text of the page. Without an end tag they end at the next of ``_BLOCKS``.
_SILENT = {"noscript", "template", "select", "button", "svg", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stay within a line of text and are no nodes of their own.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that end when one of the named ones begins beside them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements that divide a page; one of these differs from its parent more often than, say, a paragraph does.
_PARTS = {"article", "aside", "div", "footer", "form", "header", "main", "nav", "section"}
#: Elements that end a silent one without an end tag.
_BLOCKS = _PARTS | {"address", "blockquote", "body", "dd", "details", "dl", "dt", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li",
                    "ol", "p", "pre", "table", "tbody", "td", "th", "tr", "ul"}
#: Paragraphs side by side look alike, so each one's looks count for less than a part's.
_TEXT_WEIGHT = 0.4
#: Added to each count, so that what the labelled pages lack stays possible.
_RARE = 0.05


class Node:
    __slots__ = ("tag", "parent", "names", "keep", "text", "linked")

    def __init__(self, tag: str, parent: int, attributes: str, keep: str | None):
        self.tag, self.parent, self.text, self.linked = tag, parent, 0, 0
        self.names = {w for x in _NAMES.findall(attributes) for w in _WORD.findall(x.lower())} if attributes else ()
        self.keep = m[1] if keep is not None and (m := _KEEP.search(attributes)) else keep


class Tag(NamedTuple):
    """A tag, or (without a name) another piece of markup, from ``start`` to ``end``."""

    start: int
    end: int
    closing: bool = False
    name: str = ""
    attributes: str = ""


class Markup:
    """Reads a page's markup from front to back, so that broken pages take no longer than good ones.

    As in browsers, a piece of markup that never ends runs to the end of the page. A quoted value
    that never ends is taken as one without quotes.
    """

    def __init__(self, page: str):
        self.page, self.unclosed = page, set()

    def _past(self, what: str, at: int) -> int:
        found = self.page.find(what, at)
        return len(self.page) if found < 0 else found + len(what)

    def next(self, at: int) -> Tag | None:
        """The next piece of markup from ``at`` on."""
        if not (begin := _MARKUP.search(self.page, at)):
            return None
        comment, closing, name = begin.groups()
        if not name:
            return Tag(begin.start(), self._past("-->" if comment else ">", begin.end()))
        at = begin.end()
        while found := _IN_TAG.search(self.page, at):
            at, quote = found.end(), found[1]
            if not quote:
                return Tag(begin.start(), at, bool(closing), name.lower(), self.page[begin.end() : at - 1])
            if quote not in self.unclosed:
                end = self.page.find(quote, at)
                at = end + 1 if end >= 0 else at
                if end < 0:
                    self.unclosed.add(quote)
        return Tag(begin.start(), len(self.page))

    def after_raw(self, name: str, at: int) -> int:
        """Where an element without tags inside ends: past its end tag, or at the end of the page."""
        end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(self.page, at)
        return self._past(">", end.end()) if end else len(self.page)


def _silent_ends(markup: Markup) -> dict[int, int]:
    """From the end of each silent element's start tag to that of its end tag, if it has one within its parent."""
    ends, opened, counts, at = {}, [], Counter(), 0
    while found := markup.next(at):
        _, at, closing, tag, attributes = found
        if not tag or tag in _INLINE or tag in _VOID:
            continue
        if closing:
            if counts[tag]:
                last = None
                while last != tag:
                    last, begin = opened.pop()
                    counts[last] -= 1
                if tag in _SILENT:
                    ends[begin] = at
        elif tag in _RAW:
            at = at if attributes.endswith("/") else markup.after_raw(tag, at)
        elif tag not in _SILENT or not attributes.endswith("/"):
            opened.append((tag, at))
            counts[tag] += 1
    return ends


def parse(page: str, labelled: bool = False) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its runs of text with their elements."""
    nodes, blocks = [Node("html", -1, "", "0" if labelled else None)], []
    stack, run, in_link, at = [0], [], 0, 0
    ends, silent = None, False
    markup, open_tags = Markup(page), Counter()

    def close() -> None:
        if run:
            if text := _BLANKS.sub(" ", "".join(run)).strip():
                blocks.append((stack[-1], text))
            run.clear()

    def add(part: str) -> None:
        if part and not silent:
            part = html.unescape(part) if "&" in part else part
            run.append(part)
            size = len(part) if not part.isspace() else 0
            nodes[stack[-1]].text += size
            if in_link:
                nodes[stack[-1]].linked += size

    def leave(depth: int) -> None:
        for node in stack[depth:]:
            open_tags[nodes[node].tag] -= 1
        del stack[depth:]

    while found := markup.next(at):
        add(page[at : found.start])
        _, at, closing, tag, attributes = found
        if not tag:
            continue
        if tag == "br":
            run.append(" ")
        elif tag == "a":
            in_link = 0 if closing else 1
        elif tag in _RAW:
            if not closing and not attributes.endswith("/"):
                at = markup.after_raw(tag, at)
        elif tag in _SILENT:
            if closing:
                silent = False
            elif not attributes.endswith("/"):
                ends = _silent_ends(markup) if ends is None else ends
                silent = silent or at not in ends
                at = ends.get(at, at)
        elif silent and tag not in _BLOCKS and not (closing and open_tags[tag]):
            continue
        elif tag not in _INLINE:
            silent = False
            close()
            in_link = 0
            if closing:
                if open_tags[tag]:
                    leave(next(k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]].tag == tag))
            elif tag not in _VOID and tag not in ("html", "body"):
                if nodes[stack[-1]].tag == "p" or nodes[stack[-1]].tag in _ENDS.get(tag, ()):
                    leave(-1)
                nodes.append(Node(tag, stack[-1], attributes, nodes[stack[-1]].keep))
                stack.append(len(nodes) - 1)
                open_tags[tag] += 1
            elif tag == "body" and labelled and (m := _KEEP.search(attributes)):
                nodes[0].keep = m[1]
    add(page[at:])
    close()
    return nodes, blocks


def looks(node: Node) -> Iterator[str]:
    """What can be seen of a node, apart from where it is."""
    yield f"tag {node.tag}"
    for name in node.names:
        yield f"name {name}"
    if node.text:
        yield f"length {min(int(math.log2(node.text)) // 2, 4)}"
        yield f"links {math.ceil(3 * node.linked / node.text)}"


class Model:
    """Log potentials: of what nodes look like, of parent and child, and of the root."""

    def __init__(self, pages: Iterable[str]):
        seen = {"0": Counter(), "1": Counter()}
        pairs, roots, totals = Counter(), Counter(), Counter()
        for page in pages:
            nodes, _ = parse(page, labelled=True)
            roots[nodes[0].keep] += 1
            for node in nodes[1:]:
                totals[node.keep] += 1
                pairs[node.tag in _PARTS, nodes[node.parent].keep, node.keep] += 1
                seen[node.keep].update(looks(node))
        self.looks = {x: math.log((seen["1"][x] + _RARE) / (totals["1"] + 1)) - math.log((seen["0"][x] + _RARE) / (totals["0"] + 1))
                      for x in seen["0"] | seen["1"]}
        share = lambda part, a, b: (pairs[part, a, b] + _RARE) / (pairs[part, a, "0"] + pairs[part, a, "1"] + 2 * _RARE)
        self.edge = [[[share(part, a, b) for b in "01"] for a in "01"] for part in (False, True)]
        self.root = (roots["1"] + 0.5) / (roots["0"] + roots["1"] + 1)

    def chances(self, nodes: list[Node]) -> list[float]:
        """Each node's chance to be content, given the whole page (sum-product on the tree)."""
        edges = [self.edge[n.tag in _PARTS] for n in nodes]
        weigh = lambda n: sum(self.looks.get(x, 0.0) for x in looks(n)) * (1 if n.tag in _PARTS else _TEXT_WEIGHT)
        own = [math.exp(min(30.0, max(-30.0, weigh(n)))) for n in nodes]
        # Only the ratio of a message's two values matters: content to other.
        up, down = own[:], [1.0] * len(nodes)
        sent = [1.0] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            (e00, e01), (e10, e11) = edges[k]
            sent[k] = (e10 + e11 * up[k]) / (e00 + e01 * up[k])
            parent = nodes[k].parent
            up[parent] = min(1e100, max(1e-100, up[parent] * sent[k]))
        down[0] = self.root / (1 - self.root)
        for k in range(1, len(nodes)):
            parent = nodes[k].parent
            (e00, e01), (e10, e11) = edges[k]
            rest = min(1e100, max(1e-100, down[parent] * up[parent] / sent[k]))
            down[k] = (e01 + e11 * rest) / (e00 + e10 * rest)
        return [1 - 1 / (1 + a * b) for a, b in zip(up, down, strict=True)]


def main_text(page: str, model: Model) -> str:
    """The text blocks of a page that are more likely content than not, joined by blanks."""
    nodes, blocks = parse(page)
    chances = model.chances(nodes)
    return " ".join(text for node, text in blocks if chances[node] > 0.5)


def extract(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    The model learns from ``labelled`` pages, a few dozen at most; by default from those of this
    package. A null page, and one without an article, has an empty text. Other columns are not
    looked at; repeated rows are kept.
    """
    model = Model(labelled or LABELLED_PAGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, model) if page else "" for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
