"""Visible text of web pages, laid out the way a browser would.

The page becomes a tree: tags left out by the author are implied (a new list item
closes the one before it, a block closes an open paragraph), and elements that a
browser does not show are skipped.  Rendering keeps blocks on lines of their own,
marks list items, and lines up the cells of a table.

A null page gives a null text, a page without visible text an empty one.  Only
``page_id`` and ``html`` are read.  Repeated rows are rendered one by one, and an
empty table gives an empty table.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set

import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript iframe object svg canvas audio video datalist".split())
RAW = frozenset("script style textarea title iframe noscript template".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul tr caption legend option".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
LISTS = frozenset(["ul", "ol", "menu", "dir"])
# A new element of the first kind closes open ones of the second, up to an element of the third.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "thead", "tbody"}, {"table"}),
}
# What may stand in the head of a page; anything else begins its body.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noscript noframes script style template title".split())
# Text of deeper elements goes to the element at this depth.
MAX_DEPTH = 200
# Columns are lined up to this width; longer cells stand out.
ALIGNED_CHARS = 30

_VALUE = r"\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+))?+"
_ATTRIBUTE = re.compile(rf"(=[^\s/>=]*+|[^\s/>=]++)(?:{_VALUE})?+")
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE.pattern})*+"
# A comment or tag that never ends takes the rest of the page, as in browsers.
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:[!?]|/[^a-zA-Z>])[^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)", re.S
)
_MAY_HIDE = re.compile(r"hidden|style", re.I)
_SHOWN_BY = re.compile(r"(?:^|;|\*/)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Node:
    __slots__ = ("tag", "children", "hidden")

    def __init__(self, tag: str, hidden: bool = False) -> None:
        self.tag, self.hidden = tag, hidden
        self.children: list[Node | str] = []


def hides(attributes: str) -> bool:
    """Whether an element with these ``attributes`` is hidden: by the attribute of that name or by its style."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        # Of attributes with the same name the first counts, of style properties the last.
        values.setdefault(name.lower(), "".join(value))
    style = {name.lower(): value.lower() for name, value in _SHOWN_BY.findall(html.unescape(values.get("style", "")))}
    return "hidden" in values or style.get("display") == "none" or style.get("visibility") == "hidden"


def parse(page: str) -> Node:
    root = Node("body")
    open_nodes = [root]
    n_open = Counter(["body"])
    unclosed: set[str] = set()
    in_body = False
    at = 0

    def cut(depth: int) -> None:
        n_open.subtract(n.tag for n in open_nodes[depth:])
        del open_nodes[depth:]

    def close(tags: Set[str], until: Set[str]) -> None:
        if not any(n_open[t] for t in tags):
            return
        for depth in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[depth].tag in until:
                break
            if open_nodes[depth].tag in tags:
                cut(depth)

    def add(node: Node, stays_open: bool) -> None:
        parent = open_nodes[-1]
        if len(open_nodes) < MAX_DEPTH:
            parent.children.append(node)
        elif not node.hidden:
            # The element itself only breaks the line; what it holds goes to its parent.
            parent.children.append(Node(node.tag))
            node.children = parent.children
        if stays_open:
            open_nodes.append(node)
            n_open[node.tag] += 1

    def add_text(text: str) -> None:
        if open_nodes[-1].tag == "head" and not text.isspace():
            cut(len(open_nodes) - 1)
        open_nodes[-1].children.append(html.unescape(text))

    while found := _TAG.search(page, at):
        if found.start() > at:
            add_text(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            if n_open[tag] > (tag == "body"):
                depth = next(i for i in range(len(open_nodes) - 1, -1, -1) if open_nodes[i].tag == tag)
                if tag in BLOCKS or not any(n.tag in ("td", "th", "table") for n in open_nodes[depth + 1 :]):
                    cut(depth)
            continue
        if tag == "head" and in_body:
            continue
        if tag not in HEAD_CONTENT and tag != "html":
            in_body = True
            if open_nodes[-1].tag == "head":
                cut(len(open_nodes) - 1)
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            close({"p"}, {"td", "th", "li", "div", "table"})
        if tag in ("td", "th") and open_nodes[-1].tag in ("table", "thead", "tbody", "tfoot"):
            add(Node("tr"), True)
        node = Node(tag, tag in HIDDEN or hides(found["attributes"]))
        closed = tag in VOID or (tag in ("svg", "math") and found["attributes"].endswith("/"))
        if tag in RAW and tag not in unclosed:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if end or tag in ("script", "style"):
                node.children.append(html.unescape(page[at : end.start()]) if end else "")
                at = end.end() if end else len(page)
                closed = True
            else:
                unclosed.add(tag)
        add(node, not closed and tag not in RAW)
    if at < len(page):
        add_text(page[at:])
    return root


class Layout:
    """Lines of text with pending spaces and blank lines."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = ""
        self.marker = ""

    def text(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = _SPACE.sub(" ", text)
            self.space |= text[:1] == " "
            trailing = text[-1:] == " "
            text = text.strip(" ")
        if not text:
            return
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.parts:
            self.parts.append(self.indent)
        elif self.space:
            self.parts.append(" ")
        self.parts += [self.marker, text]
        self.marker, self.breaks, self.space = "", 0, not exact and trailing

    def line(self, breaks: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False


def _rows(table: Node) -> Iterator[Node]:
    for child in table.children:
        if isinstance(child, Node) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def _table(table: Node, out: Layout) -> None:
    for child in table.children:
        # Captions, and whatever the author put between the rows, come first.
        if isinstance(child, str) or child.tag not in ("tr", "thead", "tbody", "tfoot"):
            _render(child, out)
            out.line()
    rows = []
    for row in _rows(table):
        cells = []
        for cell in row.children:
            inner = Layout()
            _render(cell, inner)
            text = "".join(inner.parts).strip()
            if text or isinstance(cell, Node):
                cells.append(text)
        rows.append(cells)
    # A row with a cell of several lines is no row of a grid: its cells follow each other.
    grid = [row for row in rows if not any("\n" in cell for cell in row)]
    widths = [0] * max(map(len, grid), default=0)
    for row in grid:
        for i, cell in enumerate(row):
            if widths[i] < len(cell) <= ALIGNED_CHARS:
                widths[i] = len(cell)
    for row in rows:
        if any("\n" in cell for cell in row):
            lines = [line for cell in row for line in [*cell.split("\n"), ""]]
        else:
            lines = ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()]
        for line in lines:
            out.text(line, exact=True)
            out.line(1 if line else 2)


def _render(node: Node | str, out: Layout, exact: bool = False) -> None:
    if isinstance(node, str):
        out.text(node, exact)
        return
    if node.hidden:
        return
    if node.tag == "br":
        out.line()
        return
    gap = 2 if node.tag in SPACED else 1 if node.tag in BLOCKS else 0
    if gap:
        out.line(gap if not (out.marker or out.indent) else 1)
    if node.tag == "table":
        _table(node, out)
    else:
        indent = out.indent
        number = 0
        for child in node.children:
            if node.tag in LISTS and isinstance(child, Node) and child.tag == "li":
                number += 1
                out.line()
                out.indent, out.marker = indent, f"{number}. " if node.tag == "ol" else "- "
                _item(child, out, indent + "  ")
                out.marker = ""
            else:
                _render(child, out, exact or node.tag == "pre")
        out.indent = indent
    if gap:
        out.line(gap)


def _item(item: Node, out: Layout, inner: str) -> None:
    if item.hidden:
        return
    for child in item.children:
        _render(child, out)
        if not out.marker:
            out.indent = inner
    out.line()


def page_text(page: str) -> str:
    out = Layout()
    _render(parse(page), out)
    return "".join(out.parts)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every row of ``pages``."""

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": batch["html"].map(page_text, na_action="ignore")})

    return pages.select("page_id", "html").mapInPandas(texts, "page_id long, text string")
