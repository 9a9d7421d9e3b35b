"""The main text of web pages, without menus, notices, adverts and other page furniture.

What a page itself marks as furniture or as its article is taken at its word.
Lines that are neither are judged by page differencing: pages are ordered by
URL within their host, each is compared with the neighbour whose path is
nearest, and the lines that a longest common subsequence finds in both belong
to the site, not to the page.  Copies of a page count as one page there.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import batch_function
from millrace.llm.tables import write_and_read
from millrace.llm.urls import split_url
from millrace.operators.keys import consecutive_keys

#: Elements that never hold main text.
FURNITURE = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "nav", "noscript", "script", "select",
             "style", "svg", "template", "textarea", "title"}
#: Classes, ids and roles that mark furniture.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
                   "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor",
                   "sponsored", "subscribe", "widget"}
ARTICLE = {"article", "main"}
#: Elements that hold main text whatever their class, id or role.
NEVER_FURNITURE = ARTICLE | {"body", "html"}
#: Elements inside a line; all others begin a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a head can hold; any other one ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
                  "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
                  "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
#: Elements that keep what is open around them open.
ENCLOSING = {"button", "caption", "object", "table", "td", "template", "th"}
#: Items end the one before them, unless another element of a list or a section is open in between.
ITEMS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
AROUND_ITEMS = (ENDS_PARAGRAPH | ENCLOSING) - {"address", "div", "p"}
#: Parts of a table end all that is open inside the nearest of these.
TABLE_PARTS = dict.fromkeys(("caption", "colgroup", "tbody", "tfoot", "thead"), {"table"}) | {
    "tr": {"table", "tbody", "tfoot", "thead"}} | dict.fromkeys(("td", "th"), {"table", "tbody", "tfoot", "thead", "tr"})
BLOCKS = "host string, path string, blocks array<struct<line: string, loose: boolean>>"


class _Blocks(HTMLParser):
    """Collects the lines of a page outside its furniture, each with whether it is outside an article too."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, in furniture, in an article
        self.blocks: list[tuple[str, bool]] = []
        self.line: list[str] = []

    def _end_line(self) -> None:
        if line := " ".join("".join(self.line).split()):
            self.blocks.append((line, not (self.open and self.open[-1][2])))
        self.line = []

    def _innermost(self, tags: set[str]) -> int | None:
        return next((i for i in reversed(range(len(self.open))) if self.open[i][0] in tags), None)

    def _end_before(self, tag: str) -> None:
        """Closes the elements whose end tag may be left out before ``tag``."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in ITEMS:
            at = self._innermost(AROUND_ITEMS)
            if at is not None and self.open[at][0] in ITEMS[tag]:
                del self.open[at:]
        if tag in ENDS_PARAGRAPH:
            at = self._innermost(ENCLOSING | {"p"})
            if at is not None and self.open[at][0] == "p":
                del self.open[at:]
        if tag in TABLE_PARTS:
            at = self._innermost(TABLE_PARTS[tag])
            if at is not None:
                del self.open[at + 1:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
        self._end_before(tag)
        if tag in EMPTY:
            return
        _, hidden, article = self.open[-1] if self.open else ("", False, False)
        names = {name for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split()}
        named = tag not in NEVER_FURNITURE and bool(names & FURNITURE_NAMES)
        hidden = hidden or tag in FURNITURE or named or (tag == "header" and not article)
        if hidden and self.line:
            self._end_line()
        self.open.append((tag, hidden, article or tag in ARTICLE))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        at = self._innermost({tag})
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if not (self.open and self.open[-1][1]):
            self.line.append(data)


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """Lines of a page in order, and whether each is outside the page's article; unclosed elements are tolerated."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_line()
    return parser.blocks


def common_lines(one: list[str], other: list[str]) -> list[int]:
    """Places in ``one`` of the lines of a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(one), len(other)) and one[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(one), len(other)) - start and one[-1 - end] == other[-1 - end]:
        end += 1
    left, right = one[start:len(one) - end], other[start:len(other) - end]
    longest = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            longest[i][j] = longest[i + 1][j + 1] + 1 if left[i] == right[j] else max(longest[i + 1][j], longest[i][j + 1])
    found, i, j = list(range(start)), 0, 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            found.append(start + i)
            i, j = i + 1, j + 1
        elif longest[i + 1][j] >= longest[i][j + 1]:
            i += 1
        else:
            j += 1
    return found + list(range(len(one) - end, len(one)))


def _near(one: str, other: str) -> int:
    """Length of the common start of two paths."""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _parse():
    def parse(pages: pa.Array) -> pa.Array:
        rows = []
        for url, html in zip(*(pages.field(k).to_pylist() for k in range(2))):
            host, path = split_url(url)
            rows.append({"host": host, "path": path, "blocks": [
                {"line": line, "loose": loose} for line, loose in page_blocks(html or "")]})
        block = pa.struct([("line", pa.string()), ("loose", pa.bool_())])
        return pa.array(rows, pa.struct([("host", pa.string()), ("path", pa.string()), ("blocks", pa.list_(block))]))
    return parse


def _compare():
    def compare(rows: pa.Array) -> pa.Array:
        shared = []
        for row in rows.to_pylist():
            near = [n for n in (row["before"], row["after"]) if n and n["host"] == row["page"]["host"] != ""]
            nearest = max(near, key=lambda n: _near(n["path"], row["page"]["path"]), default=None)
            shared.append([row["page"]["lines"][i] for i in common_lines(row["page"]["lines"], nearest["lines"])]
                          if nearest else [])
        return pa.array(shared, pa.list_(pa.string()))
    return compare


def main_texts(pages: DataFrame, url: str = "url", html: str = "html", name: str = "text") -> DataFrame:
    """Adds the main text of each page as ``name``: its lines, joined by spaces; empty if there are none.

    ``html`` is left out.  Null pages count as empty.  Pages without a host
    have no neighbour, so all their loose lines stay.
    """
    others = [c for c in pages.columns if c not in (html, name)]
    parsed = pages.select(*others, batch_function(_parse, BLOCKS)(F.struct(url, html)).alias("_page"))
    stored = write_and_read(parsed, "page-blocks")
    lines = F.transform(F.filter("_page.blocks", lambda b: b.loose), lambda b: b.line)
    has_loose = F.exists("_page.blocks", lambda b: b.loose)
    marked = stored.where(has_loose).withColumn("_copies", F.md5(F.concat_ws("\n", "_page.host", lines)))
    # copies of a page would share all their lines, so one stands for them all
    loose = marked.select("_copies", "_page.host", "_page.path", lines.alias("lines")).groupBy("_copies", "host").agg(
        F.min("path").alias("path"), F.first("lines").alias("lines"))
    ranked = write_and_read(consecutive_keys(loose, ["host", "path", "_copies"], "_rank"), "loose-lines")
    page = F.struct("host", "path", "lines")
    before = ranked.select((F.col("_rank") + 1).alias("_rank"), page.alias("before"))
    after = ranked.select((F.col("_rank") - 1).alias("_rank"), page.alias("after"))
    shared = ranked.select("_copies", "_rank", page.alias("page")).join(before, "_rank", "left").join(
        after, "_rank", "left").select("_copies", batch_function(_compare, "array<string>")(
            F.struct("page", "before", "after")).alias("_shared"))
    own = F.filter("_page.blocks", lambda b: ~b.loose | ~F.coalesce(F.array_contains("_shared", b.line), F.lit(False)))
    compared = marked.join(shared, "_copies", "left").drop("_copies")
    settled = stored.where(~has_loose).withColumn("_shared", F.lit(None).cast("array<string>"))  # needs no shuffle
    return compared.unionByName(settled).select(
        *others, F.array_join(F.transform(own, lambda b: b.line), " ").alias(name))
