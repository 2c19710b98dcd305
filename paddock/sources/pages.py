"""Stored pages: charset decoding and flattening HTML into element rows.

The crawler stores each page's raw bytes.  Two Arrow-batched Python
passes turn them into rows Spark can work on:

* ``decode_pages`` reads the charset a page declares in its meta tag and
  decodes strictly: a page cut off mid-transfer is flagged, never
  patched with replacement characters.
* ``page_elements`` walks each decoded page once with the standard
  library's HTML parser and emits one row per element of the requested
  tags, with its text, attributes, ancestor path and its table, row and
  cell ordinals.

Everything after the walk (which table, which row, which link) is
expressed with Spark column functions over these rows.  Filters on
``kind`` do not pass through the Python stage, so callers filter pages
before decoding.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decode and walk functions run in Python workers.  Pickling this
# module by value ships its code with each task, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

META_WINDOW = 1024
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?\s*([A-Za-z0-9_\-]+)", re.IGNORECASE)

DECODED_SCHEMA = ("kind string, page_key string, captured_at timestamp_ntz, "
                  "charset string, ok boolean, text string")


# Pages whose text is held at once.
DECODED_PAGES = 64


def declared_charset(body: bytes) -> str | None:
    m = _CHARSET.search(body[:META_WINDOW])
    return m.group(1).decode("ascii").upper() if m else None


def strict_decode(body: bytes, charset: str | None) -> str | None:
    """The page's text under its declared charset, or None if any byte is invalid."""
    if charset is None:
        return None
    try:
        codecs.lookup(charset)
        return body.decode(charset, errors="strict")
    except (LookupError, UnicodeDecodeError):
        return None


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), DECODED_PAGES):
            part = batch.slice(start, DECODED_PAGES)
            bodies = part.column("body").to_pylist()
            charsets = [declared_charset(x) for x in bodies]
            texts = [strict_decode(x, c) for x, c in zip(bodies, charsets)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("kind", "page_key", "captured_at")), pa.array(charsets, pa.string()),
                 pa.array([t is not None for t in texts], pa.bool_()), pa.array(texts, pa.string())],
                ["kind", "page_key", "captured_at", "charset", "ok", "text"])


def decode_pages(pages: DataFrame) -> DataFrame:
    """Adds ``charset``, ``ok`` and ``text`` (null when the page does not decode)."""
    return pages.select("kind", "page_key", "captured_at", "body").mapInArrow(
        _decode_batches, DECODED_SCHEMA)


# ---------------------------------------------------------------------------
# Flattening HTML into element rows.

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
        "param", "source", "track", "wbr"}
# An opening tag closes an open element of these tags within the same scope.
_AUTO_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "li", "body"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
}

ELEMENT_SCHEMA = (
    "kind string, page_key string, captured_at timestamp_ntz, pos int, tag string, cls string, "
    "href string, summary string, text string, "
    "path array<struct<pos:int,tag:string,cls:string>>, "
    "table_idx int, row_idx int, cell_idx int, in_thead boolean"
)


# Containers repeat the text of the elements in them, so it is kept only for
# the block of a race card that holds its conditions as plain text.
CONTAINERS = {"table", "tr", "li", "div"}
CONDITIONS_CLASS = "RaceData01"

# The tag of the row that every page has, decodable or not.
PAGE_TAG = "#page"

# Pages whose element rows are held at once.
WALKED_PAGES = 16


class _Node:
    __slots__ = ("pos", "tag", "cls", "attrs", "start", "end", "table_idx", "row_idx", "cell_idx", "in_thead", "path",
                 "n_rows", "n_cells", "below", "table", "row", "cell", "thead")

    def __init__(self, pos, tag, attrs, start):
        self.pos, self.tag, self.attrs, self.start, self.end = pos, tag, attrs, start, None
        self.cls = attrs.get("class")
        self.table_idx = self.row_idx = self.cell_idx = None
        self.in_thead = False
        self.n_rows = self.n_cells = 0

    def enter(self, parent):
        """Note what encloses the node, and what encloses its children: the nearest table, row (or table) and cell."""
        self.path, self.below = parent.inner_path() if parent else [], None
        self.table, self.row, self.cell, self.thead = (
            (parent.table, parent.row, parent.cell, parent.thead) if parent else (None, None, None, False))
        if self.tag == "table":
            self.table = self.row = self
        elif self.tag == "tr":
            self.row = self
        elif self.tag in ("td", "th"):
            self.cell = self
        elif self.tag == "thead":
            self.thead = True

    def inner_path(self) -> list[dict]:
        """The path of the node's children, one list for all of them."""
        if self.below is None:
            self.below = [*self.path, {"pos": self.pos, "tag": self.tag, "cls": self.cls}]
        return self.below


class _Walker(HTMLParser):
    """Builds the element list of one page in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[_Node] = []
        self.stack: list[_Node] = []
        self.chunks: list[str] = []
        self.n_tables = 0

    def _close_to(self, node: _Node):
        while self.stack:
            top = self.stack.pop()
            top.end = len(self.chunks)
            if top is node:
                return

    def _auto_close(self, tag: str):
        rule = _AUTO_CLOSE.get(tag)
        if not rule:
            return
        closes, scope = rule
        for node in reversed(self.stack):
            if node.tag in scope:
                return
            if node.tag in closes:
                self._close_to(node)
                return

    def handle_starttag(self, tag, attrs):
        self._auto_close(tag)
        node = _Node(len(self.nodes), tag, {k: (v or "") for k, v in attrs}, len(self.chunks))
        parent = self.stack[-1] if self.stack else None
        node.enter(parent)
        table, row = (parent.table, parent.row) if parent else (None, None)
        if tag == "table":
            node.table_idx = self.n_tables
            self.n_tables += 1
        elif table is not None:
            node.table_idx = table.table_idx
            node.in_thead = parent.thead
        if tag == "tr" and table is not None:
            node.row_idx = table.n_rows
            table.n_rows += 1
        elif row is not None and row.tag == "tr":
            node.row_idx = row.row_idx
            if tag in ("td", "th"):
                node.cell_idx = row.n_cells
                row.n_cells += 1
            else:
                node.cell_idx = parent.cell.cell_idx if parent.cell is not None else None
        self.nodes.append(node)
        if tag == "br":
            self.chunks.append("\n")
        if tag in VOID:
            node.end = len(self.chunks)
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1].tag == tag:
            self._close_to(self.stack[-1])

    def handle_endtag(self, tag):
        for node in reversed(self.stack):
            if node.tag == tag:
                self._close_to(node)
                return

    def handle_data(self, data):
        self.chunks.append(data)

    def finish(self):
        self.close()
        while self.stack:
            self._close_to(self.stack[-1])


def walk(html: str, tags: frozenset[str]) -> list[tuple]:
    """Element rows of one page for the given tags, in document order."""
    w = _Walker()
    try:
        w.feed(html)
        w.finish()
    except Exception:
        w.finish()
    out = []
    for n in w.nodes:
        if n.tag not in tags:
            continue
        text = None
        if n.tag not in CONTAINERS or CONDITIONS_CLASS in (n.cls or "").split():
            text = "".join(w.chunks[n.start:n.end if n.end is not None else len(w.chunks)])
        out.append((n.pos, n.tag, n.cls, n.attrs.get("href"), n.attrs.get("summary"), text,
                    n.path,
                    n.table_idx, n.row_idx, n.cell_idx, n.in_thead))
    return out


_PATH = pa.list_(pa.struct([("pos", pa.int32()), ("tag", pa.string()), ("cls", pa.string())]))
_COLUMNS = {"pos": pa.int32(), "tag": pa.string(), "cls": pa.string(), "href": pa.string(), "summary": pa.string(),
            "text": pa.string(), "path": _PATH, "table_idx": pa.int32(), "row_idx": pa.int32(), "cell_idx": pa.int32(),
            "in_thead": pa.bool_()}


def _paths(values: tuple[list[dict] | None, ...]) -> pa.Array:
    """Paths as an Arrow column; a list that several elements share is converted once."""
    distinct = {id(path): path for path in values}
    places = {key: place for place, key in enumerate(distinct)}
    return pa.array(distinct.values(), _PATH).take(pa.array([places[id(path)] for path in values], pa.int32()))


def _walk_batches(tags: frozenset[str], fallbacks: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), WALKED_PAGES):
                part = batch.slice(start, WALKED_PAGES)
                rows, page = [], []
                for number, body in enumerate(part.column("body").to_pylist()):
                    tries = (strict_decode(body, c) for c in (declared_charset(body), *fallbacks))
                    text = next((t for t in tries if t is not None), None)
                    state = "undecodable" if text is None else "ok"
                    rows.append((-1, PAGE_TAG, state) + (None,) * (len(_COLUMNS) - 3))
                    rows += walk(text, tags) if text is not None else []
                    page += [number] * (len(rows) - len(page))
                keys = part.select(["kind", "page_key", "captured_at"]).take(pa.array(page, pa.int32()))
                found = [_paths(values) if name == "path" else pa.array(values, kind)
                         for (name, kind), values in zip(_COLUMNS.items(), zip(*rows))]
                yield pa.RecordBatch.from_arrays([*keys.columns, *found], [*keys.schema.names, *_COLUMNS])
    return run


def page_elements(pages: DataFrame, tags: set[str] | frozenset[str],
                  fallbacks: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored page, and one per element of ``tags`` of every decodable one.

    A page's own row has the tag PAGE_TAG and, as class, ``ok`` or
    ``undecodable``.  ``path`` lists an element's ancestors from the root;
    ``table_idx`` is the document-order ordinal of the nearest enclosing table
    (or of the table itself), ``row_idx`` the ordinal of the row within it and
    ``cell_idx`` the ordinal of the cell within its row.  ``text`` is the
    element's text with tags removed, entities decoded and each ``<br>``
    read as a line break; containers have none.  ``fallbacks`` are charsets to
    try, in order, where the declared one doesn't fit the bytes.
    """
    return pages.select("kind", "page_key", "captured_at", "body").mapInArrow(
        _walk_batches(frozenset(tags), fallbacks), ELEMENT_SCHEMA)


def decode_status(elements: DataFrame) -> DataFrame:
    """Every page with its ``ok`` flag, from the pages' own rows."""
    return elements.where(F.col("tag") == PAGE_TAG).select(
        "kind", "page_key", "captured_at", (F.col("cls") == "ok").alias("ok"))


# ---------------------------------------------------------------------------
# Column helpers over element rows.

def has_class(name: str, cls_col: str = "cls") -> F.Column:
    return F.array_contains(F.split(F.coalesce(F.col(cls_col), F.lit("")), r"\s+"), name)


def inside(tag: str, cls: str | None = None) -> F.Column:
    """True when some ancestor is a ``tag`` element (with class ``cls``)."""
    def match(a):
        m = a["tag"] == tag
        if cls is not None:
            m = m & F.array_contains(F.split(F.coalesce(a["cls"], F.lit("")), r"\s+"), cls)
        return m
    return F.exists("path", match)


def nearest(tag: str, cls: str | None = None) -> F.Column:
    """Position of the nearest ancestor ``tag`` element (with class ``cls``), or null."""
    def match(a):
        m = a["tag"] == tag
        if cls is not None:
            m = m & F.array_contains(F.split(F.coalesce(a["cls"], F.lit("")), r"\s+"), cls)
        return m
    return F.try_element_at(F.filter("path", match), F.lit(-1))["pos"]


def clean_text(c) -> F.Column:
    """Text trimmed of white space at both ends (Unicode spaces included); empty gives null."""
    t = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    return F.when(t != "", t)


def first_line(c) -> F.Column:
    """Text before the first line break, trimmed."""
    head = F.regexp_extract(F.col(c) if isinstance(c, str) else c, r"^[^\r\n]*", 0)
    return clean_text(head)
