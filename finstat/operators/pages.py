"""The page pass: one vectorized Python step that turns HTML bodies into columns.

Spark's XML functions reject ordinary untidy HTML, so each body is read once with the
standard library's tolerant HTML tokenizer inside ``mapInArrow``. The pass keeps only
what the extraction jobs select on: the title, every anchor with the containers it sits
in, the text nodes of each row of the statement table, and the direct text of caption
cells. Everything after it (cleanup, parsing, pairing, deduplication) is native Spark.

Unclosed ``td``/``th`` elements end at the next cell, row or table boundary, and an
unclosed ``tr`` at the next row or table boundary, as browsers do.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter, defaultdict
from html.entities import html5
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from finstat.functions.text import WHITE_SPACE

PAGE_PARTS = (
    "seq bigint, title string, "
    "anchors array<struct<href: string, text: string, in_secperf: boolean, in_sector_section: boolean, "
    "in_company_cell: boolean, in_nav: boolean>>, "
    "table_rows array<struct<row_no: int, label: string, cells: array<string>>>, "
    "captions array<string>, holds array<string>")


def table_row(row_no: int, texts: list[str]) -> dict | None:
    """A statement-table row from its text nodes: stripped, empty ones dropped, the first
    is the label without '.', the rest are cells; None for a row without cells."""
    kept = [t.strip(WHITE_SPACE) for t in texts]
    kept = [t for t in kept if t]
    if len(kept) < 2:
        return None
    return {"row_no": row_no, "label": kept[0].replace(".", ""), "cells": kept[1:]}

# Executors need this module's reader but not the package: ship it inside the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that jobs look for: tag, attribute and value, and the name used for them here.
_MARKS = {("div", "id", "secperf"): "secperf", ("div", "class", "sfe-section"): "sector_section",
          ("table", "id", "main"): "main", ("td", "class", "nav_b"): "nav", ("table", "class", "ipos"): "ipos"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_CELL = {"td", "th"}


_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""", re.IGNORECASE)
_REFERENCE = re.compile(r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z0-9]+)(;?)(?=(=?))")


def _decode_reference(found: re.Match) -> str:
    name, end, equals = found.groups()
    if name[0] == "#":
        return html.unescape(found[0])
    known = html5.get(name + end)
    return found[0] if known is None or (equals and not end) else known


def link_target(tag: str, parsed: str | None) -> str | None:
    """The href of an anchor's start tag with its character references decoded as browsers do:
    in ``?a=1&sector=5`` there is none, though ``&sect`` is a reference within text."""
    found = _HREF.search(tag) if parsed and "&" in tag else None
    raw = next((v for v in found.groups() if v is not None), "") if found else ""
    return _REFERENCE.sub(_decode_reference, raw) if html.unescape(raw) == parsed else parsed


_TAG = re.compile("<[A-Za-z/!?]")


def without_unfinished_tag(body: str) -> str:
    """``body`` up to a tag that the end of the text cuts off. Browsers drop such a tag with all
    that follows; without it the tokenizer need not look for its end again and again."""
    found = _TAG.search(body, body.rfind(">") + 1)
    return body[:found.start()] if found else body


class _PageReader(HTMLParser):
    """Collects the parts of one page; see the module docstring. ``places`` has the positions of
    each tag's open elements and ``inside`` the number of open marked ones, so that no tag needs
    a look through all open elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, dict, list[str]]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.inside: Counter[str] = Counter()
        self.holds: set[str] = set()
        self.title: str | None = None
        self._title_parts: list[str] | None = None
        self.anchors: list[dict] = []
        self._anchor: dict | None = None
        self.rows: list[dict] = []
        self._open_rows: list[tuple[int, dict]] = []
        self._in_text = False
        self._row_no = -1
        self.captions: list[str] = []

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            tag, _, marks = self.stack.pop()
            self.places[tag].pop()
            self.inside.subtract(marks)
            depth = len(self.stack)
            if tag == "a" and self._anchor is not None:
                self._anchor = None
            elif tag == "tr" and self._open_rows and depth == self._open_rows[-1][0]:
                self._open_rows.pop()
            elif tag == "title" and self._title_parts is not None:
                self.title = "".join(self._title_parts)
                self._title_parts = None

    def _last(self, tags) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def handle_starttag(self, tag, attrs):
        self._in_text = False
        attributes = {k: (v if v is not None else "") for k, v in attrs}
        if tag in _CELL:
            cell = self._last(_CELL)
            if cell > self._last({"tr", "table"}):
                self._pop_to(cell)
        elif tag == "tr":
            row = self._last({"tr"})
            if row > self._last({"table"}):
                self._pop_to(row)
        elif tag == "a":
            open_anchor = self._last({"a"})
            if open_anchor >= 0:
                self._pop_to(open_anchor)
        if tag == "a":
            parent = self.stack[-1] if self.stack else ("", {}, [])
            self._anchor = {
                "href": link_target(self.get_starttag_text(), attributes.get("href")),
                "parts": [],
                "in_secperf": self.inside["secperf"] > 0,
                "in_sector_section": self.inside["sector_section"] > 0,
                "in_company_cell": (parent[0] == "td" and parent[1].get("align") == "right" and self.inside["main"] > 0),
                "in_nav": self.inside["nav"] > 0,
            }
            self.anchors.append(self._anchor)
        elif tag == "tr" and self.inside["ipos"]:
            self._row_no += 1
            self.rows.append({"row_no": self._row_no, "texts": []})
            self._open_rows.append((len(self.stack), self.rows[-1]))
        elif tag == "title" and self.title is None and self._title_parts is None:
            self._title_parts = []
        if tag not in _VOID:
            marks = [name for (kind, key, value), name in _MARKS.items() if kind == tag and attributes.get(key) == value]
            self.holds.update(marks)
            self.inside.update(marks)
            self.places[tag].append(len(self.stack))
            self.stack.append((tag, attributes, marks))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.stack and self.stack[-1][0] == tag:
            self._pop_to(len(self.stack) - 1)

    def parse_marked_section(self, i, report=1):
        """``<![`` starts a comment that ends at the next ``>``, whatever follows."""
        return self.parse_bogus_comment(i)

    def handle_comment(self, data):
        self._in_text = False

    def handle_endtag(self, tag):
        self._in_text = False
        index = self._last({tag})
        if index < 0:
            return
        if tag in _CELL or tag == "tr":
            if index < self._last({"table"}):
                return
        self._pop_to(index)

    def handle_data(self, data):
        if self._title_parts is not None:
            self._title_parts.append(data)
        if self._anchor is not None:
            self._anchor["parts"].append(data)
        for _, row in self._open_rows:
            self._add_text(row["texts"], data)
        if self.stack:
            tag, attributes, _ = self.stack[-1]
            if tag == "td" and attributes.get("class") == "bubblemiddle":
                self._add_text(self.captions, data)
        self._in_text = True

    def _add_text(self, texts: list[str], data: str) -> None:
        """The tokenizer hands out a text node in pieces around a bare '<' or '&'."""
        if self._in_text and texts:
            texts[-1] += data
        else:
            texts.append(data)

    def finish(self) -> dict:
        self.close()
        self._pop_to(0)
        return {
            "title": self.title,
            "anchors": [{"href": a["href"], "text": "".join(a["parts"]),
                         "in_secperf": a["in_secperf"], "in_sector_section": a["in_sector_section"],
                         "in_company_cell": a["in_company_cell"], "in_nav": a["in_nav"]}
                        for a in self.anchors],
            "table_rows": [r for r in (table_row(x["row_no"], x["texts"]) for x in self.rows) if r is not None],
            "captions": self.captions,
            "holds": sorted(self.holds),
        }


def read_page(body: str | None) -> dict:
    """The parts of one HTML body; a NULL body has none."""
    reader = _PageReader()
    reader.feed(without_unfinished_tag(body or ""))
    return reader.finish()


def _arrow_schema() -> pa.Schema:
    anchor = pa.struct([("href", pa.string()), ("text", pa.string()), ("in_secperf", pa.bool_()),
                        ("in_sector_section", pa.bool_()), ("in_company_cell", pa.bool_()), ("in_nav", pa.bool_())])
    row = pa.struct([("row_no", pa.int32()), ("label", pa.string()), ("cells", pa.list_(pa.string()))])
    return pa.schema([("seq", pa.int64()), ("title", pa.string()), ("anchors", pa.list_(anchor)),
                      ("table_rows", pa.list_(row)), ("captions", pa.list_(pa.string())),
                      ("holds", pa.list_(pa.string()))])


# Pages read per output batch: bounds the Python memory held for large HTML bodies.
PAGES_PER_BATCH = 256


def _reader(keep: list[str]):
    parts_schema = _arrow_schema()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_PER_BATCH):
                batch = whole.slice(start, PAGES_PER_BATCH)
                parsed = [read_page(body) for body in batch.column("body").to_pylist()]
                for row, seq in zip(parsed, batch.column("seq").to_pylist()):
                    row["seq"] = seq
                parts = pa.RecordBatch.from_pylist(parsed, schema=parts_schema)
                columns = [batch.column(c) for c in keep] + list(parts.columns)
                yield pa.RecordBatch.from_arrays(columns, names=keep + parts_schema.names)

    return read_batches


def page_parts(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Title, anchors, statement-table rows, captions and marked elements of each page (by ``seq``),
    next to the ``keep`` columns of the page row, which pass through unchanged.

    Select and filter pages before calling this: only ``seq``, ``body`` and ``keep``
    cross into Python, and filters on ``kind`` stay pushed down to the Parquet scan."""
    keep = [c for c in (keep or []) if c not in ("seq", "body")]
    parts = T.StructType.fromDDL(PAGE_PARTS)
    schema = T.StructType([pages.schema[c] for c in keep] + parts.fields)
    return pages.select(*keep, "seq", "body").mapInArrow(_reader(keep), schema)
