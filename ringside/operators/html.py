"""Page-corpus parsing: stored HTML pages -> heading, table and row records.

This is the only Python that runs per page.  ``parse_pages`` streams Arrow
batches of ``(url, html)`` through the standard library's ``html.parser`` on
the executors (``mapInArrow``) and emits one flat record per heading, per
table and per table row, each with its document position.  Everything after
that (choosing tables, attaching tables to headings, section labels, column
naming) is ordinary DataFrame work on these records.

Record kinds:

* ``heading`` - ``<h1>``..``<h6>``: ``level``, ``text`` (text content, not
  trimmed) and ``headline`` (text of a ``mw-headline`` span inside it).
* ``table``   - every ``<table>``, nested ones included: ``table_idx`` (0-based
  document order within the page), ``classes``, ``table_id``.
* ``row``     - every ``<tr>`` of a table: ``row_idx`` (0-based within its
  table), ``cells`` as parsed (tag, trimmed text, spans, classes, first anchor,
  first span) and ``grid``, the row with row and column spans expanded (a
  spanned cell's text repeated in every position it covers).
* ``page``    - one per parsed page, so a page with nothing in it is still seen.
* ``error``   - a page the parser could not read, with the reason.

Text is the element's text content with character references decoded; cell
texts are stripped of leading and trailing Unicode white space.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser ships to executors inside the task (pickled by value), so the
# package does not have to be installed on the cluster's Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML itself limits a column span to 1,000 columns.  A row span only reaches as
# far as the table has rows, so it needs no limit.
MAX_COLSPAN = 1000
TO_THE_END = 2**31 - 1

CELL_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("rowspan", T.IntegerType()),
        T.StructField("colspan", T.IntegerType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("href", T.StringType()),
        T.StructField("anchor_text", T.StringType()),
        T.StructField("span_text", T.StringType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("table_id", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL_TYPE)),
        T.StructField("grid", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

_HEADINGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}


def _span(value: str | None) -> int:
    try:
        return max(int(str(value).strip()), 0)
    except (TypeError, ValueError):
        return 1


def _rowspan(value: str | None) -> int:
    """Rows that a cell covers; 0 stands for all that are left."""
    return min(_span(value) or TO_THE_END, TO_THE_END)


def _colspan(value: str | None) -> int:
    return min(max(_span(value), 1), MAX_COLSPAN)


def expand_spans(rows: list[list[dict]]) -> list[list[str | None]]:
    """Lay parsed rows out on a grid, repeating spanned cells' texts.

    Cells still covered by a row span from above keep their columns; each new
    cell goes to the first free column and fills ``colspan`` columns of this
    row and of the next ``rowspan - 1`` rows.  Spans reaching past the last
    row are dropped.
    """
    carried: dict[int, tuple[str | None, int]] = {}
    grid: list[list[str | None]] = []
    for cells in rows:
        out = {c: text for c, (text, _) in carried.items()}
        carried = {c: (text, left - 1) for c, (text, left) in carried.items() if left > 1}
        col = 0
        for cell in cells:
            while col in out:
                col += 1
            text, rs, cs = cell["text"], cell["rowspan"], cell["colspan"]
            for k in range(cs):
                out[col + k] = text
                if rs > 1:
                    carried[col + k] = (text, rs - 1)
            col += cs
        width = max(out) + 1 if out else 0
        grid.append([out.get(i) for i in range(width)])
    return grid


class _PageParser(HTMLParser):
    """Collects headings, tables and rows of one page in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pos = 0
        self.items: list[dict] = []
        self.tables: list[dict] = []  # stack of open tables
        self.table_count = 0
        self.heading: dict | None = None
        self.text_sinks: list[list[str]] = []  # open text collectors
        self.anchor: dict | None = None
        self.span: dict | None = None
        self.headline_depth = 0
        self.span_depth = 0

    # -- text capture -------------------------------------------------------
    def _open_sink(self) -> list[str]:
        sink: list[str] = []
        self.text_sinks.append(sink)
        return sink

    def _close_sink(self, sink: list[str]) -> str:
        for i in range(len(self.text_sinks) - 1, -1, -1):
            if self.text_sinks[i] is sink:
                del self.text_sinks[i]
                break
        return "".join(sink)

    def handle_data(self, data: str) -> None:
        for sink in self.text_sinks:
            sink.append(data)

    # -- tables -------------------------------------------------------------
    def _cell_close(self, table: dict) -> None:
        cell = table.get("cell")
        if cell is None:
            return
        cell["text"] = self._close_sink(cell.pop("_sink")).strip()
        if cell.get("_a") is not None:
            self._finish_anchor(cell)
        if cell.get("_s") is not None:
            self._finish_span(cell)
        table["row"]["cells"].append(cell)
        table["cell"] = None

    def _row_close(self, table: dict) -> None:
        self._cell_close(table)
        row = table.get("row")
        if row is None:
            return
        table["rows"].append(row)
        table["row"] = None

    def _table_close(self) -> None:
        table = self.tables.pop()
        self._row_close(table)
        grid = expand_spans([[c for c in r["cells"]] for r in table["rows"]])
        for i, (row, cells) in enumerate(zip(table["rows"], grid)):
            self.items.append(
                {
                    "kind": "row",
                    "pos": row["pos"],
                    "table_idx": table["idx"],
                    "classes": table["classes"],
                    "table_id": table["id"],
                    "row_idx": i,
                    "cells": [
                        {k: c[k] for k in ("tag", "text", "rowspan", "colspan", "classes", "href", "anchor_text", "span_text")}
                        for c in row["cells"]
                    ],
                    "grid": cells,
                }
            )

    def _finish_anchor(self, cell: dict) -> None:
        a = cell.pop("_a")
        if cell["href"] is None and cell["anchor_text"] is None:
            cell["href"] = a["href"]
            cell["anchor_text"] = self._close_sink(a["sink"]).strip()
        else:
            self._close_sink(a["sink"])

    def _finish_span(self, cell: dict) -> None:
        s = cell.pop("_s")
        text = self._close_sink(s["sink"]).strip()
        if cell["span_text"] is None:
            cell["span_text"] = text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.pos += 1
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag in _HEADINGS and self.heading is None:
            self.heading = {"kind": "heading", "pos": self.pos, "level": _HEADINGS[tag], "tag": tag,
                            "sink": self._open_sink(), "headline": None}
            return
        if tag == "span":
            if self.heading is not None and "mw-headline" in classes and self.heading.get("_hl") is None:
                self.heading["_hl"] = self._open_sink()
                self.heading["_hl_depth"] = 1
            elif self.heading is not None and self.heading.get("_hl") is not None:
                self.heading["_hl_depth"] += 1
            if self.tables and self.tables[-1].get("cell") is not None:
                cell = self.tables[-1]["cell"]
                if cell.get("_s") is None and cell["span_text"] is None:
                    cell["_s"] = {"sink": self._open_sink(), "depth": 1}
                elif cell.get("_s") is not None:
                    cell["_s"]["depth"] += 1
            return
        if tag == "table":
            self.tables.append({"idx": self.table_count, "pos": self.pos, "classes": classes,
                                "id": a.get("id"), "rows": [], "row": None, "cell": None})
            self.items.append({"kind": "table", "pos": self.pos, "table_idx": self.table_count,
                               "classes": classes, "table_id": a.get("id")})
            self.table_count += 1
            return
        if not self.tables:
            return
        table = self.tables[-1]
        if tag == "tr":
            self._row_close(table)
            table["row"] = {"pos": self.pos, "cells": []}
        elif tag in ("td", "th"):
            self._cell_close(table)
            if table.get("row") is None:
                table["row"] = {"pos": self.pos, "cells": []}
            table["cell"] = {"tag": tag, "rowspan": _rowspan(a.get("rowspan")), "colspan": _colspan(a.get("colspan")),
                             "classes": classes, "href": None, "anchor_text": None, "span_text": None,
                             "_sink": self._open_sink(), "_a": None, "_s": None}
        elif tag == "a":
            cell = table.get("cell")
            if cell is not None and cell.get("_a") is None and cell["href"] is None:
                cell["_a"] = {"href": a.get("href"), "sink": self._open_sink()}

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("a", "span", "table", "tr", "td", "th") or tag in _HEADINGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADINGS and self.heading is not None and self.heading["tag"] == tag:
            h = self.heading
            self.heading = None
            if h.get("_hl") is not None:
                h["headline"] = self._close_sink(h.pop("_hl"))
            text = self._close_sink(h.pop("sink"))
            self.items.append({"kind": "heading", "pos": h["pos"], "level": h["level"], "text": text,
                               "headline": h["headline"]})
            return
        if tag == "span":
            if self.heading is not None and self.heading.get("_hl") is not None:
                self.heading["_hl_depth"] -= 1
                if self.heading["_hl_depth"] == 0:
                    self.heading["headline"] = self._close_sink(self.heading.pop("_hl"))
            if self.tables and self.tables[-1].get("cell") is not None:
                cell = self.tables[-1]["cell"]
                if cell.get("_s") is not None:
                    cell["_s"]["depth"] -= 1
                    if cell["_s"]["depth"] == 0:
                        self._finish_span(cell)
            return
        if not self.tables:
            return
        table = self.tables[-1]
        if tag == "table":
            self._table_close()
        elif tag == "tr":
            self._row_close(table)
        elif tag in ("td", "th"):
            self._cell_close(table)
        elif tag == "a":
            cell = table.get("cell")
            if cell is not None and cell.get("_a") is not None:
                self._finish_anchor(cell)

    def finish(self) -> list[dict]:
        self.close()
        while self.tables:
            self._table_close()
        if self.heading is not None:
            h = self.heading
            self.heading = None
            if h.get("_hl") is not None:
                h["headline"] = self._close_sink(h.pop("_hl"))
            self.items.append({"kind": "heading", "pos": h["pos"], "level": h["level"],
                               "text": self._close_sink(h.pop("sink")), "headline": h["headline"]})
        self.items.sort(key=lambda it: (it["pos"], 0 if it["kind"] == "table" else 1))
        return self.items


def parse_html(html: str) -> list[dict]:
    """All heading, table and row records of one page, in document order."""
    parser = _PageParser()
    parser.feed(html)
    return parser.finish()


_FIELDS = [f.name for f in ITEM_SCHEMA.fields]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = None
    for batch in batches:
        if arrow_schema is None:
            from pyspark.sql.pandas.types import to_arrow_schema

            arrow_schema = to_arrow_schema(ITEM_SCHEMA)
        urls = batch.column("url").to_pylist()
        htmls = batch.column("html").to_pylist()
        out: list[dict] = []
        for url, html in zip(urls, htmls):
            if html is None:
                out.append({"url": url, "kind": "error", "error": "no html"})
                continue
            out.append({"url": url, "kind": "page"})
            try:
                items = parse_html(html)
            except Exception as exc:  # a broken page is reported, not fatal
                out.append({"url": url, "kind": "error", "error": f"{type(exc).__name__}: {exc}"})
                continue
            for it in items:
                it["url"] = url
                out.append(it)
            if len(out) >= 4096:
                yield pa.RecordBatch.from_pylist([{k: r.get(k) for k in _FIELDS} for r in out], schema=arrow_schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([{k: r.get(k) for k in _FIELDS} for r in out], schema=arrow_schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` -> one record per heading, table and table row.

    Only ``url`` and ``html`` cross into Python.  Filter ``pages`` to the
    pages a job needs before calling, since Catalyst cannot push filters
    through Python.

    Pages are parsed where they are read.  Only when they come from fewer files
    than there are cores are they dealt out first, so that a small table's few
    files don't leave the parsing, the costly step, to a few tasks.
    """
    narrow = pages.select("url", "html")
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if len(narrow.inputFiles()) < cores:
        narrow = narrow.repartition(cores, "url")
    return narrow.mapInArrow(_parse_batches, ITEM_SCHEMA)


# 10**19: the page id (a non-negative BIGINT) fills the low 19 digits of the
# fetch order key, the fetch time in microseconds the digits above it.
_ID_SPAN = "cast('10000000000000000000' as decimal(38,0))"
_FETCH_ORDER = f"""(cast(unix_date(cast(fetched_at as date)) as decimal(38,0)) * 86400000000
  + cast(hour(fetched_at) as decimal(38,0)) * 3600000000
  + cast(minute(fetched_at) as decimal(38,0)) * 60000000
  + cast(extract(SECOND FROM fetched_at) * 1000000 as decimal(38,0))) * {_ID_SPAN}
  + cast(page_id as decimal(38,0))"""


def latest_fetch_keys(web_pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of the latest fetch of every url (greatest
    fetched_at, then page_id).  Reads only the three narrow columns.

    The order (fetched_at, page_id) is packed into one DECIMAL(38,0) taken
    from the wall-clock fields, so no time zone enters, and ``max`` of it runs
    as a hash aggregation with a partial aggregate per task (a maximum over a
    struct would need a sort-based aggregate).
    """
    latest = web_pages.groupBy("url").agg(F.max(F.expr(_FETCH_ORDER)).alias("_k"))
    return latest.select("url", F.expr(f"cast(_k % {_ID_SPAN} as bigint)").alias("page_id"))


def latest_fetches(web_pages: DataFrame) -> DataFrame:
    """The latest fetch of every url, failed fetches included, with all its
    columns.

    The winners are chosen from the narrow columns first; the page bodies are
    then kept by a semi-join on ``(url, page_id)``, so no superseded page's
    html is shuffled.  When the winner table is small adaptive execution
    broadcasts it and the pages are not shuffled at all.
    """
    return web_pages.join(latest_fetch_keys(web_pages), on=["url", "page_id"], how="left_semi")


def readable_pages(web_pages: DataFrame) -> DataFrame:
    """Latest fetch of each url, kept only when it succeeded with html."""
    latest = latest_fetches(web_pages)
    return latest.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
