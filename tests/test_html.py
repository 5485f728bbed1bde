"""Page parsing and the harvests built on it, on small hand-written pages.

All names, hosts and results below are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ringside.operators.html import expand_spans, latest_fetches, parse_html, readable_pages

W = "https://wiki.example.org/wiki/"


def _cells(*texts, rowspan=None, colspan=None):
    return [{"text": t, "rowspan": (rowspan or {}).get(i, 1), "colspan": (colspan or {}).get(i, 1)} for i, t in enumerate(texts)]


def test_expand_spans_repeats_spanned_text():
    rows = [
        _cells("a", "b", "c", rowspan={1: 2}),
        _cells("d", "e"),
        _cells("f", colspan={0: 3}),
    ]
    assert expand_spans(rows) == [["a", "b", "c"], ["d", "b", "e"], ["f", "f", "f"]]


def test_expand_spans_drops_spans_past_the_end():
    assert expand_spans([_cells("a", rowspan={0: 5})]) == [["a"]]


def test_parse_html_records_in_document_order():
    html = (
        "<h1>Title</h1><h2><span class='mw-headline'>Ev &amp; 1</span><span>[edit]</span></h2>"
        "<table class='x y' id='t'><tr><th>H</th></tr><tr><td> a&nbsp;</td><td><a href='/l'>L</a> <span>s</span></td></tr>"
        "<tr><td>unclosed<td>next</table><p>open para<table><tr><td>2</td></tr></table>"
    )
    items = parse_html(html)
    kinds = [(i["kind"], i.get("table_idx"), i.get("row_idx")) for i in items]
    assert kinds == [
        ("heading", None, None), ("heading", None, None), ("table", 0, None),
        ("row", 0, 0), ("row", 0, 1), ("row", 0, 2), ("table", 1, None), ("row", 1, 0),
    ]
    h2 = items[1]
    assert h2["text"] == "Ev & 1[edit]" and h2["headline"] == "Ev & 1" and h2["level"] == 2
    assert items[2]["classes"] == ["x", "y"] and items[2]["table_id"] == "t"
    row = items[4]
    assert [c["text"] for c in row["cells"]] == ["a", "L s"]
    assert row["cells"][1]["href"] == "/l" and row["cells"][1]["anchor_text"] == "L" and row["cells"][1]["span_text"] == "s"
    assert items[5]["grid"] == ["unclosed", "next"]


def test_script_text_is_not_markup():
    items = parse_html("<script>var s = \"</p><table>\";</script><table><tr><td>x</td></tr></table>")
    assert [i["kind"] for i in items] == ["table", "row"]


def _pages(spark, pages):
    return spark.createDataFrame(pages, "url string, html string")


def test_latest_fetch_wins_and_failures_are_kept(spark):
    t = datetime.datetime
    rows = [
        (1, "u1", t(2025, 1, 1), 200, "<p>old</p>"),
        (2, "u1", t(2025, 1, 2), 200, "<p>new</p>"),
        (3, "u2", t(2025, 1, 5), 200, "<p>a</p>"),
        (4, "u2", t(2025, 1, 5), 404, None),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    latest = {r.url: r.page_id for r in latest_fetches(df).collect()}
    assert latest == {"u1": 2, "u2": 4}
    assert [r.url for r in readable_pages(df).collect()] == ["u1"]


RESULTS_PAGE = (
    "<h1>Results</h1>"
    "<h2><span class='mw-headline'>Brasswing 7</span><span>[edit]</span></h2>"
    "<table class='infobox'><tr><td>v</td></tr></table>"
    "<table class='toccolours'><tr><th colspan='4'>Main card</th></tr>"
    "<tr><th>Weight class</th><th></th><th></th><th></th><th>Method</th><th>Round</th><th>Time</th></tr>"
    "<tr><td>Heavy</td><td>Ann</td><td>def.</td><td>Bo</td><td>KO</td><td>1</td><td>0:30</td></tr>"
    "<tr><th colspan='7'>Prelims</th></tr>"
    "<tr><td>Light</td><td>Cy</td><td>def.</td><td>Di</td><td>Decision</td><td>3</td><td></td></tr></table>"
    "<h2><span class='mw-headline'>Brasswing 8</span></h2>"
    "<h2><span class='mw-headline'>Brasswing Tournament bracket</span></h2>"
    "<table class='toccolours'><tr><th>x</th></tr><tr><th>Weight class</th><th></th><th></th><th></th></tr>"
    "<tr><td>Fly</td><td>Ed</td><td>def.</td><td>Fi</td></tr></table>"
)
INDEX_PAGE = (
    "<table class='wikitable sortable'><tr><th>Page</th></tr>"
    "<tr><td><a href='/wiki/BRW_results_1#Results'>one</a> <a href='/wiki/Help'>?</a></td></tr>"
    "<tr><td>no link</td></tr><tr><td><a href='/wiki/BRW_results_2'>two</a></td></tr></table>"
)
