"""Results of pages whose layout changed, and what changed between fetches; the pages are
made up for the tests."""

from __future__ import annotations

import datetime

from ringside.operators.html import parse_pages
from ringside.operators.outline import with_sections

HEADER = "<tr><th colspan=8>Main card</th></tr><tr><th>Weight class</th><th></th><th></th><th></th><th>Method</th><th>Round</th><th>Time</th><th>Notes</th></tr>"


def table(css: str, *bouts: tuple[str, str]) -> str:
    rows = "".join(f"<tr><td>Fly</td><td>{w}</td><td>def.</td><td>{l}</td><td>KO</td><td>1</td><td>2:00</td><td></td></tr>" for w, l in bouts)
    return f"<table class={css}>{HEADER}{rows}</table>"


def event(name: str, *below: str) -> str:
    return f"<h2><span class=mw-headline>{name}</span>[edit]</h2><table class=infobox><tr><td>x</td></tr></table>" + "".join(below)


def results(*tables: str) -> str:
    return "<h3><span class=mw-headline>Background</span></h3><h3><span class=mw-headline>Results</span></h3>" + "".join(tables)


AB, CD = ("Ann", "Bo"), ("Cy", "Di")
PAGES = {
    "one": event("First", table("toccolours", AB)) + event("Second", table("toccolours"), table("wikitable", CD)) + event("Third"),
    "two": event("First", results(table("wikitable", AB))) + event("Second", "<h3>Background</h3>") + event("Third", results(table("wikitable", CD))),
    "none": event("First") + "<h2>References</h2>",
}


def test_headings_govern_up_to_the_next_of_their_level(spark):
    html = "<h1>a</h1><h3>b</h3><table></table><h2>c</h2><h3>d</h3><table></table><h2>e</h2><table></table>"
    items = parse_pages(spark.createDataFrame([("u", html)], "url string, html string"))
    tables = with_sections(items).filter("kind = 'table'").orderBy("pos").collect()
    assert [[h.text for h in t.sections] for t in tables] == [["a", "b"], ["a", "c", "d"], ["a", "e"]]


def fetches(spark, versions):
    start = datetime.datetime(2025, 1, 1)
    rows = [(i + 1, url, start + datetime.timedelta(days=i), status, html) for i, (url, status, html) in enumerate(versions)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
