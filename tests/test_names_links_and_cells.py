"""Near names, links and realigned cells, against plain Python over small made-up rows."""

from __future__ import annotations

import datetime
from itertools import combinations

from ringside.operators.links import crawl_frontier
from ringside.operators.near_names import close_names, plain_form
from ringside.operators.realign import realign
from ringside.plans import ragged
from ringside.plans.fighters import likely_same_fighters


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


NAMES = [
    "Ann Lee", "ann  lee", "Änn Lee", "Ann Le", "Ann Leo", "Ann eLe", "An nLee", "Bo", "Bö", "ob", "b", "o", "Ob!", "Bob", "Bobo",
    "Jo Ray", "Jo Rya", "Jo Ray", "Joe Ray", "J Ray", "Zed 1", "Zed 12", "Zed 21", "x́", "x", "\U0001f600a", "\U0001f600b",
]


def test_close_names_equal_all_pairs(spark):
    found = close_names(spark.createDataFrame([(n,) for n in NAMES], "name string")).collect()
    expected = []
    for a, b in combinations(sorted(NAMES, key=str.encode), 2):
        x, y = plain_form(a), plain_form(b)
        if x == y or one_edit(x, y):
            expected.append((a, b, int(x != y)))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_names_that_met_or_fought_on_one_day_are_two_people(spark):
    day = datetime.date(2020, 1, 1)
    later = datetime.date(2021, 1, 1)
    rows = [
        (day, "Fly", "Ann Lee", "Bob", "KO"), (later, "Fly", "Ann Leo", "Cy Ray", None), (later, "Bantam", "Ann Leo", "Di", "Draw"),
        (None, None, "Cy Roy", "Cy Ray", "KO"), (day, None, "Ed Fox", "Di", "KO"), (day, None, "Ed Fix", "Gus", "KO"),
    ]
    catalogue = spark.createDataFrame(rows, "date date, weight_class string, winner string, loser string, method string")
    assert [tuple(r) for r in likely_same_fighters(catalogue).collect()] == [("Ann Lee", "Ann Leo", 1, 1, 2, 1)]


def test_frontier_lists_linked_pages_without_a_good_fetch(spark):
    site = "https://example.org"
    page = """<a href="/b c">b</a><a href=" /b%20c#x ">b</a><a href="http://other.example/?a=1&amp;b=2">o</a><a href="mailto:x@example.org">m</a>
    <!-- <a href="/hidden">h</a> --><script>"<a href='/hidden'>"</script><a href="#top">t</a><a href="/gone">g</a><a>none</a><a href="/100%">p</a>"""
    time = [datetime.datetime(2025, 1, day) for day in range(1, 8)]
    rows = [
        (1, f"{site}/a", time[0], 200, '<a href="/old">old</a>'), (2, f"{site}/a#part", time[1], 200, page), (3, f"{site}/a", time[2], 500, None),
        (4, f"{site}/gone", time[3], 404, None), (5, f"{site}/gone", time[4], 410, None), (6, f"{site}/d", time[5], 200, '<a href="a">a</a><a href="gone">g</a>'),
    ]
    schema = "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string"
    found = sorted(map(tuple, crawl_frontier(spark.createDataFrame(rows, schema)).collect()))
    assert found == [("http://other.example/?a=1&b=2", 1, None), (f"{site}/100%", 1, None), (f"{site}/b c", 1, None), (f"{site}/gone", 2, 410)]
    assert crawl_frontier(spark.createDataFrame(rows, schema).limit(0)).count() == 0


def test_cells_keep_their_order_and_find_their_columns(spark):
    halls, places = ["Arena", "Hall", "Dome"], ["Japan", "Peru", "Chad"]
    rows = [
        ("u", "t", i, str(i), f"event {i}", f"May {i % 28 + 1}, 2020", f"North {halls[i % 3]}", f"Town, {places[i % 3]}", f"{i % 9 + 1},000", f"[{i}]")
        for i in range(60)
    ]
    short = [("u", "t", 90, "90", "short", "East Hall", "City, Peru", "2,500", "[9]", None), ("u", "t", 91, None, "empty", *[None] * 5)]
    schema = "promotion string, " + ", ".join(f"{c} {'int' if c == 'row_idx' else 'string'}" for c in ragged.KEPT + ragged.CELLS)
    table = spark.createDataFrame([("KCL", *row) for row in rows + short + short[:1]], schema)
    found = ragged.realign_short_rows(table)
    own = [tuple(r[c] for c in ("event", *ragged.CELLS)) for r in found.filter("size(lost) = 0").collect()]
    expected = [row[4:] for row in rows] + [("short", None, "East Hall", "City, Peru", "2,500", "[9]")] * 2 + [("empty", *[None] * 5)]
    assert sorted(own, key=str) == sorted(expected, key=str)
    copies = found.filter("size(lost) > 0").collect()
    assert len(copies) == 3 * len(rows)
    whole = {row[4]: dict(zip(ragged.CELLS, row[5:])) for row in rows}
    right = sum(all(r[c] == (None if c in r.lost else whole[r.event][c]) for c in ragged.CELLS) for r in copies)
    assert right >= 0.95 * len(copies)


def test_a_row_never_learns_from_its_own_group(spark):
    schema = "g string, a string, b string"
    complete = spark.createDataFrame([("x", "odd", "1")] * 5 + [("y", "2", "odd")] * 2, schema)
    rows = spark.createDataFrame([("x", "odd", None), ("z", "odd", None)], schema)
    found = {r.g: (r.a, r.b) for r in realign(rows, complete, ["a", "b"], "g").collect()}
    assert found == {"x": (None, "odd"), "z": ("odd", None)}
