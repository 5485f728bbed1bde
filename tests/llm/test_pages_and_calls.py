"""Main text of made-up pages, and made-up tool calls."""

from __future__ import annotations

import json
import random

import pytest

from ringside.llm.json_schemas import problems
from ringside.llm.main_text import extract_main_text, main_text
from ringside.llm.tool_calls import link_tool_calls, set_levels

PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div id="content"><h1>Title, x</h1><div class="body"><p>One, two &amp; three.<p>Four<br>five   six.</div></div>
<div class="cookie-notice">We use cookies</div><section id="comments"><p>Nice, one, two, three, four</p></section>
<aside>More</aside><form><p>Mail</p></form><script>var p="</p><p>no";</script></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    assert main_text(PAGE) == "Title, x\nOne, two & three.\nFour five six."
    assert [main_text(p) for p in (None, "", "<p>", "plain <b>text", "<!-- open")] == ["", "", "", "plain text", ""]
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "y")], "page_id long, html string, url string")
    assert [r.text.count("\n") for r in extract_main_text(pages).orderBy("page_id").collect()] == [2, 2, 0]


def test_names_that_only_contain_a_listed_word_leave_nothing_out():
    page = """<body><div class="content with-sidebar"><article class="post tag-social"><h1 class="banner">One</h1><p>Two, two</p>
    <h2 id="related-work">Three</h2><p id="notice">Four, four</p><section id="social-history"><p>Five</p></section>
    <h2 id="search">Six</h2><p>Seven</p><div class="box related-posts">More</div><div id="comments">Nice</div></article></div></body>"""
    assert main_text(page).split() == "One Two, two Three Four, four Five Six Seven".split()


def test_short_parts_stay_and_comments_go():
    long = "<p>" + "Many words, one after the other. " * 40 + "</p>"
    page = f"""<body><div id="wrap"><div class="lead"><p>Lead.</p></div><svg width="1"/><section>{long}</section><section><p>Short.</p></section>
    <div class="user-comments"><p>Nice one</p></div><div class="comment-item">Nice two</div><div><a href=/>Link link link</a></div></div></body>"""
    lines = main_text(page).split("\n")
    assert (lines[0], lines[2:]) == ("Lead.", ["Short."])


def test_long_page_keeps_all_its_text():
    assert main_text("<article>" + "<p>a, b</p>" * 20_000 + "</article>").count("a, b") == 20_000


def test_calls_are_linked_ordered_and_checked(spark):
    use = lambda i: json.dumps({"n": {"$result": i}})
    calls = [
        (1, 5, "c", "add", use("b")), (1, 3, "b", "add", use("a")), (1, 1, "a", "add", '{"n": 1}'), (1, 1, "a", "add", '{"n": 1}'),
        (2, 1, "a", "add", '{"n": "x", "m": 1}'), (2, 2, "b", "other", "{"), (3, 1, "x", "add", use("y")), (3, 2, "y", "add", use("x")),
        (None, 1, "a", "add", "{}"), (4, 1, None, "add", "{}"),
    ]
    results = [(1, 2, "a", "é"), (1, 4, "b", None), (1, 9, "a", "late"), (9, 1, "z", "no call")]
    schema = '{"type":"object","required":["n"],"properties":{"n":{"type":"integer"}},"additionalProperties":false}'
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", schema)], "name string, schema string"),
    ).collect()
    rows = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(rows) == 7
    assert [rows[1, i].level for i in "abc"] == [0, 1, 2] and rows[3, "x"].level is None
    assert [rows[1, i].result_turn for i in "abc"] == [2, 4, None]
    assert rows[1, "a"].line == '{"arguments":{"n":1},"id":"a","name":"add","result":"é"}'
    assert rows[2, "a"].problems == "$.m: unknown; $.n: not of type integer" and "JSON" in rows[2, "b"].problems


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_levels_equal_the_longest_chains_of_made_up_calls(spark, coalesce):
    # Calls of two conversations use one to three calls of any earlier turn; the last ones wait for each other.
    r, calls, expected = random.Random(3), [], {}
    for conversation, size in ((1, 3000), (2, 40)):
        for i in range(size):
            used = r.sample(range(max(0, i - 50), i), min(i, r.randint(1, 3)))
            expected[conversation, str(i)] = 1 + max([expected[conversation, str(u)] for u in used], default=-1)
            calls.append((conversation, i, str(i), "add", json.dumps([{"$result": str(u)} for u in used] + [{"$result": "unknown"}])))
        for i, other in ((size, size + 1), (size + 1, size)):
            calls.append((conversation, i, str(i), "add", json.dumps({"$result": str(other)})))
            expected[conversation, str(i)] = None
    r.shuffle(calls)
    df = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    # Without coalescing the long conversation reaches over several tasks.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        found = link_tool_calls(df, results, spark.createDataFrame([], "name string, schema string")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {(row.conv_id, row.call_id): row.level for row in found} == expected


def test_calls_wait_for_those_of_other_tasks():
    calls = [{"call_id": i, "used": used, "least": 0, "level": None} for i, used in (("a", []), ("b", ["a", "elsewhere"]), ("c", ["b"]))]
    set_levels(calls)
    assert [(c["level"], c["least"], c["used"]) for c in calls] == [(0, 0, set()), (None, 1, {"elsewhere"}), (None, 0, {"b"})]


def test_problems_reach_into_lists():
    schema = {"type": "array", "items": {"enum": [1, 2]}}
    assert problems([1, 3], schema) == ["$[1]: not one of the allowed values"] and problems([True], {"items": {"type": "integer"}})


TREE = {"$ref": "#/$defs/node", "$defs": {"node": {"required": ["v"], "properties": {"next": {"$ref": "#/$defs/node"}}}}}


@pytest.mark.parametrize(
    "schema, right, wrong",
    [
        ({"type": ["string", "null"]}, ["a", None], [1, {}]),
        ({"type": "integer", "minimum": 1, "exclusiveMaximum": 5, "multipleOf": 2}, [2, 4.0], [0, 3, 6, True, 2.5]),
        ({"multipleOf": 0.1}, [0.3, "x"], [0.25]),
        ({"minLength": 2, "maxLength": 3, "pattern": "^[a-z$]+$"}, ["ab", "a$", 7], ["a", "abcd", "AB", "ab\n"]),
        ({"const": 1}, [1, 1.0], [True, 2]),
        ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, ["a", 6], [4]),
        ({"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}, [2, 3], [6, 5]),
        ({"not": {"type": "string"}, "allOf": [{"maximum": 3}]}, [3], ["a", 4]),
        ({"if": {"type": "string"}, "then": {"minLength": 2}, "else": {"type": "null"}}, ["ab", None], ["a", 1]),
        ({"minItems": 1, "uniqueItems": True, "contains": {"const": 1}}, [[1, True]], [[], [1, 1], [2]]),
        ({"prefixItems": [{"type": "string"}], "items": False}, [["a"], []], [[1], ["a", 1]]),
        ({"patternProperties": {"^x": {"type": "null"}}, "additionalProperties": {"type": "string"}}, [{"x": None, "a": "b"}], [{"x": 1}, {"a": 1}]),
        ({"dependentRequired": {"a": ["b"]}, "maxProperties": 2}, [{"b": 1}, {"a": 1, "b": 1}], [{"a": 1}, {"a": 1, "b": 1, "c": 1}]),
        (TREE, [{"v": 1, "next": {"v": 2}}], [{"v": 1, "next": {}}]),
    ],
)
def test_every_restriction_of_a_schema_is_checked(schema, right, wrong):
    assert [problems(value, schema) for value in right] == [[]] * len(right)
    assert all(problems(value, schema) for value in wrong)
    assert problems({"$result": "a"}, schema) == []


def test_what_cannot_be_checked_is_reported():
    assert problems({}, {"unevaluatedProperties": False}) == ["schema: unevaluatedProperties is not supported"]
    assert problems(1, {"not": {"$ref": "http://example.org/a"}})[-1] == "schema: $ref http://example.org/a is not supported"
    for schema in ({"$ref": "#"}, {"minimum": "a"}, [], {"type": 3}):
        assert "schema can't be used" in problems(1, schema)[0]
    either = {"oneOf": [{"properties": {"a": {"type": "string"}}}, {"properties": {"a": {"type": "null"}}}]}
    assert problems({"a": {"$result": "b"}}, either) == []
