"""Column standardisation on small made-up values, including bad ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ringside.functions import (
    DAY_FIRST, MONTH_FIRST, clock_seconds, fighter_name, integer_part, name_key, numerals_to_digits,
    parse_date, split_location, split_parts,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_first_format_that_parses(spark):
    got = _one(spark, ["June 5, 2021", "5 June 2021", "June 5, 2021[3]", "Jun 5, 2021", None, "TBD"],
               lambda c: parse_date(c, (MONTH_FIRST, DAY_FIRST)))
    d = datetime.date(2021, 6, 5)
    assert got == [d, d, None, None, None, None]


def test_integer_part(spark):
    vals = ["12,345", "12.077", "4,000[7]", "Cancelled", "—", None, "99999999999", "1e3"]
    assert _one(spark, vals, integer_part) == [12345, 12, None, None, None, None, None, None]
    assert _one(spark, ["4,297", "42"], lambda c: integer_part(c, strip_commas=False)) == [None, 42]


def test_clock_seconds(spark):
    vals = ["4:42", "2.30", "1:02:03", "N/A", "—", "5", None, "a:b"]
    assert _one(spark, vals, clock_seconds) == [282.0, 150.0, 62.0, None, None, None, None, None]


def test_split_location(spark):
    df = spark.createDataFrame([("A, B, C",), ("A, B",), ("A",), ("A, B, C, D!",), (None,)], "v string")
    c, s, k = split_location("v")
    got = [tuple(r) for r in df.select(c, s, k).collect()]
    assert got == [("A", " B", " C"), (None, "A", " B"), (None, "A", "A"), (None, "A", " D"), (None, None, None)]


def test_split_parts_pads_and_ignores_extra(spark):
    df = spark.createDataFrame([("Cup 9: Ash vs. Oak",), ("Solo",), (None,)], "v string")
    got = [tuple(r) for r in df.select(*split_parts("v", r":| vs\. ", 3)).collect()]
    assert got == [("Cup 9", " Ash", "Oak"), ("Solo", None, None), (None, None, None)]


def test_numerals_whole_words_only(spark):
    vals = ["Series IX", "Series XI", "I II III", "Ivan", "VEL: X-Men", None]
    assert _one(spark, vals, numerals_to_digits) == ["Series 9", "Series XI", "1 2 3", "Ivan", "VEL: 10-Men", None]


def test_names(spark):
    assert _one(spark, ["  Ann Bo ", " ", None], fighter_name) == ["Ann Bo", None, None]
    assert _one(spark, ["Ann  BO ", " x "], name_key) == ["ann bo", "x"]
