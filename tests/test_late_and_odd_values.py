"""Values and rows that are easy to lose: late, oversized or of another type."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ringside.functions.standardize import clock_seconds
from ringside.operators.graph import connected_components
from ringside.operators.html import expand_spans, parse_html


def test_oversized_clock_time_is_a_number(spark):
    df = spark.createDataFrame([("99999999:00",), ("4:05",), ("x",)], "t string")
    assert [r[0] for r in df.select(clock_seconds("t")).collect()] == [5999999940.0, 245.0, None]


def test_row_span_reaches_every_row():
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(1499))
    page = f'<table><tr><td rowspan="1500">a</td><td>first</td></tr>{rows}</table>'
    cells = [item["cells"] for item in parse_html(page) if item["kind"] == "row"]
    grid = expand_spans(cells)
    assert len(grid) == 1500 and all(row[0] == "a" for row in grid) and grid[-1][1] == "1498"


def test_long_chain_and_star_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    edges = spark.createDataFrame(chain + star, "src long, dst long")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).union(spark.createDataFrame([(5000,)], "node long"))
    found = connected_components(nodes, edges).groupBy("component", "size").count().collect()
    assert sorted(map(tuple, found)) == [(0, 301, 301), (1000, 200, 200), (5000, 1, 1)]
