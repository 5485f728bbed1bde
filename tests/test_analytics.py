"""Sketch accuracy, connected components and streaming against brute force."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ringside import datasets as D
from ringside.operators.graph import connected_components
from ringside.plans import analytics as A


def test_distinct_fighter_estimates(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        cat = D._catalogue(spark, f"{data_dir}/{folder}")
        est = {(r.organization, r.year): r.fighters for r in A.approx_distinct_fighters(cat).collect()}
        sides = A.fighter_sides(cat.filter(F.col("date").isNotNull()), "organization", "date")
        exact = {
            (r.organization, r.year): r.n
            for r in sides.groupBy("organization", F.year("date").alias("year")).agg(F.count_distinct("fighter").alias("n")).collect()
        }
        assert est.keys() == exact.keys()
        for k, n in exact.items():
            if n < 100:
                assert est[k] == n
            else:
                assert abs(est[k] - n) <= 0.05 * n


def test_attendance_quantiles_rank_bound(spark, data_dir):
    ev = spark.read.parquet(f"{data_dir}/sf0.01/event_rows.parquet")
    values = defaultdict(list)
    for r in A.tagged_events(ev, A.ATTENDANCE_SOURCES, ["attendance"]).collect():
        if r.attendance is not None:
            values[r.promotion].append(r.attendance)
    for r in A.approx_attendance_quantiles(ev).collect():
        xs = sorted(values[r.promotion])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    size = Counter(comp.values())
    return {n: (c, size[c]) for n, c in comp.items()}


def test_connected_components_match_union_find(spark):
    # a chain, a star, a self loop and isolated nodes (made-up ids)
    edges = [("n%02d" % i, "n%02d" % (i + 1)) for i in range(12)] + [("s", "t%d" % i) for i in range(5)] + [("z", "z")]
    nodes = sorted({x for e in edges for x in e} | {"lonely"})
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_stream_page_harvest_equals_batch_harvests(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    streamed = D.stream_page_harvest(spark, root)
    batch = None
    for code, fn in (("VEL", D.raw_results_velmora), ("BRW", D.raw_results_brasswing), ("TDW", D.raw_results_tidewater)):
        df = fn(spark, root)
        if "link" not in df.columns:
            df = df.withColumn("link", F.lit(None).cast("string"))
        df = df.withColumn("promotion", F.lit(code)).select(*streamed.columns)
        batch = df if batch is None else batch.unionByName(df)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_harvest_quarantine_lists_only_unusable_inputs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    q = D.harvest_quarantine(spark, root).collect()
    assert {r.job for r in q} <= {
        "raw_event_lists", "raw_results_velmora", "raw_results_brasswing", "raw_results_tidewater", "raw_results_by_title",
    }
    harvested = {r.source_url for r in D.raw_results_velmora(spark, root).select("source_url").distinct().collect()}
    assert not harvested & {r.url for r in q if r.job == "raw_results_velmora"}
    failed = {r.event for r in D.raw_results_by_title(spark, root).filter("status = 'failed'").collect()}
    assert len([r for r in q if r.job == "raw_results_by_title"]) == len(failed)
