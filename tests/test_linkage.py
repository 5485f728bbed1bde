"""The any-key linkage equals a plain OR join, and never plans a nested loop.

Names are made up; they are drawn from a tiny alphabet so that many of them
collide under the rules.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringside.plans import linked as L

ALPHABET = st.sampled_from(["A", "B", ":", "/", " ", "Brasswing ", "I"])
NAME = st.one_of(st.none(), st.lists(ALPHABET, min_size=1, max_size=4).map("".join))


def _head(x, d):
    return x.split(d, 1)[0]


def _tail(x, d):
    return x.rsplit(d, 1)[-1]


def _brw_rules(e, r):
    if e is None or r is None:
        return False
    return (
        e == r
        or "Brasswing " + _tail(e, "/") == _tail(r, "/")
        or _head(e, ":") == r
        or e == _head(r, "/")
    )


def _tdw_rules(e, r):
    if e is None or r is None:
        return False
    def nc(x):
        return x.replace(":", "")

    return e == r or nc(e) == r or nc(e) == nc(r) or _head(e, ":") == nc(r)


def _brute(events, fights, rule):
    out = []
    for i, e in enumerate(events):
        hits = [j for j, r in enumerate(fights) if rule(e, r)]
        if hits:
            out += [(i, j) for j in hits]
        else:
            out.append((i, None))
    return Counter(out)


def _frames(spark, events, fights):
    ev = spark.createDataFrame([(str(i), e) for i, e in enumerate(events)], "event_num string, event string")
    ev = ev.select("event_num", "event", *[F.lit(None).cast(t).alias(c) for c, t in
                   [("date", "date"), ("venue", "string"), ("city", "string"), ("state", "string"), ("country", "string"), ("attendance", "int")]])
    fr = spark.createDataFrame([(str(j), r) for j, r in enumerate(fights)], "winner string, event_name string")
    return ev, fr


@settings(max_examples=15, deadline=None)
@given(st.lists(NAME, min_size=1, max_size=6), st.lists(NAME, min_size=0, max_size=6))
def test_any_key_join_equals_or_join(spark, events, fights):
    ev, fr = _frames(spark, events, fights)
    for code, rule in (("TDW", _tdw_rules), ("BRW", _brw_rules)):
        if code == "BRW":
            got = L.link_rows(ev, fr, L.linkage_pairs(ev, fr, code), ["event"], "event_name")
        else:
            got = L.link_promotion(ev, fr, code)
        ours = Counter((int(r.event_num), None if r.winner is None else int(r.winner)) for r in got.collect())
        assert ours == _brute(events, fights, rule)


def test_linkage_plans_have_no_nested_loop_or_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ev = spark.read.parquet(f"{root}/event_rows.parquet")
    fr = spark.read.parquet(f"{root}/fight_rows.parquet")
    for fn in (L.linked_velmora, L.linked_brasswing, L.linked_tidewater):
        plan = fn(ev, fr)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_large_name_is_joined_by_several_tasks(spark, monkeypatch):
    from ringside.operators import linkage

    monkeypatch.setattr(linkage, "ROWS_A_TASK", 50, raising=False)
    event = spark.createDataFrame([("1", "Brasswing 1", "A hall"), ("1", "Brasswing 1", "A hall"), ("–", "Brasswing 2", None)], "event_num string, event string, venue string")
    # Every fight is there twice.
    fights = spark.createDataFrame([("Brasswing 1", str(i % 500)) for i in range(1000)] + [("Brasswing 9", "x")], "event_name string, winner string")
    linked = L.link_promotion(event, fights, "BRW")
    rows = linked.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(r.winner for r in rows) == Counter([None, *map(str, range(500))])
    assert {(r.event, r.event_num, r.event_name) for r in rows} == {("Brasswing 1", "1", "Brasswing 1"), ("Brasswing 2", "cancelled", None)}
    tasks = Counter(r.task for r in rows if r.winner)
    assert len(tasks) > 3 and max(tasks.values()) < 250


def test_rows_of_one_event_are_sorted_by_several_tasks(spark):
    rows = spark.range(4000).selectExpr("date'2020-01-01' as date", "'Brasswing 1' as event", "cast(id as string) as winner", "'' as loser")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        tasks = L.newest_first(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    finally:
        spark.conf.unset(coalesce)
    assert sum(tasks) == 4000 and max(tasks) < 2000


def test_more_fights_are_sorted_by_more_tasks(spark):
    rows = spark.range(4000).selectExpr("date'2020-01-01' + cast(id % 90 as int) as date", "'Brasswing 1' as event", "cast(id as string) as winner", "'' as loser")
    ordered = L.newest_first(rows, 30 * L.ROWS_A_TASK)
    assert max(Counter(r.task for r in ordered.withColumn("task", F.spark_partition_id()).collect()).values()) < 400
    found = [(r.date, r.winner) for r in ordered.collect()]
    assert found == sorted(sorted(found, key=lambda r: r[1]), key=lambda r: r[0], reverse=True) and len(found) == 4000


def test_tasks_that_join_a_large_name_are_of_nearly_equal_size(spark, monkeypatch):
    from ringside.operators import linkage

    monkeypatch.setattr(linkage, "ROWS_A_TASK", 1000)
    event = spark.createDataFrame([("1", "Brasswing 1")], "event_num string, event string")
    fights = spark.createDataFrame([("Brasswing 1", str(i)) for i in range(40_000)], "event_name string, winner string")
    linked = L.link_promotion(event, fights, "BRW").withColumn("task", F.spark_partition_id())
    tasks = Counter(r.task for r in linked.collect())
    assert sum(tasks.values()) == 40_000 and max(tasks.values()) < 2500
