"""Linkage audits: what linked, what did not, by which rule, and why.

All of these work on distinct names and name pairs (see
:func:`ringside.plans.linked.linkage_pairs`), so their cost follows the number
of names, not the number of fights, except where a fight count is asked for,
which is pre-aggregated per name before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import head, tail
from ringside.functions.text import remove_literal, strip_ws
from ringside.operators.graph import connected_components
from ringside.operators.linkage import unlinked
from ringside.plans import linked as L
from ringside.plans import processed as P
from ringside.session import shared_dir

LINKED_PROMOTIONS = ("VEL", "BRW", "TDW")


def _sides(event_rows: DataFrame, fight_rows: DataFrame, promotion: str) -> tuple[DataFrame, DataFrame]:
    return P.processed_events(event_rows, promotion), P.processed_results(fight_rows, promotion)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def linkage_audit(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    """Full outer match of distinct event names and result names per promotion:
    ``matched`` pairs with their lowest rule, ``event_only`` and ``result_only``."""
    frames = []
    for code in LINKED_PROMOTIONS:
        events, fights = _sides(event_rows, fight_rows, code)
        pairs = L.linkage_pairs(events, fights, code)
        matched = pairs.groupBy("event", "event_name").agg(F.min("rule").alias("rule"))
        event_names = events.select("event").distinct()
        result_names = fights.select("event_name").filter(F.col("event_name").isNotNull()).distinct()
        event_only = event_names.join(matched.select("event"), on="event", how="left_anti")
        result_only = result_names.join(matched.select("event_name"), on="event_name", how="left_anti")
        frames += [
            matched.select(
                F.lit(code).alias("promotion"), "event", "event_name",
                F.lit("matched").alias("status"), F.col("rule").cast("int").alias("rule"),
            ),
            event_only.select(
                F.lit(code).alias("promotion"), "event", F.lit(None).cast("string").alias("event_name"),
                F.lit("event_only").alias("status"), F.lit(None).cast("int").alias("rule"),
            ),
            result_only.select(
                F.lit(code).alias("promotion"), F.lit(None).cast("string").alias("event"), "event_name",
                F.lit("result_only").alias("status"), F.lit(None).cast("int").alias("rule"),
            ),
        ]
    return _union_all(frames)


def unmatched_events(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    """Distinct (promotion, event, date) of events that no rule links to a fight,
    with the event named as the linked table shows it."""
    frames = []
    for code in LINKED_PROMOTIONS:
        events, fights = _sides(event_rows, fight_rows, code)
        spec = L.LINK_SPECS[code]
        pairs = L.linkage_pairs(events, fights, code)
        rest = unlinked(events, pairs, spec.left_ids, spec.null_safe)
        name = L.vel_event_name(F.col("event")) if code == "VEL" else F.col("event")
        frames.append(rest.select(F.lit(code).alias("promotion"), name.alias("event"), "date"))
    return _union_all(frames).distinct()


def latest_unmatched_events(event_rows: DataFrame, fight_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent unmatched events per promotion, ranked.

    ``row_number() <= n`` over a window lets Spark keep only the top rows of each
    partition before the shuffle (a group limit), so a promotion with very many
    unmatched events does not send them all to one task.
    """
    w = Window.partitionBy("promotion").orderBy(F.col("date").desc_nulls_last(), F.col("event").asc())
    ranked = unmatched_events(event_rows, fight_rows).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("promotion", F.col("rank").cast("int"), "event", "date")


def linkage_rule_stats(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    """Matched name pairs and the fights behind them, per promotion and rule."""
    audit = linkage_audit(event_rows, fight_rows).filter(F.col("status") == "matched")
    names = audit.groupBy("promotion", "rule").agg(F.count("*").alias("names"))
    frames = []
    for code in LINKED_PROMOTIONS:
        frames.append(
            P.processed_results(fight_rows, code)
            .groupBy("event_name").agg(F.count("*").alias("n"))
            .withColumn("promotion", F.lit(code))
        )
    per_name = _union_all(frames)
    fights = (
        audit.select("promotion", "rule", "event_name").distinct()
        .join(per_name, on=["promotion", "event_name"], how="inner")
        .groupBy("promotion", "rule").agg(F.sum("n").alias("fights"))
    )
    return names.join(fights, on=["promotion", "rule"], how="left").select(
        "promotion", "rule", "names", F.coalesce("fights", F.lit(0)).cast("bigint").alias("fights")
    )


def shared_link_keys(event_rows: DataFrame) -> DataFrame:
    """Left-side linkage keys derived from two or more distinct event names."""
    frames = []
    for code in LINKED_PROMOTIONS:
        spec = L.LINK_SPECS[code]
        events = P.processed_events(event_rows, code).select(*spec.left_ids).distinct()
        keys = [k() for k in spec.rules.left]
        if spec.rules.fallback is not None:
            keys.append(spec.rules.fallback[0]())
        frames.append(
            events.select("event", F.posexplode(F.array(*keys)).alias("pos", "link_key"))
            .filter(F.col("link_key").isNotNull())
            .select(F.lit(code).alias("promotion"), (F.col("pos") + 1).cast("int").alias("rule"), "link_key", "event")
        )
    return (
        _union_all(frames)
        .groupBy("promotion", "rule", "link_key")
        .agg(F.countDistinct("event").alias("events"))
        .filter(F.col("events") >= 2)
    )


# Tests of a VEL result heading against the raw event names, as (name key,
# event key) pairs: exact, the promotion's long name shortened, the subtitle
# after the last colon, and the title before the first colon.
def _orphan_tests():
    return [
        (lambda c: c, lambda c: c),
        (lambda c: F.replace(c, F.lit("Velmora Championship"), F.lit("VEL")), lambda c: c),
        (lambda c: strip_ws(tail(c, ":")), lambda c: strip_ws(tail(c, ":"))),
        (lambda c: strip_ws(head(c, ":")), lambda c: strip_ws(head(c, ":"))),
    ]


def orphan_result_names(event_rows: DataFrame, fight_rows: DataFrame, promotion: str = "VEL") -> DataFrame:
    """Result names that none of four loose tests connects to an event name."""
    events = P.rows_of(event_rows, promotion).select("event").filter(F.col("event").isNotNull()).distinct()
    names = (
        P.rows_of(fight_rows, promotion)
        .select(remove_literal(F.col("event_name"), "[edit]").alias("event_name"))
        .filter(F.col("event_name").isNotNull())
        .distinct()
    )
    tests = _orphan_tests()
    nk = names.select(
        "event_name",
        F.posexplode(F.array(*[t[0](F.col("event_name")) for t in tests])).alias("test", "key"),
    )
    ek = events.select(F.posexplode(F.array(*[t[1](F.col("event")) for t in tests])).alias("test", "key")).distinct()
    hit = nk.join(ek, on=["test", "key"], how="left_semi").select("event_name").distinct()
    return names.join(hit, on="event_name", how="left_anti")


def event_alias_components(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    """Alias clusters: names connected through matched linkage pairs."""
    shared_dir(event_rows.sparkSession)
    audit = linkage_audit(event_rows, fight_rows).checkpoint()
    nodes = audit.select("promotion", F.col("event").alias("node")).unionByName(
        audit.select("promotion", F.col("event_name").alias("node"))
    ).filter(F.col("node").isNotNull()).distinct()
    edges = audit.filter(F.col("status") == "matched").select(
        "promotion", F.col("event").alias("src"), F.col("event_name").alias("dst")
    )
    comps = connected_components(nodes, edges, ["promotion"])
    return comps.select("promotion", F.col("node").alias("name"), "component", F.col("size").cast("bigint"))
