"""Linked layer: each event joined to its fights.

Event lists and result pages spell event names differently, so every
promotion has its own set of linkage rules (see :mod:`ringside.operators.linkage`
for how the rules run as equi-joins).  KCL events and fights share a content
id and join directly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import head, no_colons, numerals_to_digits, tail
from ringside.operators.linkage import ROWS_A_TASK, Rules, link_rows, name_pairs, name_sizes
from ringside.plans import processed as P
from ringside.session import stored

# Name rewrites for VEL: the event list abbreviates the promotion, result pages
# spell it out, and two result headings carry other names for the same event.
VEL_SHORT = "VEL:"
VEL_LONG = "Velmora Championship:"
VEL_ROAD_SHORT = "Road to VEL:"
VEL_ROAD_LONG = "Road to Velmora Championship:"
VEL_RESULT_CORRECTIONS = (
    ("Velmora Season Opener", "VEL 1: First Light"),
    ("Road to Velmora Championship: Night of Rivals 17", "Road to VEL 8: Night of Rivals"),
)
VEL_SERIES = "Hero Series"
VEL_SERIES_PREFIX = "VEL Hero Series"

BRW_ALIAS_PREFIX = "Brasswing "

EN_DASH = "–"


def vel_event_name(e: Column) -> Column:
    """e1: the event-list name with the promotion spelled out."""
    return F.replace(e, F.lit(VEL_SHORT), F.lit(VEL_LONG))


def vel_result_base(r: Column) -> Column:
    """r1: the result name with ``Road to VEL:`` spelled out."""
    return F.replace(r, F.lit(VEL_ROAD_SHORT), F.lit(VEL_ROAD_LONG))


def vel_result_name(r: Column) -> Column:
    """r2: r1 after the manual corrections, applied in order."""
    out = vel_result_base(r)
    for old, new in VEL_RESULT_CORRECTIONS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def _subtitle(x: Column) -> Column:
    return F.lower(F.trim(tail(x, ":")))


def _vel_fallback_key() -> Column:
    e1 = vel_event_name(F.col("event"))
    prefix = F.when(e1.startswith(VEL_SERIES_PREFIX), F.lit(VEL_SERIES_PREFIX)).otherwise(F.lit(""))
    key = F.concat(prefix, F.lit(" "), F.date_format(F.col("date"), "MMMM"))
    return F.when(e1.contains(VEL_SERIES), key)


VEL_RULES = Rules(
    left=(
        lambda: vel_event_name(F.col("event")),
        lambda: head(F.col("event"), ":"),
        lambda: _subtitle(vel_event_name(F.col("event"))),
        lambda: numerals_to_digits(vel_event_name(F.col("event"))),
    ),
    right=(
        lambda: vel_result_name(F.col("event_name")),
        lambda: vel_result_name(F.col("event_name")),
        lambda: _subtitle(vel_result_base(F.col("event_name"))),
        lambda: vel_result_name(F.col("event_name")),
    ),
    fallback=(_vel_fallback_key, lambda: vel_result_name(F.col("event_name"))),
)

BRW_RULES = Rules(
    left=(
        lambda: F.col("event"),
        lambda: F.concat(F.lit(BRW_ALIAS_PREFIX), tail(F.col("event"), "/")),
        lambda: head(F.col("event"), ":"),
        lambda: F.col("event"),
    ),
    right=(
        lambda: F.col("event_name"),
        lambda: tail(F.col("event_name"), "/"),
        lambda: F.col("event_name"),
        lambda: head(F.col("event_name"), "/"),
    ),
)

TDW_RULES = Rules(
    left=(
        lambda: F.col("event"),
        lambda: no_colons(F.col("event")),
        lambda: no_colons(F.col("event")),
        lambda: head(F.col("event"), ":"),
    ),
    right=(
        lambda: F.col("event_name"),
        lambda: F.col("event_name"),
        lambda: no_colons(F.col("event_name")),
        lambda: no_colons(F.col("event_name")),
    ),
)


@dataclass(frozen=True)
class LinkSpec:
    rules: Rules
    left_ids: tuple[str, ...]
    null_safe: tuple[str, ...] = ()


LINK_SPECS = {
    "VEL": LinkSpec(VEL_RULES, ("event", "date"), ("date",)),
    "BRW": LinkSpec(BRW_RULES, ("event",)),
    "TDW": LinkSpec(TDW_RULES, ("event",)),
}


def linkage_pairs(events: DataFrame, fights: DataFrame, promotion: str) -> DataFrame:
    """Distinct linked (event[, date], event_name) pairs with their deciding rule."""
    spec = LINK_SPECS[promotion]
    return name_pairs(events, fights, spec.rules, spec.left_ids, "event_name", spec.null_safe)


def link_promotion(events: DataFrame, fights: DataFrame, promotion: str, pairs: DataFrame | None = None) -> DataFrame:
    """Processed events left-joined to processed fights by the promotion's rules,
    with the promotion's final touches (unsorted).  ``pairs`` are the linked names,
    where the caller has them already.

    The fights' names are written once with their numbers of rows, and so are the pairs, so
    that what reads them doesn't look for the names of all fights again."""
    spec = LINK_SPECS[promotion]
    sizes = name_sizes(fights, "event_name")
    pairs = stored(linkage_pairs(events, sizes, promotion) if pairs is None else pairs, "name-pairs")
    finish = {"VEL": _finished_velmora, "BRW": _finished_brasswing}.get(promotion)
    return link_rows(events, fights, pairs, spec.left_ids, "event_name", spec.null_safe, sizes, finish)


def _finished_velmora(events: DataFrame) -> DataFrame:
    cancelled = F.when(F.col("event_num") == EN_DASH, F.lit("cancelled")).otherwise(F.col("event_num"))
    return events.withColumns({"event": vel_event_name(F.col("event")), "event_num": cancelled})


def _finished_brasswing(events: DataFrame) -> DataFrame:
    numbered = F.col("event_num").rlike("^[0-9]+$")
    return events.withColumn("event_num", F.when(numbered, F.col("event_num")).otherwise(F.lit("cancelled")))


def newest_first(df: DataFrame, fights: int = 0) -> DataFrame:
    """Order by date, newest first, NULL dates last.  Rows of one date, or without
    one, are ordered by event and fighters, so they can be spread over several tasks
    even if one event has a large share of all rows.

    ``fights`` is about how many rows there are.  If they are many, the number of tasks
    follows it, so that a task sorts no more rows of a large table than of a small one."""
    order = [F.col("date").desc_nulls_last(), F.col("event"), F.col("winner"), F.col("loser")]
    tasks = math.ceil(fights / ROWS_A_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.orderBy(*order)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def payload_fights(payloads: DataFrame) -> int:
    """The number of rows in the stored result tables."""
    return payloads.filter(F.col("rows").isNotNull()).agg(F.sum(F.size("rows"))).first()[0] or 0


def linked_promotion(event_rows: DataFrame, fight_rows: DataFrame, promotion: str) -> DataFrame:
    events = P.processed_events(event_rows, promotion)
    fights = P.processed_results(fight_rows, promotion)
    return link_promotion(events, fights, promotion)


def linked_velmora(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    return newest_first(linked_promotion(event_rows, fight_rows, "VEL"), P.rows_of(fight_rows, "VEL").count())


def linked_brasswing(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    return newest_first(linked_promotion(event_rows, fight_rows, "BRW"), P.rows_of(fight_rows, "BRW").count())


def linked_tidewater(event_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    return newest_first(linked_promotion(event_rows, fight_rows, "TDW"), P.rows_of(fight_rows, "TDW").count())


KESTREL_COLUMNS = [
    "event_num", "event", "date", "venue", "city", "state", "country", "attendance",
    "weight_class", "winner", "loser", "method", "round", "time", "fight_card",
]


def join_kestrel(events: DataFrame, fights: DataFrame) -> DataFrame:
    """Processed KCL events and payload fights share the event's content id:
    an inner equi-join on it (repeated inputs repeat pairs)."""
    joined = events.join(fights.drop("event_name"), on="event_id", how="inner")
    return joined.select(*KESTREL_COLUMNS)


def link_kestrel(event_rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """KCL events linked to their payload fights, from the raw tables."""
    return join_kestrel(P.processed_events_kestrel(event_rows), P.processed_payload_results(payloads))


def linked_kestrel(event_rows: DataFrame, payloads: DataFrame) -> DataFrame:
    return newest_first(link_kestrel(event_rows, payloads), payload_fights(payloads))
