"""Processed layer: typed, repaired event lists and fight results.

Each promotion's event list and result table is scraped with its own quirks,
so each gets a profile: which date layouts it uses, whether counts carry
thousands separators, which columns use a dash for "unknown".  The
transforms are single projections over the raw rows (plus, for the ragged
KCL list, one window per page table and one small lookup join).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions import (
    DAY_FIRST,
    ISO_DATE,
    MONTH_FIRST,
    SHORT_MONTH_FIRST,
    clock_seconds,
    content_id,
    integer_part,
    nullify,
    parse_date,
    split_location,
    split_parts,
)
from ringside.operators.repair import (
    backfill_from_peers,
    drop_malformed_times,
    forward_fill,
    relocate_cells,
    shift_cells_right,
)
from ringside.operators.sections import label_sections

EVENT_COLUMNS = ["event_num", "event", "date", "venue", "city", "state", "country", "attendance"]


@dataclass(frozen=True)
class EventProfile:
    """How one promotion's event list is typed."""

    date_formats: tuple[str, ...] = (MONTH_FIRST,)
    strip_commas: bool = True
    dash_columns: tuple[str, ...] = ()
    has_attendance: bool = True


EVENT_PROFILES = {
    "VEL": EventProfile((MONTH_FIRST, DAY_FIRST), True, ("venue", "location")),
    "BRW": EventProfile((MONTH_FIRST,), False, ()),
    "TDW": EventProfile((MONTH_FIRST, DAY_FIRST), True, ("venue", "location")),
    "ORM": EventProfile((MONTH_FIRST,), True, ("location",), has_attendance=False),
}


def rows_of(df: DataFrame, promotion: str) -> DataFrame:
    return df.filter(F.col("promotion") == promotion)


def typed_events(rows: DataFrame, profile: EventProfile) -> DataFrame:
    """Type one promotion's raw event-list rows: one output row per input row."""
    venue = nullify("venue") if "venue" in profile.dash_columns else F.col("venue")
    location = nullify("location") if "location" in profile.dash_columns else F.col("location")
    city, state, country = split_location(location)
    cols = [
        F.col("num").alias("event_num"),
        F.col("event"),
        parse_date("date", profile.date_formats).alias("date"),
        venue.alias("venue"),
        city.alias("city"),
        state.alias("state"),
        country.alias("country"),
    ]
    if profile.has_attendance:
        cols.append(integer_part("attendance", profile.strip_commas).alias("attendance"))
    return rows.select(*cols)


def processed_events(event_rows: DataFrame, promotion: str) -> DataFrame:
    return typed_events(rows_of(event_rows, promotion), EVENT_PROFILES[promotion])


# --- KCL: the ragged event list ---------------------------------------------

KCL_DATE_FORMATS = (MONTH_FIRST, DAY_FIRST, SHORT_MONTH_FIRST, ISO_DATE)
_RAGGED = ["date", "venue", "location", "attendance"]


def repair_ragged_events(rows: DataFrame) -> DataFrame:
    """Put shifted cells of the KCL list back in place and fill spanned values.

    1. a footnote (``[`` or ``]``) in date..attendance moves to an empty ref;
    2. a count (digits and commas) in date..location moves to an empty attendance;
    3. a date that does not end in a year is really a venue: shift right;
    4. spanned date, venue, location and attendance are filled down each table.
    """
    rows = relocate_cells(rows, "ref", _RAGGED, lambda c: c.contains("[") | c.contains("]"))
    rows = relocate_cells(
        rows, "attendance", _RAGGED[:3], lambda c: c.rlike(r"^[0-9,]+$") & c.rlike("[0-9]")
    )
    rows = shift_cells_right(
        rows, ["date", "venue", "location"], F.col("date").isNotNull() & ~F.col("date").rlike("[0-9]{4}$")
    )
    return forward_fill(rows, _RAGGED, ["source_url", "table_key"], ["row_idx"])


def processed_events_kestrel(event_rows: DataFrame) -> DataFrame:
    """Repaired, labelled and typed KCL events with a content id per event."""
    rows = repair_ragged_events(rows_of(event_rows, "KCL"))
    digits = F.col("num").rlike("^[0-9]+$")
    status = F.when(F.col("num").isNull(), F.lit("future")).when(digits, F.col("num")).otherwise("cancelled")
    rows = rows.select(
        status.alias("event_num"),
        "event",
        parse_date("date", KCL_DATE_FORMATS).alias("date"),
        nullify("venue").alias("venue"),
        nullify("location").alias("location"),
        F.when(F.col("num").isNotNull(), integer_part("attendance")).alias("attendance"),
    )
    rows = backfill_from_peers(rows, "venue", "location")
    city, state, country = split_location("location")
    return rows.select(
        content_id("event").alias("event_id"),
        "event_num",
        "event",
        "date",
        "venue",
        city.alias("city"),
        state.alias("state"),
        country.alias("country"),
        "attendance",
    )


# --- fight results -----------------------------------------------------------

RESULT_VALUE_COLUMNS = ["weight_class", "winner", "loser", "method", "round", "time"]


def _typed_fights(df: DataFrame) -> DataFrame:
    df = drop_malformed_times(df)
    return df.withColumns(
        {"round": integer_part("round"), "time": clock_seconds("time")}
    )


@dataclass(frozen=True)
class ResultProfile:
    """How one promotion's fight rows are typed."""

    columns: tuple[str, ...]
    merge: dict[str, tuple[str, ...]] = field(default_factory=dict)


RESULT_PROFILES = {
    "VEL": ResultProfile(
        ("weight_class", "winner", "loser", "method", "round", "time", "notes", "fight_card", "event_name"),
        {"event_name": ("event", "event_name")},
    ),
    "BRW": ResultProfile(
        ("weight_class", "winner", "loser", "method", "round", "time", "fight_card", "event_name", "link"),
    ),
    "TDW": ResultProfile(
        ("weight_class", "winner", "loser", "method", "round", "time", "notes", "fight_card", "event_name", "link"),
        {"weight_class": ("weight_class", "weight")},
    ),
}


def typed_results(rows: DataFrame, profile: ResultProfile) -> DataFrame:
    """Merge synonym columns, drop rows with a malformed time, type round and time."""
    if profile.merge:
        rows = rows.withColumns({t: F.coalesce(*[F.col(s) for s in src]) for t, src in profile.merge.items()})
    return _typed_fights(rows).select(*profile.columns)


def processed_results(fight_rows: DataFrame, promotion: str) -> DataFrame:
    return typed_results(rows_of(fight_rows, promotion), RESULT_PROFILES[promotion])


def processed_payload_results(payloads: DataFrame) -> DataFrame:
    """Stored KCL result tables -> typed fight rows with section labels.

    Each payload row holds one event's table as an array; banners are found and
    applied inside that array, then the array is exploded to one row per bout.
    """
    labelled = payloads.filter(F.col("rows").isNotNull()).select(
        F.col("event"),
        F.explode(label_sections(F.array_sort(F.col("rows")))).alias("r"),
    )
    cells = F.col("r.cells")
    picked = [F.try_element_at(cells, F.lit(i)) for i in (1, 2, 4, 5, 6, 7)]
    fights = labelled.select(
        content_id("event").alias("event_id"),
        F.col("event").alias("event_name"),
        F.col("r.fight_card").alias("fight_card"),
        *[p.alias(n) for p, n in zip(picked, RESULT_VALUE_COLUMNS)],
    )
    return _typed_fights(fights).select(
        "event_id", "event_name", "fight_card", *RESULT_VALUE_COLUMNS
    )


# --- stats listing -----------------------------------------------------------


LISTING_DATE_FORMATS = (MONTH_FIRST,)


def processed_listing(listing: DataFrame) -> DataFrame:
    """Split ``Title: A vs. B`` and ``City, State, Country``; type the date."""
    title, f1, f2 = split_parts("event_name", r":| vs\. ", 3)
    city, state, country = split_parts("event_locations", ", ", 3)
    return listing.select(
        "event_details",
        parse_date("event_date", LISTING_DATE_FORMATS).alias("event_date"),
        title.alias("event_title"),
        f1.alias("fighter1"),
        f2.alias("fighter2"),
        city.alias("city"),
        state.alias("state"),
        country.alias("country"),
    )
