"""The event-fight catalogue: every linked promotion table, tagged and unioned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.plans import linked as L

CATALOGUE_COLUMNS = [
    "organization", "event_num", "event", "date", "venue", "city", "state", "country",
    "attendance", "weight_class", "winner", "loser", "method", "round", "time", "notes",
    "fight_card", "event_name", "link",
]


def union_tagged(sources: Mapping[str, DataFrame], tag: str = "organization") -> DataFrame:
    """Tag each source with its name and union them by column name.

    Each input appears exactly once; a column a source lacks is NULL for its rows.
    """
    out = None
    for name, df in sources.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def linked_sources(event_rows: DataFrame, fight_rows: DataFrame, payloads: DataFrame) -> dict[str, DataFrame]:
    """The four linked tables, unsorted, keyed by promotion code."""
    return {
        "KCL": L.link_kestrel(event_rows, payloads),
        "VEL": L.linked_promotion(event_rows, fight_rows, "VEL"),
        "BRW": L.linked_promotion(event_rows, fight_rows, "BRW"),
        "TDW": L.linked_promotion(event_rows, fight_rows, "TDW"),
    }


def catalogue(event_rows: DataFrame, fight_rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Unsorted catalogue (what analytics read; sorting is only for delivery)."""
    return union_tagged(linked_sources(event_rows, fight_rows, payloads)).select(*CATALOGUE_COLUMNS)


def combat_catalogue(event_rows: DataFrame, fight_rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """The catalogue newest first (one sort, at the very end)."""
    fights = fight_rows.count() + L.payload_fights(payloads)
    return L.newest_first(catalogue(event_rows, fight_rows, payloads), fights)
