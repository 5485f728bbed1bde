"""Exports: writing datasets as files and reading them back.

A round trip writes a dataset with the writers of :mod:`ringside.sources.files`
and returns what the readers give back, so the pair can be checked to keep
every value (NULLs, empty strings, spaces, quotes, commas, line breaks and
non-ASCII text) exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.sources import files

EVENT_ROW_STRINGS = [
    "promotion", "source_url", "table_key", "num", "event", "date", "venue", "location", "attendance", "ref",
]
LISTING_FIELDS = ["event_name", "event_details", "event_date", "event_locations"]


def csv_round_trip(event_rows: DataFrame, path: str) -> DataFrame:
    """Write the string columns of the raw event rows as header CSV under
    ``path`` (replacing it) and read them back as strings."""
    strings = event_rows.select(*EVENT_ROW_STRINGS)
    files.write_csv(strings, path)
    return files.read_csv(event_rows.sparkSession, path, files.string_schema(EVENT_ROW_STRINGS))


def json_records_round_trip(listing_rows: DataFrame, path: str) -> DataFrame:
    """Write listing records as JSON under ``path`` (replacing it) and read
    them back with the declared four-string schema."""
    files.write_json(listing_rows.select(*LISTING_FIELDS), path)
    return files.read_json_records(listing_rows.sparkSession, path, files.string_schema(LISTING_FIELDS))


def cast_like(strings: DataFrame, typed: DataFrame) -> DataFrame:
    """Cast the string columns of ``strings`` back to the types ``typed`` has."""
    return strings.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.schema.fields])
