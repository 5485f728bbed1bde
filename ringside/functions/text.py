"""Small text helpers shared by several plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included)."""
    return F.regexp_replace(c, r"(?U)^[\s ]+|[\s ]+$", "")


def remove_literal(c: Column, text: str) -> Column:
    return F.replace(c, F.lit(text), F.lit(""))
