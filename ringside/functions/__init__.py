"""Column expressions used by the operators and plans.

Everything here builds plain Spark SQL expressions, so it runs inside
whole-stage code generation; no Python runs per row.
"""

from ringside.functions.standardize import (
    DAY_FIRST,
    ISO_DATE,
    MONTH_FIRST,
    SHORT_MONTH_FIRST,
    clock_seconds,
    content_id,
    fighter_name,
    head,
    integer_part,
    name_key,
    no_colons,
    nullify,
    numerals_to_digits,
    parse_date,
    split_location,
    split_parts,
    tail,
)

__all__ = [
    "DAY_FIRST",
    "ISO_DATE",
    "MONTH_FIRST",
    "SHORT_MONTH_FIRST",
    "clock_seconds",
    "content_id",
    "fighter_name",
    "head",
    "integer_part",
    "name_key",
    "no_colons",
    "nullify",
    "numerals_to_digits",
    "parse_date",
    "split_location",
    "split_parts",
    "tail",
]
