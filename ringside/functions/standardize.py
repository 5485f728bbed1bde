"""Standardising raw strings: dates, counts, clock times, places and names.

Spark runs in ANSI mode, where ``cast`` and ``to_date`` raise on bad input.
Scraped tables are full of bad input, so every parser here is built from the
``try_*`` functions and regular-expression guards: a value that does not
parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in event lists, as Spark datetime patterns.
MONTH_FIRST = "MMMM d, yyyy"  # June 5, 2021
DAY_FIRST = "d MMMM yyyy"  # 5 June 2021
SHORT_MONTH_FIRST = "MMM d, yyyy"  # Jun 5, 2021
ISO_DATE = "yyyy-MM-dd"  # 2021-06-05

# Missing-value markers used by the source tables.
EM_DASH = "—"
EN_DASH = "–"

_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify(c: str | Column, tokens: Sequence[str] = (EM_DASH,)) -> Column:
    """NULL where the value equals one of ``tokens``, else the value."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def parse_date(c: str | Column, formats: Sequence[str]) -> Column:
    """The first format that parses the whole string, else NULL.

    Trailing text such as a footnote ``[3]`` makes a format fail, and
    ``MMMM`` only accepts full month names.
    """
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def integer_part(c: str | Column, strip_commas: bool = True) -> Column:
    """Integer part of a plain decimal numeral, else NULL.

    ``12,345`` gives 12345 (with ``strip_commas``), ``12.077`` gives 12,
    ``4,000[7]`` and ``Cancelled`` give NULL.  Values too large for INT are NULL.
    """
    c = _col(c)
    if strip_commas:
        c = F.regexp_replace(c, ",", "")
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(c.rlike(_DECIMAL), digits.try_cast("int"))


def clock_seconds(c: str | Column) -> Column:
    """``m:ss`` or ``m.ss`` as seconds (a DOUBLE): minutes * 60 + seconds.

    A third part (``h:mm:ss``) is ignored; fewer than two parts or a part that
    is not an integer gives NULL.
    """
    parts = F.split(_col(c), r"[:.]")
    first = F.try_element_at(parts, F.lit(1)).try_cast("int")
    second = F.try_element_at(parts, F.lit(2)).try_cast("int")
    return first.cast("double") * 60 + second


def split_location(c: str | Column) -> tuple[Column, Column, Column]:
    """Split ``City, State, Country`` on commas without trimming.

    Three parts give city, state and country.  Any other count gives a NULL
    city, the first part as state and the last as country.  The country keeps
    only ASCII letters, digits and spaces.  NULL gives three NULLs.
    """
    parts = F.split(_col(c), ",")
    three = F.size(parts) == 3
    city = F.when(three, F.element_at(parts, 1))
    state = F.element_at(parts, F.when(three, 2).otherwise(1))
    country = F.regexp_replace(F.element_at(parts, -1), "[^a-zA-Z0-9 ]", "")
    return city, state, country


def split_parts(c: str | Column, pattern: str, n: int) -> list[Column]:
    """Left-aligned split into ``n`` columns, padded with NULL; extra parts are ignored."""
    parts = F.split(_col(c), pattern)
    return [F.try_element_at(parts, F.lit(i + 1)) for i in range(n)]


def head(c: str | Column, delimiter: str) -> Column:
    """The part before the first ``delimiter``, or the whole value."""
    return F.substring_index(_col(c), delimiter, 1)


def tail(c: str | Column, delimiter: str) -> Column:
    """The part after the last ``delimiter``, or the whole value."""
    return F.substring_index(_col(c), delimiter, -1)


def no_colons(c: str | Column) -> Column:
    return F.replace(_col(c), F.lit(":"), F.lit(""))


def content_id(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 bytes (NULL stays NULL)."""
    return F.sha2(_col(c), 256)


# Upper-case Roman numerals one to ten, each written as a whole word, with the
# number it stands for.
ROMAN_NUMERALS = (
    ("I", "1"),
    ("II", "2"),
    ("III", "3"),
    ("IV", "4"),
    ("V", "5"),
    ("VI", "6"),
    ("VII", "7"),
    ("VIII", "8"),
    ("IX", "9"),
    ("X", "10"),
)


def numerals_to_digits(c: str | Column) -> Column:
    """Whole-word upper-case I..X become 1..10 anywhere in the value.

    Each pattern only matches a complete word, so the rewrites cannot interact
    and XI and above stay as they are.
    """
    out = _col(c)
    for numeral, number in ROMAN_NUMERALS:
        out = F.regexp_replace(out, rf"(?U)\b{numeral}\b", number)
    return out


def fighter_name(c: str | Column) -> Column:
    """A fighter's name for grouping: no-break spaces become spaces and
    leading and trailing white space is removed.  Empty becomes NULL."""
    out = F.regexp_replace(_col(c), "\u00a0", " ")
    out = F.regexp_replace(out, r"(?U)^\s+|\s+$", "")
    return F.when(out != "", out)


def name_key(c: str | Column) -> Column:
    """Case- and spacing-insensitive key: runs of Unicode white space become one
    space, then the value is trimmed and lower-cased.  Accents are kept."""
    out = F.regexp_replace(_col(c), r"(?U)[\s\u00a0]+", " ")
    out = F.regexp_replace(out, r"^ | $", "")
    return F.lower(out)
