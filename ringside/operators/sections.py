"""Section banners inside result tables.

A result table interleaves bouts with full-width banner rows such as
``Preliminary card``.  A banner is a row whose cells are all equal and
non-NULL; its text labels the rows below it up to the next banner, and rows
above the first banner belong to the ``Main card``.

The table arrives as one array of rows (one page, or one stored payload), so
labelling is done with higher-order functions inside that row: no shuffle and
no window over a possibly huge event, however many bouts it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SECTION = "Main card"


def is_banner(cells: Column) -> Column:
    """All cells equal and non-NULL (at least one cell)."""
    first = F.try_element_at(cells, F.lit(1))
    return (F.size(cells) > 0) & F.forall(cells, lambda x: x.isNotNull() & (x == first))


def label_sections(rows: Column, default: str = DEFAULT_SECTION) -> Column:
    """Array of ``struct(row_idx, cells)`` sorted by row_idx -> array of
    ``struct(row_idx, cells, fight_card)`` without the banner rows."""
    flagged = F.transform(
        rows,
        lambda r, i: F.struct(
            i.alias("pos"),
            r["row_idx"].alias("row_idx"),
            r["cells"].alias("cells"),
            is_banner(r["cells"]).alias("banner"),
        ),
    )
    banners = F.filter(flagged, lambda r: r["banner"])

    def card_of(r: Column) -> Column:
        above = F.filter(banners, lambda b: b["pos"] < r["pos"])
        last = F.try_element_at(above, F.lit(-1))
        return F.when(F.size(above) > 0, F.try_element_at(last["cells"], F.lit(1))).otherwise(F.lit(default))

    kept = F.filter(flagged, lambda r: ~r["banner"])
    return F.transform(
        kept,
        lambda r: F.struct(
            r["row_idx"].alias("row_idx"),
            r["cells"].alias("cells"),
            card_of(r).alias("fight_card"),
        ),
    )
