"""Repairing scraped rows whose cells were shifted or spanned.

Scraped tables lose cells when the page spans a value over several rows, so
later cells slide left.  These operators move values back to where they
belong using explicit tests, and fill spanned values down a table in the
table's own row order (an explicit order column, never the order rows happen
to arrive in).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CellTest = Callable[[Column], Column]


def relocate_cells(df: DataFrame, target: str, sources: Sequence[str], test: CellTest) -> DataFrame:
    """Where ``target`` is NULL, clear every source cell that passes ``test``
    and move the leftmost passing one into ``target``.

    One projection: all new values are computed from the old row.
    """
    empty = F.col(target).isNull()
    hits = [F.col(s).isNotNull() & test(F.col(s)) for s in sources]
    moved = F.coalesce(*[F.when(h, F.col(s)) for h, s in zip(hits, sources)])
    changes = {target: F.when(empty, moved).otherwise(F.col(target))}
    for h, s in zip(hits, sources):
        changes[s] = F.when(empty & h, F.lit(None).cast("string")).otherwise(F.col(s))
    return df.withColumns(changes)


def shift_cells_right(df: DataFrame, cols: Sequence[str], cond: Column) -> DataFrame:
    """Where ``cond`` holds, every column takes its left neighbour's value and
    the first becomes NULL (``cols`` listed left to right)."""
    changes = {cols[0]: F.when(cond, F.lit(None).cast("string")).otherwise(F.col(cols[0]))}
    for left, right in zip(cols, cols[1:]):
        changes[right] = F.when(cond, F.col(left)).otherwise(F.col(right))
    return df.withColumns(changes)


def forward_fill(df: DataFrame, cols: Sequence[str], partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """NULL cells take the nearest non-NULL value above them in the same table.

    The window is partitioned by the table key, so each task holds one table;
    a table comes from one stored page, which bounds its size.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def backfill_from_peers(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill a NULL ``col`` from other rows with the same ``key``, but only when
    those rows agree on exactly one distinct non-NULL value.

    Known values are never overwritten and a key with conflicting values is
    left alone, so the fill neither guesses nor multiplies rows.  The lookup
    is one row per key (a partial aggregation), joined back on the key.
    """
    lookup = (
        df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.min(col).alias("_fill"), F.countDistinct(col).alias("_n"))
        .filter(F.col("_n") == 1)
        .select(key, "_fill")
    )
    return (
        df.join(lookup, on=key, how="left")
        .withColumn(col, F.coalesce(F.col(col), F.col("_fill")))
        .drop("_fill")
    )


def drop_malformed_times(df: DataFrame, col: str = "time") -> DataFrame:
    """Remove rows whose clock time is present but has neither ``:`` nor ``.``."""
    c = F.col(col)
    return df.filter(c.isNull() | c.contains(":") | c.contains("."))
