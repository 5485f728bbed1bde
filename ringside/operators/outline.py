"""The outline of a page: which headings govern what stands below them.

A heading governs everything up to the next heading of its own level or a higher one,
as in a table of contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = range(1, 7)


def with_sections(items: DataFrame) -> DataFrame:
    """A page's headings and tables with ``sections``: the headings that govern each,
    from the highest level to the nearest, as ``level, pos, text, headline``.  A heading
    is the last of its own.

    One window for each page; a page's headings and tables are few beside its text.
    """
    so_far = Window.partitionBy("url").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heading = F.struct("level", "pos", "text", "headline")
    # The last heading of a level or a higher one governs only if it has that level.
    last = [F.last(F.when(F.col("level") <= level, heading), ignorenulls=True).over(so_far) for level in LEVELS]
    path = F.array(*[F.when(found["level"] == level, found) for level, found in zip(LEVELS, last)])
    return items.filter(F.col("kind").isin("heading", "table")).withColumn("sections", F.array_compact(path))
