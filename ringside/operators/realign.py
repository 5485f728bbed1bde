"""Put cells that slid left in short rows back into the columns they belong to.

A short row's cells keep their order, so with few columns there are few ways to place
them.  Each way is scored by how often complete rows hold such a cell in that column,
and the best one is taken.  Cells are compared by their shape (where letters, digits and
signs stand) and by their last word, since names of places and of halls look alike but
end differently.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.session import stored

#: Added to every count, so that a cell never seen before rules nothing out.
UNSEEN = 0.1


def cell_features(cell: Column) -> Column:
    """The cell's shape and its last word."""
    digits = F.regexp_replace(cell, "[0-9]+", "9")
    shape = F.regexp_replace(F.regexp_replace(digits, r"[\p{L}\p{M}'.]+", "A"), r"A(?:[ -]A)+", "B")
    return F.array(F.concat(F.lit("shape "), shape), F.concat(F.lit("word "), F.lower(F.substring_index(digits, " ", -1))))


def _placed_counts(complete: DataFrame, columns: Sequence[str], *by: str) -> DataFrame:
    """How many complete rows hold each feature in each column, as ``counts``."""
    cells = complete.select(*by, F.posexplode(F.array(*columns)).alias("column", "cell"))
    features = cells.select(*by, "column", F.explode(cell_features(F.col("cell"))).alias("feature"))
    each = F.array(*[F.count(F.when(F.col("column") == i, 1)) for i in range(len(columns))])
    return features.groupBy(*by, "feature").agg(each.alias("counts"))


def realign(rows: DataFrame, complete: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """``rows`` with the non-NULL cells of ``columns`` placed where they fit best.

    What columns hold is learned from ``complete`` rows, never from those with the same
    ``group`` as the row that is repaired.  Cells keep their text and their order; the
    first of equally good ways, from the left, is taken.
    """
    columns = list(columns)
    rows = stored(rows.withColumns({"_id": F.monotonically_increasing_id(), "_cells": F.array_compact(F.array(*columns))}), "short-rows")
    complete = stored(complete.select(group, *columns), "complete-rows")
    everywhere = _placed_counts(complete, columns)
    own = _placed_counts(complete, columns, group).withColumnRenamed("counts", "own")
    own_rows = complete.groupBy(group).agg(F.count("*").alias("own_rows"))
    total = complete.count()

    cells = rows.select("_id", group, F.posexplode("_cells").alias("at", "cell"))
    seen = (
        cells.select("_id", group, "at", F.explode(cell_features(F.col("cell"))).alias("feature"))
        .join(everywhere, "feature", "left")
        .join(own, [group, "feature"], "left")
        .join(own_rows, group, "left")
    )
    left = F.lit(total) - F.coalesce("own_rows", F.lit(0)) + 1

    def fit(i: int) -> Column:
        count = F.coalesce(F.col("counts")[i], F.lit(0)) - F.coalesce(F.col("own")[i], F.lit(0))
        return F.sum(F.log((count + UNSEEN) / left)).alias(f"fit{i}")

    fits = seen.groupBy("_id", "at").agg(*[fit(i) for i in range(len(columns))])
    fits = fits.groupBy("_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("at", F.array(*[f"fit{i}" for i in range(len(columns))]).alias("fit")))), lambda c: c["fit"]
        ).alias("fits")
    )

    # All ways to place so many cells, in order, one array for each number of cells.
    ways = F.array(*[F.array(*[F.array(*map(F.lit, way)).cast("array<int>") for way in combinations(range(len(columns)), n)]) for n in range(1, len(columns) + 1)])
    scored = F.transform(
        F.get(ways, F.size("fits") - 1),
        lambda way, i: F.struct(
            F.aggregate(F.zip_with("fits", way, lambda fit, c: F.get(fit, c)), F.lit(0.0), lambda a, b: a + b).alias("score"), (-i).alias("first"), way.alias("way")
        ),
    )
    best = fits.select("_id", F.array_max(scored)["way"].alias("way"))
    placed = {name: F.get("_cells", F.array_position("way", F.lit(i)).cast("int") - 1) for i, name in enumerate(columns)}
    # Rows without any cell have no way and stay empty.
    return rows.join(best, "_id", "left").withColumns(placed).drop("_id", "_cells", "way")
