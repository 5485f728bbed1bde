"""Period series: filling gaps and period-over-period change.

A series is keyed by some group columns and an integer period (a year).  The
window in ``period_delta`` is partitioned by the group, so one task holds one
group's periods; a group spans at most a few hundred years, so the partition
stays small however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def densify_periods(df: DataFrame, keys: Sequence[str], period: str, value: str, fill: int = 0) -> DataFrame:
    """Add every missing period between each group's first and last, with
    ``value`` set to ``fill``.  ``df`` must hold one row per (keys, period)."""
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    # The bounds come from min and max, so the sequence always counts upwards.
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(period))
    return (
        grid.join(df, on=[*keys, period], how="left")
        .select(*keys, F.col(period).cast("int").alias(period), F.coalesce(F.col(value), F.lit(fill)).alias(value))
    )


def period_delta(
    df: DataFrame, keys: Sequence[str], period: str, value: str, prev_name: str = "prev", delta_name: str = "delta"
) -> DataFrame:
    """Previous period's value (0 for the first) and the difference from it."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(F.col(value), 1, 0).over(w)
    return df.withColumn(prev_name, prev.cast("bigint")).withColumn(
        delta_name, (F.col(value) - F.col(prev_name)).cast("bigint")
    )
