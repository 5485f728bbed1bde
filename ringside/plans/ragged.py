"""Short rows of the KCL event list realigned, with a measure of how well that works."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.realign import realign
from ringside.plans.processed import rows_of
from ringside.session import stored

CELLS = ["date", "venue", "location", "attendance", "ref"]
KEPT = ["source_url", "table_key", "row_idx", "num", "event"]
#: Cells that a spanned cell above can take from a row.
LOSSES = (["date"], ["date", "venue"], ["venue", "location"])

log = logging.getLogger(__name__)


def damaged_copies(complete: DataFrame) -> DataFrame:
    """Every complete row once for each kind of loss, its other cells moved left."""
    copies = []
    for lost in LOSSES:
        left = [c for c in CELLS if c not in lost]
        moved = {c: F.col(left[i]) if i < len(left) else F.lit(None).cast("string") for i, c in enumerate(CELLS)}
        copies.append(complete.withColumns({**moved, "lost": F.array(*map(F.lit, lost)), "original": F.struct(*CELLS)}))
    return reduce(DataFrame.unionByName, copies)


def realign_short_rows(event_rows: DataFrame) -> DataFrame:
    """Every KCL row realigned, and three damaged copies of each complete row repaired
    in the same way, told apart by ``lost``.  Rows with a ref are complete or lack
    nothing to their left, so they stay.  The share of copies that got every cell back
    into its column is logged for each kind of loss."""
    rows = rows_of(event_rows, "KCL").select(*KEPT, *CELLS)
    complete = rows.dropna(subset=CELLS)
    none = F.array().cast("array<string>")
    own = rows.withColumns({"lost": none, "original": F.struct(*CELLS)})
    short = own.filter("ref is null").unionByName(damaged_copies(complete))
    repaired = stored(realign(short, complete, CELLS, "event").unionByName(own.filter("ref is not null")), "realigned")
    for row in restored_shares(repaired).collect():
        log.info("rows that lost %s: %.1f %% restored", " and ".join(row.lost), 100 * row.share)
    return repaired.select(*KEPT, "lost", *CELLS)


def restored_shares(repaired: DataFrame) -> DataFrame:
    """For each kind of loss, the share of copies with all remaining cells in place."""
    right = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.when(~F.array_contains("lost", c), F.col(f"original.{c}"))) for c in CELLS],
    )
    return repaired.filter(F.size("lost") > 0).groupBy("lost").agg(F.avg(right.cast("int")).alias("share"), F.count("*").alias("copies"))
