"""Put documents into shards of nearly equal bytes without splitting equal texts.

Texts are hashed, and the hash range is cut into a fixed number of cells.  Equal
texts share a hash, so a cell is an atomic group, and cells have an order.  A
binary search finds the smallest shard capacity for which a greedy walk over the
cells fits them into the shards; the cuts are then placed within that capacity,
as evenly as it allows.  Only the cells' byte counts reach the driver, whose
number is fixed, whatever the size of the corpus.

Places inside a shard are numbered without gaps: every shard is dealt into a
fixed number of lanes by document id, rows are numbered within their lane, and
each lane starts where the lane before it ends.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.session import keep

CELL_BITS = 16
LANES = 2048


def fits(prefix: list[int], start: int, capacity: int, shards: int) -> bool:
    """Whether a greedy walk from ``start`` fits the rest into so many shards."""
    for _ in range(shards):
        if start == len(prefix) - 1:
            return True
        end = bisect_right(prefix, prefix[start] + capacity) - 1
        if end == start:
            return False
        start = end
    return start == len(prefix) - 1


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all groups."""
    prefix = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(prefix, 0, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of shards 1, 2, ...: no shard exceeds the smallest
    capacity, and within it each takes close to an even part of what is left.

    A group larger than an even part gets counted as a shard of its own when the
    part is worked out, so one giant group does not leave other shards empty.
    """
    capacity, prefix = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    large = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)[:shards]
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        rest, parts = prefix[-1] - prefix[start], left
        for i in large:
            if i >= start and parts > 1 and sizes[i] * parts > rest:
                rest, parts = rest - sizes[i], parts - 1
        goal = prefix[start] + rest / parts
        most = bisect_right(prefix, prefix[start] + capacity) - 1
        end = min(max(bisect_right(prefix, goal) - 1, start), most)
        if end < most and prefix[end + 1] - goal < goal - prefix[end]:
            end += 1
        low, high = end, most
        while low < high:
            middle = (low + high) // 2
            if fits(prefix, middle, capacity, left - 1):
                high = middle
            else:
                low = middle + 1
        start = low
        cuts.append(start)
    return cuts


def shard_by_bytes(documents: DataFrame, shards: int = 8, cell_bits: int = CELL_BITS, lanes: int = LANES) -> DataFrame:
    """``documents(doc_id, text)`` -> ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus 1.  A NULL text counts as empty.
    Shards are equal in bytes up to one cell (a 65,536th of the hash range) or
    up to the largest group of equal texts, which is never split.  Repeated rows
    and NULL ids keep a slot each.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = keep(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - cell_bits).alias("cell"),
            F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).alias("lane"),
        )
    )
    cells = sorted(rows.groupBy("cell").agg(F.sum("size").alias("size")).collect())
    cuts = [cells[i].cell if i < len(cells) else 1 << cell_bits for i in cut_points([c.size for c in cells], shards)]
    placed = rows.withColumn("shard", _cuts_passed(F.col("cell"), cuts))
    lane_starts = (
        placed.groupBy("shard", "lane")
        .count()
        .select(
            "shard",
            "lane",
            (F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col("count")).alias("lane_start"),
        )
    )
    in_lane = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size"))
    # One row for each lane of each shard: a fixed number, small enough to broadcast.
    return (
        placed.withColumn("in_lane", in_lane)
        .join(F.broadcast(lane_starts), ["shard", "lane"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("lane_start") + F.col("in_lane") - 1).alias("slot"))
    )


def _cuts_passed(cell: Column, cuts: list[int]) -> Column:
    passed = F.lit(0)
    for cut in cuts:
        passed = passed + (cell >= cut).cast("int")
    return passed
