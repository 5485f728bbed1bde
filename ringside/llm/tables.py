"""Helpers for joins with few wanted keys and for columns of a caller's table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2**20 numbers of 64 bits, whatever the size of the tables.
NUMBER_BITS = 20


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` may be in ``wanted``: all that are, and few others.

    Used before a join that keeps few of many wide rows, so that the others are not
    shuffled.  The keys' hashes are marked in a bitmap of fixed size that all tasks
    get.  If very many keys are wanted it fills up and lets more rows pass; it never
    holds back a wanted one.
    """

    def number(column: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - NUMBER_BITS)

    def bit(column: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(column).bitwiseAND(F.lit(63)).cast("int"))

    marked = wanted.groupBy(number(F.col(key)).alias("marked_number")).agg(F.bit_or(bit(F.col(key))).alias("marked_bits"))
    return (
        rows.join(F.broadcast(marked), number(F.col(key)) == F.col("marked_number"))
        .filter(F.col("marked_bits").bitwiseAND(bit(F.col(key))) != 0)
        .drop("marked_number", "marked_bits")
    )


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name
