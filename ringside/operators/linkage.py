"""Linking two tables whose names are spelled differently.

A linkage is a list of rules; rule ``k`` says "left key k equals right key k".
A pair of rows links when any rule holds.  Written as one join on an OR of
equalities, Spark can only run it as a nested-loop join that tests every pair.
Here each side is first reduced to its distinct names, each name is expanded
into ``(rule, key)`` rows, and the sides meet in an ordinary equi-join on
``(rule, key)``.  Grouping the hits by name pair keeps each pair once, with
the lowest rule that holds.  The name pairs are then joined back to the full
tables with equi-joins, which keeps every row multiplicity exact:
each (left row, right row) pair whose names link gives one output row.

One result name may carry a large share of all rows.  Rows are therefore dealt
out by name and, for such names, by slice: the number of tasks follows the
number of rows, and a task holds about as many rows in a large table as in a
small one.  Slices are much smaller than what a task holds, so those that fall to the
same task by chance don't make it much larger than others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.session import stored

KeyFn = Callable[[], Column]


@dataclass(frozen=True)
class Rules:
    """Key expressions, rule by rule; ``left[i]`` is compared with ``right[i]``.

    ``fallback`` is an optional extra tier: a ``(left, right)`` key pair tried
    only for left names that no ordinary rule links.  It is numbered after the
    ordinary rules.
    """

    left: Sequence[KeyFn]
    right: Sequence[KeyFn]
    fallback: tuple[KeyFn, KeyFn] | None = None


def _keyed(df: DataFrame, ids: Sequence[str], keys: Sequence[Column]) -> DataFrame:
    exploded = df.select(*ids, F.posexplode(F.array(*keys)).alias("_pos", "_key"))
    return exploded.filter(F.col("_key").isNotNull()).select(
        *ids, (F.col("_pos") + 1).alias("rule"), "_key"
    )


def _join_ids(
    a: DataFrame, b: DataFrame, ids: Sequence[str], how: str, null_safe: Sequence[str] = ()
) -> DataFrame:
    """Join on equal ``ids`` (NULL-safe for those in ``null_safe``).

    The right side's id columns are renamed first, so the condition never
    compares two columns of the same lineage; they are dropped afterwards.
    """
    renamed = b.select(*[F.col(c).alias(f"_b_{c}") if c in ids else F.col(c) for c in b.columns])
    cond = None
    for c in ids:
        term = F.col(c).eqNullSafe(F.col(f"_b_{c}")) if c in null_safe else F.col(c) == F.col(f"_b_{c}")
        cond = term if cond is None else cond & term
    out = a.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return out
    return out.drop(*[f"_b_{c}" for c in ids])


def name_pairs(
    left: DataFrame,
    right: DataFrame,
    rules: Rules,
    left_ids: Sequence[str],
    right_id: str,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Distinct linked ``(left ids..., right id)`` pairs with their lowest rule.

    Only distinct names (and whatever else ``left_ids`` holds) enter the
    key join, so its size follows the number of names, not rows.
    """
    lnames = left.select(*left_ids).distinct()
    rnames = right.select(right_id).filter(F.col(right_id).isNotNull()).distinct()
    lk = _keyed(lnames, left_ids, [k() for k in rules.left])
    rk = _keyed(rnames, [right_id], [k() for k in rules.right])
    pairs = (
        lk.join(rk, on=["rule", "_key"], how="inner")
        .groupBy(*left_ids, right_id)
        .agg(F.min("rule").alias("rule"))
    )
    if rules.fallback is None:
        return pairs
    tier = len(rules.left) + 1
    lfb, rfb = rules.fallback
    linked_ids = pairs.select(*left_ids).distinct()
    open_left = _join_ids(lnames, linked_ids, left_ids, "left_anti", null_safe)
    lk2 = open_left.select(*left_ids, lfb().alias("_key")).filter(F.col("_key").isNotNull())
    rk2 = rnames.select(right_id, rfb().alias("_key")).filter(F.col("_key").isNotNull())
    extra = (
        lk2.join(rk2, on="_key", how="inner")
        .select(*left_ids, right_id)
        .distinct()
        .withColumn("rule", F.lit(tier))
    )
    return pairs.unionByName(extra)


#: Right rows that one task joins, about.
ROWS_A_TASK = 100_000

#: Slices of large names that make up a task, about.
SLICES_A_TASK = 10


def name_sizes(right: DataFrame, right_id: str) -> DataFrame:
    """The names in ``right`` with their numbers of rows, written once."""
    return stored(right.filter(F.col(right_id).isNotNull()).groupBy(right_id).agg(F.count("*").alias("rows")), "name-sizes")


def link_rows(
    left: DataFrame,
    right: DataFrame,
    pairs: DataFrame,
    left_ids: Sequence[str],
    right_id: str,
    null_safe: Sequence[str] = (),
    sizes: DataFrame | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Left join of ``left`` to ``right`` through linked name pairs.

    Every (left row, right row) whose names form a pair gives one row; a left
    row with no pair gives one row with NULL right columns.  Output columns are
    the left's, then the right's.  ``sizes`` is what ``name_sizes`` returns for ``right``,
    where the caller has it already.

    With ``finish``, which changes the left columns of rows that have their pairs, each
    output row is returned once.  Repeated rows are removed from both sides before they
    meet: an output row holds its right name, so distinct sides give distinct rows, and the
    wide joined rows needn't be shuffled again.
    """
    right_cols = [c for c in right.columns if c not in left.columns]
    ids = pairs.select(*left_ids, F.col(right_id).alias("_pair"))
    named = _join_ids(left, ids, left_ids, "left", null_safe)
    if finish is not None:
        named = finish(named).distinct()

    sizes = name_sizes(right, right_id) if sizes is None else sizes
    tasks = max(1, math.ceil((sizes.agg(F.sum("rows")).first()[0] or 0) / ROWS_A_TASK))
    # At most SLICES_A_TASK names for each task.
    slice_rows = ROWS_A_TASK / SLICES_A_TASK
    large = F.broadcast(
        sizes.filter(F.col("rows") > slice_rows).select(
            F.col(right_id).alias("_pair"), F.ceil(F.col("rows") / slice_rows).cast("int").alias("_slices")
        )
    )
    slices = F.coalesce("_slices", F.lit(1))
    matched = right.filter(F.col(right_id).isNotNull()).select(F.col(right_id).alias("_pair"), *right_cols)
    # Equal rows are in one slice.
    matched = matched.join(large, "_pair", "left").select(
        "_pair", *right_cols, F.pmod(F.xxhash64(*right_cols), slices).cast("int").alias("_slice")
    )
    matched = matched.repartition(tasks, "_pair", "_slice")
    if finish is not None:
        matched = matched.distinct()
    sliced = (
        named.filter(F.col("_pair").isNotNull())
        .join(large, "_pair", "left")
        .select(*left.columns, "_pair", F.explode(F.sequence(F.lit(0), slices - 1)).alias("_slice"))
        .repartition(tasks, "_pair", "_slice")
    )
    linked = sliced.join(matched, ["_pair", "_slice"])
    unmatched = named.filter(F.col("_pair").isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    )
    return linked.select(*left.columns, *right_cols).unionByName(unmatched)


def unlinked(left: DataFrame, pairs: DataFrame, left_ids: Sequence[str], null_safe: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` whose ids appear in no linked pair."""
    ids = pairs.select(*left_ids).distinct()
    return _join_ids(left, ids, left_ids, "left_anti", null_safe)
