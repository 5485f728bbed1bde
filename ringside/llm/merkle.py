"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree for each group (a language, a source), in the order
of their ids; the groups' roots are the leaves of a last tree.  A node is the digest
of up to eight children.

The trees are worked out by time-forward processing.  A node's label is its level and
its place there.  A digest is a message to its parent, kept in a priority queue by
label, so that all children of a node arrive together and before the node's own
parent is due.  A second sweep runs through the labels backwards and hands every node
what its proof needs above it, until the leaves have theirs.  A task holds the queue
of one block of neighbouring leaves; what leaves a block waits in Spark's sorted
exchange for the task that takes the block above.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.session import stored

ARITY = 8
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS

PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: Iterable[Column | str]) -> Column:
    """Hex SHA-256 of the values, each written as its UTF-8 length, a colon and the
    value; NULL is a dash.  No two different rows are written alike."""

    def written(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def root_from(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def nodes_above(leaves: list[str], levels: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """The forward sweep: every node above ``leaves`` as ``(level, place, children)``
    in the order of labels, and the digest of the last."""
    queue = [(1, place // ARITY, place, digest) for place, digest in enumerate(leaves)]
    nodes, digest = [], leaves[0]
    while levels and queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        nodes.append((level, place, children))
        digest = sha256("".join(children).encode()).hexdigest()
        if level < levels:
            heappush(queue, (level + 1, place // ARITY, place, digest))
    return nodes, digest


def proofs_below(nodes: list[tuple[int, int, list[str]]], above: list, leaves: int) -> list[list]:
    """The backward sweep: the proof of every leaf, given that of the last node."""
    queue = [(-nodes[-1][0] if nodes else 0, 0, above)]
    for _, place, children in reversed(nodes):
        level, _, rest = heappop(queue)
        for i in range(len(children)):
            step = {"before": "".join(children[:i]), "after": "".join(children[i + 1 :])}
            heappush(queue, (level + 1, -(place * ARITY + i), [step, *rest]))
    return [heappop(queue)[2] for _ in range(leaves)][::-1]


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's ``total``.

    Rows are sorted over all tasks at once, so a group may hold most of them.  Only
    one line for each task and group is counted up.
    """
    keys = [F.col(group).asc_nulls_first(), *(F.col(name).asc_nulls_first() for name in order)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    at = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33).alias("part")
    same = Window.partitionBy("of")
    starts = (
        at.groupBy(F.struct(group).alias("of"), part)
        .agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .select(
            "of",
            "part",
            (F.sum("rows").over(same.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(same).alias("total"),
        )
    )
    return (
        at.withColumns({"of": F.struct(group), "part": part})
        .join(starts, ["of", "part"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("of", "part", "at", "shift")
    )


def _levels(total: int) -> int:
    """Levels of a block: as many as its tree still needs, at most ``BLOCK_LEVELS``."""
    levels = 0
    while levels < BLOCK_LEVELS and total > 1:
        total, levels = -(-total // ARITY), levels + 1
    return levels


NODES = "tree string, place long, total long, digest string"


def _climb(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    tree, place, total = (block[name][0].as_py() for name in ("tree", "place", "total"))
    top = nodes_above(block["digest"].to_pylist(), _levels(total))[1]
    return pa.table({"tree": [tree], "place": [place // BLOCK], "total": [-(-total // BLOCK)], "digest": [top]})


def _descend(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    nodes, _ = nodes_above(block["digest"].to_pylist(), _levels(block["total"][0].as_py()))
    proofs = proofs_below(nodes, above["proof"][0].as_py(), len(block))
    block = block.append_column("proof", pa.array(proofs, above.schema.field("proof").type))
    return block.append_column("subroot", pa.repeat(above["subroot"][0], len(block)))


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` with ``tree, place, total, digest``, then the tables of block roots
    above them, up to the one with a single row for each tree."""
    rounds = [leaves]
    while not rounds[-1].filter("total > 1").isEmpty():
        nodes = rounds[-1].select("tree", "place", "total", "digest")
        rounds.append(stored(nodes.groupBy("tree", _block()).applyInArrow(_climb, NODES), "nodes"))
    return rounds


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows of the first table with their proofs, given those of the last."""
    for nodes in reversed(rounds[:-1]):
        schema = T.StructType([*nodes.schema, above.schema["proof"], above.schema["subroot"]])
        blocks = above.select("tree", F.col("place").alias("block"), "proof", "subroot")
        above = nodes.groupBy("tree", _block()).cogroup(blocks.groupBy("tree", "block")).applyInArrow(_descend, schema)
    return above


def manifest(leaves: DataFrame, group: str) -> DataFrame:
    """``leaves(id, leaf, <group>)`` -> the same rows with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a row's digest, such as :func:`row_digest` gives.  Leaves stand in the
    order of ids, NULL first, then of digests; groups in the order of their UTF-8
    bytes, NULL first.  ``proof`` lists for every level the digests before and after
    the row's own.  A tree of one leaf has that leaf for its root.  Equal rows are
    leaves of their own.  An empty table gives an empty result.  Other columns are
    kept; those named like the new ones are refused.
    """
    clash = {"subroot", "root", "proof"} & set(leaves.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} are already there")
    # A group's name has a mark before it, so that NULL is a tree like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(tree, "id", F.col("leaf").alias("digest"), F.struct(leaves.columns).alias("row"))
    # Sorting reads its input twice; what is read here are digests, not texts.
    rounds = _rounds(stored(numbered(stored(rows, "rows"), "tree", ["id", "digest"]), "placed"))

    # One row for each group from here on.
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    tops = numbered(subroots.withColumn("all", F.lit("")), "all", ["tree"]).select(
        F.lit("").alias("tree"), "place", "total", F.col("subroot").alias("digest"), "subroot", F.col("tree").alias("below")
    )
    top_rounds = _rounds(stored(tops, "placed"))
    root = top_rounds[-1].first()
    no_steps = F.array().cast(PROOF).alias("proof")
    if len(top_rounds) == 1:
        groups = top_rounds[0].withColumn("proof", no_steps)
    else:
        last = top_rounds[-1].select("tree", "place", no_steps, F.lit("").alias("subroot"))
        groups = _proofs([top_rounds[0].drop("subroot"), *top_rounds[1:]], last)
    groups = groups.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    if len(rounds) == 1:
        proved = rounds[0].join(groups.drop("place"), "tree")
    else:
        proved = _proofs(rounds, groups)
    return proved.select("row.*", "subroot", F.lit(root["digest"] if root else None).alias("root"), "proof")
