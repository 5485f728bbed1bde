"""Scores that nodes of a graph pass on to each other, solved to a proven error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.session import keep, stored

#: Steps taken in one job before the error is looked at.
STEPS = 4

#: Links that one task holds, about.
LINKS_A_TASK = 200_000


def passed_scores(links: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``links(giver, taker, weight)`` -> ``node, score`` for every node of a link.

    A node's score is ``(1 - damping) / N`` plus ``damping`` times what it is given: a
    giver shares its score among its takers by weight, and a node that gives to nobody
    shares with all alike.  The scores sum to 1.

    What the nodes without takers share only scales all scores, so it is left out and
    the scores are scaled at the end.  The rest is a sum of steps that never are
    negative.  If every node's step is between ``q`` and ``r`` times its step some rounds
    before, with ``r`` below 1, all that is still to come is between ``q / (1 - q)`` and
    ``r / (1 - r)`` times what those rounds added.  Where nodes are well connected the two
    soon meet, and the middle between them is added instead of taking further steps.  What is
    to come is also at most ``damping / (1 - damping)`` times the sum of all last steps.
    Rounds go on until one of the two keeps every score within ``error`` of the solution,
    which the second one does in the end for any graph.

    The links are dealt out by giver once and stay where they are: a step moves only what
    the takers are given.
    """
    tasks = max(1, math.ceil(links.count() / LINKS_A_TASK))
    shares = links.repartition(tasks, "giver").groupBy("giver", "taker").agg(F.sum("weight").alias("weight"))
    given = shares.groupBy("giver").agg(F.sum("weight").alias("all"))
    shares = shares.join(given.hint("merge"), "giver").select("giver", "taker", (damping * F.col("weight") / F.col("all")).alias("share"))
    shares = keep(shares.sortWithinPartitions("giver"))
    one = F.lit(1.0)
    # score: the sum so far; step: the last addition; old_*: both as the job began.
    state = shares.select(F.explode(F.array("giver", "taker")).alias("node")).distinct()
    state = stored(state.select("node", one.alias("score"), one.alias("step"), one.alias("old_score"), one.alias("old_step")), "scores")
    # Scaling can double a relative error, and both sides of it count.
    allowed = error / 3
    while True:
        rows = state.select("node", F.col("score").alias("old_score"), F.col("step").alias("old_step")).repartition(tasks, "node")
        step, score = rows.select("node", F.col("old_step").alias("step")), F.col("old_score")
        for k in range(STEPS):
            passed = step.join(shares, F.col("node") == F.col("giver")).select(F.col("taker").alias("node"), (F.col("step") * F.col("share")).alias("step"))
            step = passed.repartition(tasks, "node").groupBy("node").agg(F.sum("step").alias("step"))
            rows = rows.join(step.withColumnRenamed("step", f"step_{k}"), "node", "left")
            last = F.coalesce(f"step_{k}", F.lit(0.0))
            score = score + last
        state = stored(rows.select("node", score.alias("score"), last.alias("step"), "old_score", "old_step"), "scores")
        ratio = F.when(F.col("old_step") > 0, F.col("step") / F.col("old_step"))
        added = F.col("score") - F.col("old_score")
        found = state.agg(
            F.min(ratio).alias("least"), F.max(ratio).alias("most"), F.max(added / F.col("score")).alias("added"),
            F.sum("step").alias("last"), F.sum("score").alias("total"), F.sum(added).alias("all_added"),
        ).first()
        if found.total is None:
            return state.select("node", "score")
        q, r = found.least or 0.0, found.most or 0.0
        if r < 1:
            low, high = q / (1 - q), r / (1 - r)
            if (high - low) / 2 * found.added <= allowed:
                rest = (low + high) / 2
                return state.select("node", ((F.col("score") + rest * added) / (found.total + rest * found.all_added)).alias("score"))
        if found.last * damping / (1 - damping) <= allowed:
            return state.select("node", (F.col("score") / found.total).alias("score"))
