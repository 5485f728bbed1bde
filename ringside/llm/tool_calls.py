"""Link tool calls with their results, put them in order and write them as JSON.

Calls and results are joined by conversation and call id.  A call may use the
result of another: its arguments then hold ``{"$result": "<id>"}`` somewhere.
Calls get levels such that each comes after all that it uses; level, turn and id
order a conversation's calls.  Arguments are checked against the tool's schema.

Calls are dealt to tasks by conversation and turn.  A task works out all levels that
follow from its own calls; where a conversation reaches over several tasks, joins bring
the levels from one to the next, so no conversation has to fit into one task.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.json_schemas import problems
from ringside.session import stored

USED = r'"\$result"\s*:\s*"([^"]+)"'
KEY = ["conv_id", "call_id"]


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _one(call_id: str, name: str | None, arguments: str | None, schema: str | None, result: str | None) -> tuple[str, str | None]:
    """The call as canonical JSON, and what is wrong with it."""
    wrong: list[str] = []
    try:
        parsed = json.loads(arguments or "")
        wrong = ["no schema"] if schema is None else problems(parsed, json.loads(schema))
    except (ValueError, RecursionError):
        parsed, wrong = arguments, ["arguments or schema are not JSON"]
    return canonical({"arguments": parsed, "id": call_id, "name": name, "result": result}), "; ".join(wrong) or None


def set_levels(calls: list[dict]) -> None:
    """Set ``level`` of one conversation's calls where it follows from these calls.

    ``used`` lists the calls a call still waits for and is left with those that have no
    level yet; ``least`` is the lowest level that the others allow.
    """
    users = defaultdict(list)
    for call in calls:
        call["used"] = set(call["used"])
        for other in call["used"]:
            users[other].append(call)
    ready = [call for call in calls if not call["used"]]
    for call in ready:
        call["level"] = call["least"]
        for user in users[call["call_id"]]:
            user["least"] = max(user["least"], call["level"] + 1)
            user["used"].remove(call["call_id"])
            if not user["used"]:
                ready.append(user)


def _in_one_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set the levels of a task's calls, one conversation after the other."""
    schema, out = None, []

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            yield from batch.to_pylist()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([call | {"used": list(call["used"])} for call in out], schema)

    for _, calls in groupby(rows(), lambda call: call["conv_id"]):
        calls = list(calls)
        set_levels(calls)
        out += calls
        if len(out) >= 10_000:
            yield batch()
            out = []
    if out:
        yield batch()


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that use no other, else one more than
    the highest level they use; NULL for calls that wait for each other."""
    uses = calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(USED), 1))).alias("other"))
    known = calls.select("conv_id", F.col("call_id").alias("other"))
    used = uses.join(known, ["conv_id", "other"]).groupBy(*KEY).agg(F.collect_list("other").alias("used"))
    none = F.array().cast("array<string>")
    waiting = calls.select(*KEY, "turn").join(used, KEY, "left").withColumn("used", F.coalesce("used", none))
    waiting = waiting.withColumns({"least": F.lit(0), "level": F.lit(None).cast("int")})
    done = None
    while True:
        order = ["conv_id", "turn", "call_id"]
        tried = waiting.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_in_one_task, waiting.schema)
        tried = stored(tried, "levels")
        found, left = tried.filter("level is not null").select(*KEY, "level"), tried.filter("level is null")
        done = found if done is None else done.unionByName(found)
        if left.isEmpty() or found.isEmpty():
            return done
        # Levels found elsewhere in this round reach the calls that wait for them.
        others = found.select("conv_id", F.col("call_id").alias("other"), F.col("level").alias("below"))
        waiting = (
            left.select(*KEY, "turn", "least", F.explode("used").alias("other"))
            .join(others, ["conv_id", "other"], "left")
            .groupBy(*KEY)
            .agg(
                F.first("turn").alias("turn"),
                F.collect_list(F.when(F.col("below").isNull(), F.col("other"))).alias("used"),
                F.greatest(F.max("least"), F.max("below") + 1).alias("least"),
            )
            .withColumn("level", F.lit(None).cast("int"))
        )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls(conv_id, turn, call_id, name, arguments)``, ``results(conv_id, turn,
    call_id, content)`` and ``schemas(name, schema)`` -> a row for each call:
    ``conv_id, call_id, name, level, turn, result_turn, problems, line``.

    ``line`` is canonical JSON: sorted keys, no spaces.  Of repeated calls or
    results with one id the earliest counts.  Calls without a result have a NULL
    ``result_turn``; results without a call, and rows whose conversation or call
    id is NULL, link with nothing and are left out.
    """

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("first")
        return rows.dropna(subset=KEY).groupBy(*KEY).agg(first).select(*KEY, "first.*")

    calls = stored(earliest(calls, "name", "arguments"), "calls")
    answers = earliest(results, "content").withColumnRenamed("turn", "result_turn")
    known = schemas.groupBy("name").agg(F.min("schema").alias("schema"))

    @F.pandas_udf("line string, problems string")
    def written(ids: pd.Series, names: pd.Series, arguments: pd.Series, schema: pd.Series, content: pd.Series) -> pd.DataFrame:
        rows = [_one(*row) for row in zip(ids, names, arguments, schema, content)]
        return pd.DataFrame(rows, columns=["line", "problems"])

    return (
        calls.join(answers, KEY, "left")
        .join(_levels(calls), KEY, "left")
        .join(known, "name", "left")
        .withColumn("written", written("call_id", "name", "arguments", "schema", "content"))
        .select(*KEY, "name", "level", "turn", "result_turn", "written.problems", "written.line")
    )
