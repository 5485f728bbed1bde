"""Session helpers: tuning defaults and the shared work folder.

Operators never create sessions; callers pass their own.  ``tune`` only fills
in settings the session does not already carry, so a cluster's own
configuration always wins.
"""

from __future__ import annotations

import math
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the plans in this package: adaptive execution so
# joins switch to broadcast only when the measured shuffle output is small,
# skew-join splitting for hot linkage keys, and partition coalescing.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the package's defaults where the session has no value yet."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session that has none
    gets a fresh temporary folder; on a cluster the setting is required, since
    executors don't see the driver's own folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ringside-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so several later branches read it without recomputing it and a lost
    executor never recomputes anything before this point."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it
    back.  Unlike a checkpoint, the table has a known size and no partitioning,
    so later joins can be planned by size and split where a key is hot."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _stored[table] = path
    return table


#: Where the tables are that ``stored`` wrote in this process.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: Rows that one task groups, sorts or joins, about, where ``tasks_for`` holds.
ROWS_A_TASK = 200_000


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside deal out rows to as many tasks as ``rows`` rows need, if the
    session's number of shuffle partitions is lower.  A task then holds no more rows of a
    large table than of a small one.

    Small shuffles are still merged into few tasks, and each file is read by a task of its
    own, as it was written by one.  The session's own settings are back afterwards, so
    results must be written inside.
    """
    tasks = math.ceil(rows / ROWS_A_TASK)
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        yield
        return
    wanted = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.openCostInBytes": spark.conf.get("spark.sql.files.maxPartitionBytes"),
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def last_finished(spark: SparkSession, folder: str, name: str) -> int:
    """The highest number of the folders ``<name>=<number>`` that were written to the
    end, or -1."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max([int(f.getPath().getParent().getName().removeprefix(f"{name}=")) for f in found or []], default=-1)
