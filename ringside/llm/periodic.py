"""Find runs in which the same few words follow each other again and again.

A run is a stretch of words that equals itself moved by its period.  Short periods are
looked for by comparing words one lag apart, at places so far apart that no run fits
between them.  Longer ones are found by minimizers: at each scale every place gets the
hash of the words from there on, and the least hash of each window is chosen.  Inside
a run the choice repeats at the distance of the period, so each place need only be
compared with the next one of equal hash; such a pair is the seed of a run, which is
then followed to both sides.  Scales grow by half, so work grows with the text's length
times its logarithm.

The documents of a batch are searched together as one array, longest first, with a
word of its own between two of them, so a scale is only as long as the documents that
could hold it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods below this are found by comparing words directly.
FIRST_SCALE = 32
#: Text bytes that are searched together; a longer text is searched alone.
TOGETHER = 4 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers (the finalizer of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _extreme(x: np.ndarray, width: int, best: np.ufunc, filler: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    blocks = np.full(-(-len(x) // width) * width, filler, x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    to_left = best.accumulate(blocks, axis=1).ravel()
    to_right = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(to_right[: len(x) - width + 1], to_left[width - 1 : len(x)])


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the least of some ``width`` neighbours they belong to."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    top = np.iinfo(np.uint64).max
    least = np.pad(_extreme(hashes, width, np.minimum, top), width - 1)
    return np.flatnonzero(hashes == _extreme(least, width, np.maximum, 0))


class _Runs:
    """Runs found so far in ``words``, each followed to both ends once."""

    def __init__(self, words: np.ndarray, shortest: int, repeats: int):
        self.words, self.shortest, self.repeats = words, shortest, repeats
        self.periods: dict[tuple[int, int], int] = {}
        self.done: dict[int, int] = {}

    def least(self, period: int) -> int:
        return max(self.shortest, self.repeats * period)

    def _same(self, at: int, period: int, step: int) -> int:
        """How many words from ``at`` on, forwards or backwards, recur a period later."""
        found, size = 0, 64
        while True:
            low, high = (at + found, at + found + size) if step > 0 else (at - found - size + 1, at - found + 1)
            low, high = max(low, 0), min(high, len(self.words) - period)
            if low >= high:
                return found
            differs = self.words[low:high] != self.words[low + period : high + period]
            differs = differs if step > 0 else differs[::-1]
            first = int(differs.argmax())
            if differs[first]:
                return found + first
            found, size = found + high - low, size * 2

    def follow(self, at: int, period: int) -> None:
        """Note the run that ``at`` seeds; seeds of a period come in ascending order."""
        if at < self.done.get(period, 0):
            return
        end = at + self._same(at, period, 1)
        start = at - self._same(at - 1, period, -1)
        self.done[period] = end
        if end + period - start >= self.least(period):
            place = (start, end + period)
            self.periods[place] = min(period, self.periods.get(place, period))


def find_in(words: np.ndarray, lengths: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in ``words``: documents of ``lengths``
    words, longest first, each followed by a word that occurs nowhere else."""
    runs = _Runs(words, shortest, repeats)
    ends = np.cumsum(lengths + 1)

    def reach(period: int) -> int:
        """Where the documents end that are long enough for a run of this period."""
        fitting = int(np.searchsorted(-lengths, -runs.least(period), "right"))
        return int(ends[fitting - 1]) if fitting else 0

    for period in range(1, FIRST_SCALE):
        # A run has this many places, one after the other, that recur a period later.
        stride = runs.least(period) - period
        at = np.arange(0, max(reach(period) - period, 0), stride)
        at = at[words[at] == words[at + period]]
        # Of those, a run has half its places before this one or after it.
        ahead, behind = at, at
        for step in range(1, (stride + 1) // 2):
            if not len(ahead) and not len(behind):
                break
            ahead = ahead[ahead + step + period < len(words)]
            ahead = ahead[words[ahead + step] == words[ahead + step + period]]
            behind = behind[behind >= step]
            behind = behind[words[behind - step] == words[behind - step + period]]
        for place in np.union1d(ahead, behind).tolist():
            runs.follow(place, period)

    low, powers = FIRST_SCALE, [_mixed(words.astype(np.uint64))]
    while size := reach(low):
        # Hashes of ``high`` words tell a run's places apart within one period, and
        # windows this wide leave room for a pair of them in the shortest run.
        high = low * 3 // 2
        while 2 ** len(powers) <= high:
            half = 2 ** (len(powers) - 1)
            powers.append(_mixed(powers[-1][:-half] * np.uint64(3) + powers[-1][half:]))
        part = 2 ** (len(powers) - 1)
        whole = powers[-1][: max(size - part + 1, 0)]
        hashes = _mixed(whole[: len(whole) - (high - part)] * np.uint64(5) + whole[high - part :])
        chosen = minimizers(hashes, 2 * low - high + 1)
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        distance = np.diff(chosen)
        seeds = np.flatnonzero((hashes[chosen[1:]] == hashes[chosen[:-1]]) & (distance >= low) & (distance <= high))
        for place, period in sorted(zip(chosen[seeds].tolist(), distance[seeds].tolist())):
            runs.follow(place, period)
        low = high + 1
    return sorted((start, end - start, period) for (start, end), period in runs.periods.items())


def search(texts: list[bytes | None], shortest: int, repeats: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of every text, and its words without what only repeats in them."""
    ids: dict[bytes, int] = defaultdict(count().__next__)
    split = [(text or b"").split() for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    numbers: list[int] = []
    for i in order:
        numbers += map(ids.__getitem__, split[i])
        numbers.append(-i - 1)
    lengths = np.array([len(split[i]) for i in order])
    starts = np.cumsum(lengths + 1) - lengths - 1
    runs: list[list[dict]] = [[] for _ in texts]
    drops: dict[int, list[tuple[int, int]]] = {}
    for start, length, period in find_in(np.array(numbers), lengths, shortest, repeats):
        at = int(np.searchsorted(starts, start, "right")) - 1
        start -= int(starts[at])
        runs[order[at]].append({"start": start, "length": length, "period": period})
        drops.setdefault(order[at], []).append((start + period, start + length))
    for i, stretches in drops.items():
        kept, end = [], 0
        for start, stop in sorted(stretches):
            kept += split[i][end:start] if start > end else []
            end = max(end, stop)
        split[i] = kept + split[i][end:]
    return runs, [b" ".join(words) for words in split]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of at most ``TOGETHER`` text bytes, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, done + TOGETHER, "right")))
        yield batch.slice(first, end - first)
        first = end


def find_runs(documents: DataFrame, *, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """``documents(doc_id, text)`` -> ``doc_id, runs, collapsed``, one row for each row.

    Words are what stands between ASCII white space.  ``runs`` has every stretch that
    equals itself moved by ``period`` words, can't be made longer, and has at least
    ``shortest`` words and ``repeats`` periods; period is the least possible.  They are
    ordered by start, then period.  ``collapsed`` is the text's words, one space apart,
    with only the first period of every run.  NULL and empty texts have no runs and
    collapse to an empty text.  An empty table gives an empty result; other columns
    are left out.  ``repeats`` must be at least 3.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods can't be found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                runs, collapsed = search(part["text"].to_pylist(), shortest, repeats)
                fields = [(name, pa.int64()) for name in ("start", "length", "period")]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(runs, pa.list_(pa.struct(fields))), pa.array(collapsed, pa.binary())],
                    ["doc_id", "runs", "collapsed"],
                )

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {id_type}, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def most_repeated(runs: Column | str) -> Column:
    """The run with the most periods, exactly compared; the first of several."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
