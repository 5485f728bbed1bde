"""Find passages of a benchmark inside documents.

Items and windows of documents as long as an item are fingerprinted with SimHash.
Four blocks of 16 bits index the items' fingerprints: if two fingerprints differ
in at most ``RADIUS`` bits, one of the blocks differs in at most a fourth of
them, so looking up all block values that near misses no item within the radius.
Candidates are then compared exactly, by runs of five words weighted with their
number of occurrences.

A window that shares no run of words with any item has similarity 0.  So only
windows that line up with a shared run are fingerprinted.

The benchmark is taken in blocks of bounded size, each sent to all tasks; a
benchmark of any size only means more passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.near_duplicates import STEP, WordHashes, scrambled

SHINGLE_WORDS = 5
RADIUS = 20
BLOCK_CHARS = 8_000_000
FILTER_BITS = 22

BITS = np.arange(64, dtype=np.uint64)
ONES = np.array([value.bit_count() for value in range(1 << 16)], np.uint8)
NEAR = np.flatnonzero(ONES <= RADIUS // 4)


def word_runs(text: str | None, hashes: dict) -> np.ndarray:
    """Hashes of the runs of five words in order; none for a shorter text."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    size = len(found) - SHINGLE_WORDS + 1
    if size < 1:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    runs = np.zeros(size, np.uint64)
    for i in range(SHINGLE_WORDS):
        runs = runs * STEP + h[i : i + size]
    return scrambled(runs)


def simhash(runs: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprint as four blocks of 16 bits."""
    votes = ((runs[:, None] >> BITS) & np.uint64(1)).sum(axis=0) * 2 > len(runs)
    return np.packbits(votes).view("<u2")


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared occurrences of runs as a part of all, each run counting as often as it
    occurs in the text that has it more often."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a, in_b = (np.bincount(p, minlength=len(values)) for p in (places[: len(a)], places[len(a) :]))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class BenchmarkIndex:
    """One block of benchmark items, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float):
        self.hashes, self.similarity = WordHashes(), similarity
        runs = [(item_id, word_runs(text, self.hashes)) for item_id, text in items]
        self.items = [(item_id, r) for item_id, r in runs if len(r)]
        self.places = defaultdict(set)
        self.known = np.zeros(1 << FILTER_BITS, bool)
        for _, r in self.items:
            self.known[r & np.uint64((1 << FILTER_BITS) - 1)] = True
            for place, run in enumerate(r.tolist()):
                self.places[run].add((place, len(r)))
        self.fingerprints = np.array([simhash(r) for _, r in self.items], "<u2").reshape(-1, 4)
        self.order = np.argsort(self.fingerprints, axis=0, kind="stable")
        self.starts = [
            np.searchsorted(self.fingerprints[self.order[:, b], b], np.arange((1 << 16) + 1)) for b in range(4)
        ]

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        """Places of all items whose fingerprints differ in at most RADIUS bits."""
        found = []
        for block, value in enumerate(fingerprint.tolist()):
            near, starts = NEAR ^ value, self.starts[block]
            for v in near[starts[near + 1] > starts[near]]:
                found.append(self.order[starts[v] : starts[v + 1], block])
        if not found:
            return np.empty(0, int)
        candidates = np.unique(np.concatenate(found))
        return candidates[ONES[self.fingerprints[candidates] ^ fingerprint].sum(axis=1) <= RADIUS]

    def leaks(self, text: str | None) -> dict[int, tuple[float, int]]:
        """``item_id: (similarity, first word)`` of the best window for each item."""
        runs = word_runs(text, self.hashes)
        windows = set()
        for place in np.flatnonzero(self.known[runs & np.uint64((1 << FILTER_BITS) - 1)]).tolist():
            for in_item, size in self.places.get(int(runs[place]), ()):
                windows.add((max(0, place - in_item), size))
        best: dict[int, tuple[float, int]] = {}
        for start, size in sorted(windows):
            window = runs[start : start + size]
            for i in self.within_radius(simhash(window)).tolist():
                item_id, item = self.items[i]
                found = weighted_similarity(window, item)
                if found >= self.similarity and found > best.get(item_id, (0.0, 0))[0]:
                    best[item_id] = (found, start)
        return best


def _blocks(benchmark: DataFrame) -> Iterator:
    """Broadcast items of the benchmark's blocks, each of about BLOCK_CHARS letters."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted({(row.item_id, row.text) for row in rows}, key=str)
        yield benchmark.sparkSession.sparkContext.broadcast(texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents(doc_id, text)`` and ``benchmark(item_id, text)`` -> ``doc_id,
    item_id, first_word, similarity``, a row for each item that a document holds.

    NULL texts and those of fewer than five words hold nothing and are found
    nowhere.  Repeated documents give repeated rows.
    """

    def search(items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items.value, similarity)
            for batch in batches:
                rows = [
                    (doc_id, item_id, first, found)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for item_id, (found, first) in index.leaks(text).items()
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "similarity"])

        return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, first_word long, similarity double"
        )

    return reduce(DataFrame.unionByName, map(search, _blocks(benchmark)))


def without_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no item of the benchmark, with all their columns."""

    def clean(items):
        @F.pandas_udf("boolean")
        def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = BenchmarkIndex(items.value, similarity)
            for texts in parts:
                yield pd.Series([not index.leaks(text) for text in texts], dtype=bool)

        return run("text")

    for items in _blocks(benchmark):
        documents = documents.filter(clean(items))
    return documents
