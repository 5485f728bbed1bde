"""Group near-duplicate texts: MinHash banding with sequential Bayesian checks.

A text is the set of its word shingles.  Texts with equal sets are one from the
start, so copies cost no comparisons.  Sets whose MinHash signatures agree on a
band become candidates.  Their signatures are compared batch by batch, and a
pair is dropped as soon as the chance that it reaches the wanted similarity,
given the matches so far, falls under the chosen miss probability.

What is left falls into families.  Each family's full sets are then compared
exactly, and the links found give the groups.  A crowded band or a large family
is dealt into blocks, and every pair of blocks is one unit of work, so no task
holds more than two blocks and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ringside.llm.tables import possibly_in, unused_name
from ringside.operators.graph import joined_nodes
from ringside.session import discard, stored

HASHES, BATCH = 128, 32
#: 20 bands of 4 hashes miss a pair of similarity 0.8 once in 38,000 times.
BANDS, ROWS = 20, 4
BLOCK = 512
CACHED_WORDS = 500_000
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def scrambled(x: np.ndarray) -> np.ndarray:
    """The finaliser of MurmurHash3, which spreads similar numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, which ASCII white
    space parts and whose letters A to Z count as lower case.  A shorter text is
    one shingle; one without words has none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(h))
    runs = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * STEP + h[i : i + len(runs)]
    return np.unique(scrambled(runs))


# Where an empty bin looks for a filled one: bin i takes the filled bin j with the
# least preference[i, j], the same for all sets.
PREFERENCE = scrambled(np.arange(1, HASHES * HASHES + 1, dtype=np.uint64) * STEP).reshape(HASHES, HASHES)


def signature(sorted_hashes: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the hash range has a bin for each place of the
    signature, which holds 16 bits of the least hash in its bin."""
    starts = (np.arange(HASHES, dtype=np.uint64)) << np.uint64(57)
    first = np.searchsorted(sorted_hashes, starts)
    filled = np.flatnonzero(np.diff(np.append(first, len(sorted_hashes))))
    source = np.arange(HASHES)
    if len(filled) < HASHES:
        empty = np.ones(HASHES, bool)
        empty[filled] = False
        source[empty] = filled[PREFERENCE[empty][:, filled].argmin(axis=1)]
    return scrambled(sorted_hashes[first[source]]).astype("<u2")


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared hashes (a batch, two, ...), the fewest matches
    with which a pair stays.  With a uniform prior and m matches of n, the chance
    that the similarity is reached is that of at most m successes in n + 1 tries."""
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = (1 - similarity) ** (n + 1), 0
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


class Groups:
    """Disjoint groups of the rows of one unit of work."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return int(i)

    def join(self, i: int, others: Iterable[int]) -> None:
        for j in others:
            a, b = sorted((self.root(i), self.root(int(j))))
            self.parent[b] = a

    def links(self) -> list[tuple[int, int]]:
        return [(self.root(i), i) for i in range(len(self.parent)) if self.root(i) != i]


def likely_links(signatures: list[bytes], sizes: list[int], similarity: float, least: list[int]) -> list[tuple[int, int]]:
    """Links that join all rows which are connected by pairs that stay."""
    s, n = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, HASHES), np.array(sizes)
    groups = Groups(len(n))
    for i in range(len(n) - 1):
        # Sets whose sizes differ too much can't be similar enough.
        others = i + 1 + np.flatnonzero(np.minimum(n[i + 1 :], n[i]) >= similarity * np.maximum(n[i + 1 :], n[i]) - 1e-9)
        matches = np.zeros(len(others), int)
        for batch, fewest in enumerate(least):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            matches = matches + (s[others, part] == s[i, part]).sum(axis=1)
            others, matches = others[matches >= fewest], matches[matches >= fewest]
        groups.join(i, others)
    return groups.links()


def exact_links(sets: list[bytes], similarity: float) -> list[tuple[int, int]]:
    """Links that join all rows connected by pairs of at least that Jaccard similarity."""
    arrays = [np.frombuffer(x, "<u8") for x in sets]
    sizes = np.array([len(x) for x in arrays])
    ends = np.cumsum(sizes)
    shared, places = np.unique(np.concatenate(arrays), return_inverse=True)
    mark, groups, parts = np.zeros(len(shared), np.int32), Groups(len(arrays)), len(arrays)
    percent = round(similarity * 10_000)
    for i in range(len(arrays) - 1):
        own = places[ends[i] - sizes[i] : ends[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[places[ends[i] :]], ends[i:-1] - ends[i])
        mark[own] = 0
        groups.join(i, i + 1 + np.flatnonzero(10_000 * common >= percent * (sizes[i] + sizes[i + 1 :] - common)))
    return groups.links()


def in_blocks(members: DataFrame, key: str, count: str, item: str) -> DataFrame:
    """A row for each unit of work that a member of a group takes part in: ``unit``
    names the group and two of its blocks.  Most groups have one block."""
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(item), blocks).cast("int")
    pair = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(F.least(own, b), F.greatest(own, b)))
    return members.withColumn("pair", F.explode(pair)).withColumn("unit", F.xxhash64(key, "pair")).drop("pair", count)


def links_by_unit(units: DataFrame, compare: Callable[..., list[tuple[int, int]]], columns: list[str]) -> DataFrame:
    """``src, dst`` of the links that ``compare`` finds among the rows of each unit;
    it gets ``columns`` as lists and returns pairs of places in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows = None, [[] for _ in range(len(columns) + 1)]
        found: list[tuple] = []

        def finish() -> None:
            if len(rows[0]) > 1:
                found.extend((rows[0][a], rows[0][b]) for a, b in compare(*rows[1:]))

        def pairs() -> pa.RecordBatch:
            ends = [pa.array([pair[i] for pair in found], arrow_type) for i in (0, 1)]
            found.clear()
            return pa.RecordBatch.from_arrays(ends, ["src", "dst"])

        for batch in batches:
            keys = batch["unit"].to_numpy()
            if not len(keys):
                continue
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            values = [batch[name].to_pylist() for name in ("set_id", *columns)]
            for start, end in zip(cuts, cuts[1:]):
                if keys[start] != unit:
                    finish()
                    unit, rows = keys[start], [[] for _ in values]
                for row, value in zip(rows, values):
                    row.extend(value[start:end])
            yield pairs()
        finish()
        yield pairs()

    id_type = units.schema["set_id"].dataType
    arrow_type = to_arrow_type(id_type)
    return (
        units.select("unit", "set_id", *columns)
        .repartition("unit")
        .sortWithinPartitions("unit", "set_id")
        .mapInArrow(run, f"src {id_type.simpleString()}, dst {id_type.simpleString()}")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8, miss: float = 1e-4
) -> DataFrame:
    """``documents(doc_id, text)`` -> ``doc_id, n_shingles, component_id`` a row.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``; ``component_id`` is the smallest id that links lead to.
    ``miss`` is the chance that a signature check drops a pair that reaches the
    similarity.  NULL and blank texts have no shingles and link with nothing, so
    they stay by themselves.  Repeated rows and rows with a NULL id are kept.
    """
    return _grouped(documents, shingle_words, similarity, miss).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def first_of_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8, miss: float = 1e-4
) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: the one with the
    smallest id.  NULL and blank texts are no duplicates and all stay."""
    rows = _grouped(documents, shingle_words, similarity, miss)
    key = unused_name(documents, "row_key")
    copies = rows.filter("row_key != first.row_key").select(F.col("row_key").alias(key)).distinct()
    kept = documents.withColumn(key, _row_key()).join(copies, key, "left_anti")
    repeated = rows.filter("row_key = first.row_key").groupBy(F.col("row_key").alias(key)).count().filter("count > 1").select(key)
    if not repeated.isEmpty():
        once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select(documents.columns)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _grouped(documents: DataFrame, shingle_words: int, similarity: float, miss: float) -> DataFrame:
    """``doc_id, row_key, n_shingles, first`` a row; ``first`` has the id and key of
    the group's first row, and is NULL for rows without shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, sizes, signatures = [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text, shingle_words, hashes)
                ids.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sizes.append(len(found))
                signatures.append(signature(found).tobytes() if len(found) else None)
            kinds = (pa.binary(), pa.int64(), pa.binary())
            made = [pa.array(values, kind) for values, kind in zip((ids, sizes, signatures), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], *made], ["doc_id", "row_key", "set_id", "n_shingles", "signature"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketches = stored(
        documents.select("doc_id", _row_key().alias("row_key"), "text").mapInArrow(
            sketch, f"doc_id {id_type}, row_key long, set_id binary, n_shingles long, signature binary"
        ),
        "sketches",
    )
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    sets = stored(
        sketches.filter("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min(by_id).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
        ),
        "sets",
    )
    families = joined_nodes(_candidates(sets, similarity, miss))
    texts = documents.select(_row_key().alias("row_key"), "text")
    links = _verified(texts, sets, families, shingle_words, similarity)
    groups = (
        sets.select("set_id", "first")
        .join(joined_nodes(links).withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("first"))
    named = stored(groups.drop("first").join(smallest, "component").select("set_id", "first"), "groups")
    discard(sets)
    return sketches.join(named, "set_id", "left").select("doc_id", "row_key", "n_shingles", "first")


def _candidates(sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Links between sets that share a band and pass the signature checks."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring("signature", b * (2 * ROWS) + 1, F.lit(2 * ROWS))),
    )
    banded = sets.select("set_id", F.explode(bands).alias("band"))
    # Near copies meet in most bands: of bands with the same members one is enough.
    crowded = (
        banded.groupBy("band")
        .agg(F.count("*").alias("members"), F.expr("bit_xor(xxhash64(set_id))").alias("who"))
        .filter("members > 1")
        .groupBy("members", "who")
        .agg(F.min("band").alias("band"))
        .select("band", "members")
    )
    units = in_blocks(banded.join(crowded, "band"), "band", "members", "set_id")
    least = least_matches(similarity, miss)
    return links_by_unit(
        units.join(sets.select("set_id", "n_shingles", "signature"), "set_id"),
        lambda signatures, sizes: likely_links(signatures, sizes, similarity, least),
        ["signature", "n_shingles"],
    )


def _verified(
    texts: DataFrame, sets: DataFrame, families: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Links between sets of one family whose full shingle sets are similar enough."""
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    members = families.join(sizes, "component").withColumnRenamed("node", "set_id")
    wanted = stored(members.join(sets.select("set_id", "first.row_key"), "set_id"), "families")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(text, shingle_words, hashes).tobytes() for text in batch["text"].to_pylist()]
            columns = [batch[name] for name in ("set_id", "component", "members")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], ["set_id", "component", "members", "hashes"])

    found = (
        possibly_in(texts, wanted, "row_key")
        .join(wanted, "row_key")
        .select("set_id", "component", "members", "text")
        .mapInArrow(full_sets, "set_id binary, component binary, members long, hashes binary")
    )
    units = in_blocks(found, "component", "members", "set_id")
    return links_by_unit(units, lambda hashes: exact_links(hashes, similarity), ["hashes"])
