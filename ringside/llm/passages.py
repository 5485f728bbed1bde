"""Find passages that several documents share, by MinHash banding of paragraphs.

Passages are often set into the middle of other text, so lines and sentence ends
can't be relied on.  A paragraph here is a short stretch of words that the words
themselves delimit: it starts where a run of five words has the least hash of all
runs near it.  Whatever stands around a passage, its inner paragraphs are the same.

A paragraph is the set of its runs of five words.  Sets that agree on a band of
MinHash values are joined and compared exactly; links between them give classes of
paragraphs.  Paragraphs of one class in different documents are repeats.  Repeats
that follow each other make up a stretch, and long enough stretches are reported.
Of each class the document with the smallest id keeps its copy, so a stretch is cut
into passages that stay and passages that go.

Most paragraphs occur once.  Which sets and bands occur again is found from narrow
keys, and only paragraphs that have them move on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.near_duplicates import STEP, WordHashes, exact_links, in_blocks, links_by_unit, scrambled
from ringside.llm.tables import possibly_in
from ringside.operators.graph import joined_nodes
from ringside.session import discard, stored

RUN = 5
#: A paragraph starts at the least of the runs up to so many words away, so it has at
#: least RUN words and nine on average; 50 words hold two whole ones nearly always.
REACH = 4
#: Texts that repeat a few words have no least run; they are cut at equal steps.
LONGEST, STEP_WORDS = 48, 16
#: Four bands of two values miss one of 60 pairs of similarity 0.8, and none of 1.
BANDS, ROWS = 4, 2
#: Up to so many other words between two repeats don't end a stretch; more if as many
#: stand between them in the first document, as around a changed word.  Such words
#: belong to no passage that is removed.
GAP, CHANGED = 16, 40
WORDS_AT_ONCE = 100_000
NO_RUN = np.uint64(2**64 - 1)
SEEDS = scrambled(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


class BareWordHashes(WordHashes):
    """Hashes of words without the marks after them."""

    def __missing__(self, word: bytes) -> int:
        bare = word.rstrip(b".,;:!?")
        value = super().__missing__(bare or word)
        self[word] = value
        return value


def paragraph_cuts(runs: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """The first words of all paragraphs of texts set one after another, and the end.

    ``runs`` has a run for each word.  Those that reach into the next text have the
    highest value; they keep texts from having a say in each other's cuts.
    """
    padded = np.pad(runs, REACH, constant_values=NO_RUN)
    least = np.lib.stride_tricks.sliding_window_view(padded, REACH).min(axis=1)
    cuts = np.flatnonzero((runs < least[: len(runs)]) & (runs <= least[REACH + 1 :]))
    cuts = np.union1d(cuts, np.append(text_starts, len(runs)))
    long = np.flatnonzero(np.diff(cuts) > LONGEST)
    steps = [np.arange(cuts[i], cuts[i + 1] - STEP_WORDS, STEP_WORDS) for i in long]
    return np.unique(np.concatenate([cuts, *steps]))


def paragraphs(doc_ids: list[int], texts: list[list[bytes]], hashes: dict, fewest_runs: int) -> pa.RecordBatch:
    """The paragraphs of some texts, given as words, with their sets.  Those of at least
    ``fewest_runs`` runs also have their runs and bands."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    h = np.fromiter((hashes[word] for words in texts for word in words), np.uint64, ends[-1])
    padded, runs = np.append(h, np.zeros(RUN, np.uint64)), np.zeros(len(h), np.uint64)
    for i in range(RUN):
        runs = runs * STEP + padded[i : i + len(h)]
    runs = scrambled(runs)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    runs[np.arange(len(h)) > ends[text_of] - RUN] = NO_RUN
    cuts = paragraph_cuts(runs, ends - sizes)
    first, end = cuts[:-1], cuts[1:]
    long = end - first >= RUN
    first, end = first[long], end[long]
    n_runs = end - first - RUN + 1
    # The runs inside the paragraphs, one paragraph after another.
    offsets = np.append(0, np.cumsum(n_runs))
    inner = runs[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], n_runs)]
    ids, bands = np.empty(0, np.uint64), np.zeros((len(first), BANDS), np.uint64)
    if len(first):
        ids = scrambled(np.add.reduceat(inner * inner + inner, offsets[:-1]) + n_runs.astype(np.uint64))
        for i in range(BANDS * ROWS):
            least = np.minimum.reduceat(scrambled(inner ^ SEEDS[i]), offsets[:-1])
            bands[:, i // ROWS] = scrambled(bands[:, i // ROWS] * STEP + least + np.uint64(i))
    compared = n_runs >= fewest_runs
    bands, inner = bands[compared], inner[np.repeat(compared, n_runs)]
    place = text_of[first]
    columns = {
        "doc_id": pa.array(np.array(doc_ids, np.int64)[place]),
        "first_word": pa.array((first - (ends - sizes)[place]).astype(np.int32)),
        "end_word": pa.array((end - (ends - sizes)[place]).astype(np.int32)),
        "set_id": pa.array(ids.view(np.int64)),
        "bands": pa.ListArray.from_arrays(_offsets(BANDS * compared), pa.array(bands.view(np.int64).ravel())),
        "runs": _binary((inner >> np.uint64(32)).astype("<u4"), _offsets(4 * n_runs * compared)),
    }
    return pa.RecordBatch.from_pydict(columns)


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))


def _binary(values: np.ndarray, offsets: pa.Array) -> pa.Array:
    """Binary values that follow each other in ``values``, cut at byte ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())])


def repeated_passages(documents: DataFrame, similarity: float = 0.8, min_words: int = 20) -> DataFrame:
    """``documents(doc_id, text)`` -> ``doc_id, first_word, end_word, first_doc_id,
    removed``, a row for each passage that another document has too.

    Passages are reported if the whole paragraphs of their stretch span at least
    ``min_words`` words.
    Up to a paragraph at either end of what is shared isn't counted, so the default
    finds shared runs of 50 words.

    Words are parted by white space and counted from 0.  ``first_doc_id`` is the
    smallest id that has part of the passage; ``removed`` says that earlier documents
    have all of it.  A copy with changed words has a passage on either side of them.  Texts that are NULL, empty or of fewer words have none.
    Rows with one id are one document; rows without an id are left out, since no
    passage could be named by it.  An empty table gives an empty one.
    """
    # Sets of n and n + 1 runs are n / (n + 1) similar at most.
    fewest_runs = next((n for n in range(1, 100) if n >= similarity * (n + 1) - 1e-9), 100)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = BareWordHashes()
        for batch in batches:
            doc_ids, texts, total = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = (text or "").encode("utf-8", "replace").lower().split()
                if len(words) >= RUN:
                    doc_ids.append(doc_id)
                    texts.append(words)
                    total += len(words)
                if total > WORDS_AT_ONCE:
                    yield paragraphs(doc_ids, texts, hashes, fewest_runs)
                    doc_ids, texts, total = [], [], 0
            if texts:
                yield paragraphs(doc_ids, texts, hashes, fewest_runs)

    pieces = stored(
        documents.filter("doc_id is not null")
        .selectExpr("cast(doc_id as long) doc_id", "text")
        .mapInArrow(split, "doc_id long, first_word int, end_word int, set_id long, bands array<long>, runs binary"),
        "paragraphs",
    )
    classes = stored(joined_nodes(_links(pieces, similarity)).withColumnRenamed("node", "set_id"), "classes")
    copied = pieces.groupBy("set_id").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a != b")
    wanted = stored(
        copied.select("set_id").join(classes, "set_id", "full").select("set_id", F.coalesce("component", "set_id").alias("class")),
        "wanted",
    )
    placed = stored(
        possibly_in(pieces.select("doc_id", "first_word", "end_word", "set_id"), wanted, "set_id")
        .join(wanted, "set_id")
        .select("doc_id", "first_word", "end_word", "class"),
        "placed",
    )
    discard(pieces, classes, wanted)
    shared = (
        placed.groupBy("class")
        .agg(F.min(F.struct("doc_id", "first_word")).alias("first"), F.max("doc_id").alias("last_doc_id"))
        .filter("first.doc_id != last_doc_id")
        .select("class", F.col("first.doc_id").alias("first_doc_id"), F.col("first.first_word").alias("place"))
    )
    repeats = placed.join(stored(shared, "shared"), "class").select(
        "doc_id",
        "first_word",
        "end_word",
        "first_doc_id",
        (F.col("first_word") - F.col("place")).alias("moved"),
        (F.col("first_doc_id") != F.col("doc_id")).alias("removed"),
    )
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word", "first_doc_id", "moved")
    gap = F.col("first_word") - F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    before = {name: F.lag(name).over(in_order) for name in ("first_doc_id", "moved", "removed")}
    changed = (before["first_doc_id"] == F.col("first_doc_id")) & (F.abs(before["moved"] - F.col("moved")) < RUN)
    cut = (before["removed"] != F.col("removed")) | F.col("removed") & (gap > 0)
    new_stretch = F.coalesce(gap > F.when(changed, CHANGED).otherwise(GAP), F.lit(True))
    whole = Window.partitionBy("doc_id", "stretch")
    return (
        repeats.withColumns({"new_stretch": new_stretch.cast("int"), "new_passage": (new_stretch | cut).cast("int")})
        .withColumns({"stretch": F.sum("new_stretch").over(in_order), "passage": F.sum("new_passage").over(in_order)})
        .groupBy("doc_id", "stretch", "passage", "removed")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .withColumn("words", F.max("end_word").over(whole) - F.min("first_word").over(whole))
        .filter(F.col("words") >= min_words)
        .select("doc_id", "first_word", "end_word", "first_doc_id", "removed")
    )


def _links(pieces: DataFrame, similarity: float) -> DataFrame:
    """Links between different paragraphs that share a band and are similar enough."""
    # Two sets of one band differ in these 16 bits, but for one of 65,536 pairs.
    tag = F.col("set_id").bitwiseAND(F.lit(0xFFFF))
    crowded = stored(
        pieces.select(tag.alias("tag"), F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("tag").alias("a"), F.max("tag").alias("b"))
        .filter("a != b")
        .select("band"),
        "crowded",
    )
    banded = pieces.select("set_id", F.explode("bands").alias("band"))
    members = stored(possibly_in(banded, crowded, "band").join(crowded, "band").distinct(), "banded")
    counts = members.groupBy("band").agg(F.count("*").alias("members"), F.expr("bit_xor(xxhash64(set_id))").alias("who"))
    once = counts.groupBy("members", "who").agg(F.min("band").alias("band")).select("band", "members")
    partners = stored(members.select("set_id").distinct(), "partners")
    sets = (
        possibly_in(pieces.select("set_id", "runs"), partners, "set_id")
        .join(partners, "set_id")
        .groupBy("set_id")
        .agg(F.min("runs").alias("runs"))
    )
    units = in_blocks(members.join(once, "band"), "band", "members", "set_id").join(sets, "set_id")

    def compare(runs: list[bytes]) -> list[tuple[int, int]]:
        return exact_links([np.unique(np.frombuffer(x, "<u4")).astype("<u8").tobytes() for x in runs], similarity)

    return links_by_unit(units, compare, ["runs"])
