"""Token ids of a corpus in compressed files that can be read from any place.

Documents are encoded in the order of their ids and the ids are cut into shards.  Each
shard has a grammar of its own, made by Re-Pair: pairs of neighbouring ids that are
frequent become a new symbol, again and again, until no pair is frequent.  A file has
for each shard the rules, how many ids each of them stands for, and what is left of the
sequence, so a reader can tell from the lengths where a document lies and expand only
the symbols that cover it.

The files are Parquet.  A row holds neighbouring documents with all their shards:
``part`` and ``number`` order the rows, ``before`` counts the part's ids before it,
``doc_ids`` and ``doc_tokens`` list its documents, and ``shards`` their ids as
``tokens`` (how many), ``rules`` (two symbols each), ``lengths`` and ``symbols``.
Numbers in binary columns are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SHARD = 1 << 20
#: Characters of texts whose words are encoded together.
TOGETHER = 1 << 24
#: A pair that occurs less often than this in a shard isn't worth a rule.
FEWEST = 128
OTHER_SPACE = regex.compile(r"[^\S ]")
#: What is a piece by itself wherever it follows a letter; runs of letters are the others.
NOT_LETTERS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+")

FILE = """part int, number int, before long, doc_ids array<long>, doc_tokens array<long>,
shards array<struct<tokens: long, rules: binary, lengths: binary, symbols: binary>>"""


# --- token ids ---------------------------------------------------------------------


class WordBpe:
    """A BPE tokenizer with word ends, given as the text of its JSON file.

    A faster encoder that knows bytes only does most of the work.  It gets each distinct
    word of some texts once, one a line, with a space at the end of every piece; no piece
    contains one, so a space stands for the end of a word.  Texts with added tokens, or
    with letters that the two may treat differently, are left to the tokenizer itself.
    """

    def __init__(self, described: str):
        parts = json.loads(described)
        self.whole = Tokenizer.from_str(described)
        self.added = [token["content"] for token in parts["added_tokens"]]
        end = parts["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        ranks = {}
        for token, rank in parts["model"]["vocab"].items():
            if token not in self.added:
                ended = token.endswith(end) and token != end
                word = bytes(letters[c] for c in (token.removesuffix(end) if ended else token))
                ranks[word + b" " * ended] = rank
        self.line = ranks.setdefault(b"\n", max(parts["model"]["vocab"].values()) + 1)
        self.fast = tiktoken.Encoding("words", pat_str=r"\S+ |\n", mergeable_ranks=ranks, special_tokens={})

    def _apart(self, text: str) -> bool:
        """Whether only the tokenizer itself is sure to get the text right: a sigma is
        lower-cased by its place, and unassigned letters may have been assigned since."""
        if any(token in text for token in self.added):
            return True
        return not text.isascii() and any(c == "\u03a3" or category(c) == "Cn" for c in set(text))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        apart = [self._apart(text) for text in texts]
        spaced = ["" if alone else OTHER_SPACE.sub(" ", text) for text, alone in zip(texts, apart)]
        words = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
        coded = words.values.dictionary_encode()
        distinct = pa.LargeListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        lines = normalize("NFC", pc.binary_join(distinct, pa.scalar("\n", pa.large_string()))[0].as_py() + "\n").lower()
        lines = NOT_LETTERS.sub(r" \g<0> ", lines).replace("\n", " \n")
        ids = self.fast.encode_to_numpy(lines, disallowed_special=())
        ends = np.flatnonzero(ids == self.line)
        starts = np.concatenate([[0], ends + 1])[:-1]
        word = coded.indices.to_numpy()
        counts = (ends - starts)[word]
        before = np.concatenate([[0], np.cumsum(counts)])[words.offsets.to_numpy()]
        found = np.split(_ranges(ids, starts[word], counts), before[1:-1])
        return [self._alone(text) if alone else own for text, alone, own in zip(texts, apart, found)]

    def _alone(self, text: str) -> np.ndarray:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


def encoded(bpe: WordBpe, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text, worked out for about TOGETHER characters at a time."""
    some, held = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        held += len(some[-1])
        if held >= TOGETHER:
            yield from bpe.encode(some)
            some, held = [], 0
    if some:
        yield from bpe.encode(some)


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable bytes
    stand for themselves, the others for the letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[start : start + count]`` of all ranges, one after the other."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


# --- grammars ----------------------------------------------------------------------


def compress(ids: np.ndarray, fewest: int = FEWEST) -> dict:
    """The grammar of a sequence of ids.

    Each round gives a rule to all pairs at least an eighth as frequent as the most frequent
    one.  Where two of them overlap, the left one is replaced.
    """
    symbols = ids.astype(np.uint64)
    first_rule = new = int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    while len(symbols) > 1 and new < 1 << 31:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(firsts, append=len(ordered))
        if counts.max() < fewest:
            break
        frequent = ordered[firsts[counts >= max(fewest, counts.max() // 8)]]
        # A small table of hashes leaves out most places before they are looked up.
        marks = np.zeros(1 << 16, bool)
        marks[_slot(frequent)] = True
        at = np.flatnonzero(marks[_slot(pairs)])
        rule = np.minimum(np.searchsorted(frequent, pairs[at]), len(frequent) - 1)
        found = frequent[rule] == pairs[at]
        at, rule = at[found], rule[found]
        # Of places in a row, every other one is replaced.
        chain = np.concatenate([[0], np.cumsum(np.diff(at) != 1)])
        odd = (at - at[np.searchsorted(chain, chain)]) % 2 == 1
        at, rule = at[~odd], rule[~odd]
        symbols[at] = rule + new
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        rules.append(frequent)
        new += len(frequent)
    pairs = np.concatenate([*rules, np.empty(0, np.uint64)])
    left, right = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.ones(new, np.int64)
    start = first_rule
    for group in rules:
        # A rule's symbols are older than its round.
        these = slice(start - first_rule, start - first_rule + len(group))
        lengths[start : start + len(group)] = lengths[left[these]] + lengths[right[these]]
        start += len(group)
    return {
        "tokens": len(ids),
        "rules": np.stack([left, right], axis=1).astype("<u4").tobytes(),
        "lengths": lengths[first_rule:].astype("<u4").tobytes(),
        "symbols": np.concatenate([[first_rule], symbols]).astype("<u4").tobytes(),
    }


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def expand(shard: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a shard; only the symbols that cover them
    are expanded."""
    stop = shard["tokens"] if stop is None else min(stop, shard["tokens"])
    first_rule, *_ = symbols = np.frombuffer(shard["symbols"], "<u4").astype(np.int64)
    symbols = symbols[1:]
    rules = np.frombuffer(shard["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    lengths = np.frombuffer(shard["lengths"], "<u4").astype(np.int64)

    sizes = _sizes(symbols, first_rule, lengths)
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[low - 1]) if low else 0
    symbols, sizes = symbols[low:high], sizes[low:high]

    # All rules are written out once, then copied to where their symbols stand.
    used = symbols[symbols >= first_rule]
    flat = np.arange(first_rule, first_rule + len(rules) if len(used) else first_rule)
    while len(made := np.flatnonzero(flat >= first_rule)):
        pair = rules[flat[made] - first_rule]
        twice = np.ones(len(flat), np.int64)
        twice[made] = 2
        at = (np.cumsum(twice) - twice)[made]
        flat = np.repeat(flat, twice)
        flat[at], flat[at + 1] = pair[:, 0], pair[:, 1]
    ids = np.repeat(symbols, sizes)
    rule = used - first_rule
    ids[ids >= first_rule] = _ranges(flat, (np.cumsum(lengths) - lengths)[rule], lengths[rule])
    return ids[start - skipped : stop - skipped].astype("<u4")


def _sizes(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    sizes = np.ones(len(symbols), np.int64)
    made = symbols >= first_rule
    sizes[made] = lengths[symbols[made] - first_rule]
    return sizes


# --- files -------------------------------------------------------------------------


def write_ids(documents: DataFrame, folder: str, tokenizer: str, end: int, shard: int = SHARD) -> None:
    """Encode ``documents(doc_id, text)`` and write their ids to the new ``folder``.

    ``tokenizer`` is the text of its JSON file; every document's ids end with ``end``.
    Documents are in ascending order of ``doc_id``, NULL first; each repeated row is
    a document of its own.  NULL and empty texts have the end id alone.  An empty table
    gives files without rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        waiting: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held = 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate(waiting)
            shards = [compress(ids[i : i + shard]) for i in range(0, len(ids), shard)]
            sizes = list(map(len, waiting))
            out = {"part": part, "number": number, "before": before, "doc_ids": doc_ids, "doc_tokens": sizes, "shards": shards}
            return pa.RecordBatch.from_pylist([out], FILE_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(bpe, batch["text"])):
                waiting.append(np.append(ids, np.uint32(end)))
                doc_ids.append(doc_id)
                held += len(waiting[-1])
                if held >= shard:
                    yield row()
                    number, before, held, waiting, doc_ids = number + 1, before + held, 0, [], []
        if doc_ids:
            yield row()

    ordered = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    ordered = ordered.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(run, FILE).write.parquet(folder)


SHARD_FIELDS = [("tokens", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())]
FILE_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("shards", pa.list_(pa.struct(SHARD_FIELDS))),
    ]
)


def read_ids(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents in ``folder``.

    ``start`` counts the ids of all documents before, ``ids`` has the document's own as
    little-endian unsigned 32-bit integers.  With ``doc_ids``, only those documents are
    expanded, and only files that may hold them are read.
    """
    rows = spark.read.schema(FILE).parquet(folder)
    # One short row for each task that wrote a part, so few enough to broadcast.
    parts = rows.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("shift"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        rows = rows.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<long>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["doc_tokens"])
                if wanted is None:
                    ids = np.concatenate([expand(shard) for shard in row["shards"]])
                found = []
                for doc_id, tokens, end in zip(row["doc_ids"], row["doc_tokens"], ends.tolist()):
                    if wanted is None:
                        own = ids[end - tokens : end]
                    elif doc_id in wanted:
                        own = _between(row["shards"], end - tokens, end)
                    else:
                        continue
                    found.append((doc_id, row["start"] + end - tokens, tokens, own.tobytes()))
                columns = [pa.array(c, k) for c, k in zip(zip(*found), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    placed = rows.join(F.broadcast(parts), "part").select((F.col("before") + F.col("shift")).alias("start"), "doc_ids", "doc_tokens", "shards")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _between(shards: list[dict], start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of shards that follow each other."""
    found, first = [], 0
    for shard in shards:
        if first < stop and first + shard["tokens"] > start:
            found.append(expand(shard, max(start - first, 0), stop - first))
        first += shard["tokens"]
    return np.concatenate(found)
