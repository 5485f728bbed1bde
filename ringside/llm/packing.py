"""Tokenise documents and pack them into fixed-length training sequences.

Each task reads its share of the documents as a stream, so nothing is shuffled
and memory holds one window of pieces.  A document's ids end with a separator.
It is cut at every full sequence length; full pieces are sequences by
themselves, and the remainders are packed by vector bin packing: an example
counts against the limits on tokens, segments and loss-bearing tokens at once,
and the open sequence takes the example whose sizes have the largest dot product
with the room left in each.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The pattern fails on white space of a million characters, so long runs are encoded
#: apart.  Unlike Python's, its white space doesn't include the four separators.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")
WINDOW = 4096

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class ByteLevelBpe:
    """The tokenizer whose merge ranks are given, one base64 token and rank a line.
    ``added`` has the ids of strings that are tokens by themselves wherever they stand."""

    def __init__(self, ranks: str, added: dict[str, int]):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.added = tuple(added)
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=added)
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space belongs to the word that follows, if one does.
            alone = run.end() == len(text) or text.startswith(self.added, run.end())
            end = run.end() if alone else run.end() - 1
            ids += self.words.encode(text[at : run.start()], allowed_special="all")
            ids += self.whole.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.words.encode(text[at:] if at else text, allowed_special="all")


def read_tokenizer(folder: str, name: str) -> tuple[str, dict[str, int]]:
    """The merge ranks and added tokens of the tokenizer ``name``, from its rank file
    and its JSON file."""
    described = json.loads(Path(folder, f"{name}.json").read_text(encoding="utf-8"))
    added = {token["content"]: token["id"] for token in described["added_tokens"]}
    return Path(folder, f"{name}.tiktoken").read_text(), added


def pack(sizes: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Row numbers of ``sizes`` (one column for each limit) in each bin.

    A bin starts with the largest example left; then, as long as one fits, it
    takes the one with the largest dot product of sizes and room left, both as
    shares of the limits.  Ties go to the earlier row.
    """
    order = np.argsort(-sizes[:, 0], kind="stable")
    share = sizes[order] / limits
    left = np.ones(len(order), bool)
    bins: list[list[int]] = []
    first = 0
    while True:
        while first < len(order) and not left[first]:
            first += 1
        if first == len(order):
            return bins
        left[first] = False
        chosen, room = [first], 1 - share[first]
        while room.min() > 0:
            # Sorted by tokens: the examples before this place are too long.
            start = max(first, int(np.searchsorted(-share[:, 0], -room[0] - 1e-9)))
            rest = share[start:]
            fits = left[start:] & (rest <= room + 1e-9).all(axis=1)
            if not fits.any():
                break
            best = start + int(np.argmax(np.where(fits, rest @ room, -1)))
            left[best] = False
            chosen.append(best)
            room = room - share[best]
        bins.append([int(order[i]) for i in chosen])


def pack_documents(
    documents: DataFrame,
    ranks: str,
    added: dict[str, int] | None = None,
    *,
    sequence_tokens: int = 1024,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    separator: int = 0,
) -> DataFrame:
    """``documents(doc_id, text)`` -> one row for each piece of a document.

    ``ranks`` is the text of a byte-level BPE rank file, and ``added`` the ids of
    strings that are one token wherever a text holds them.  A piece has
    its document's ids from ``start`` on, as little-endian unsigned 32-bit
    numbers in ``ids``, and lies at ``offset`` of sequence ``sequence_id``.
    Every token bears loss but a piece's first, which nothing precedes.  A NULL
    or empty text is the separator alone; repeated rows are packed once each.
    """
    limits = np.array([sequence_tokens, max_segments, max_loss_tokens or sequence_tokens], float)
    end = np.array([separator], "<u4").tobytes()
    full = 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelBpe(ranks, added or {})
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []

        def placed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            tokens = np.array([len(piece[3]) // 4 for piece in pieces])
            sizes = np.stack([tokens, np.ones_like(tokens), tokens - 1], axis=1)
            rows = []
            for chosen in pack(sizes, limits):
                offset = 0
                for i in chosen:
                    doc_id, start, total, ids = pieces[i]
                    rows.append((doc_id, start, int(tokens[i]), total, ids, sequence, offset))
                    offset += int(tokens[i])
                sequence += 1
            kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array(tokenizer.encode(text or ""), "<u4").tobytes() + end
                for start in range(0, len(ids), full):
                    waiting.append((doc_id, start // 4, len(ids) // 4, ids[start : start + full]))
                if len(waiting) >= WINDOW:
                    yield placed(waiting)
                    waiting = []
        if waiting:
            yield placed(waiting)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)
