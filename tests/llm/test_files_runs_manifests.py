"""Token files, periodic runs and Merkle manifests, against plain Python over small
made-up rows."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringside.llm import merkle, periodic, token_files
from ringside.session import fresh_dir

ODD = [None, "", " \n\t ", "it's I'LL 12.5%!! <|endoftext|>x", "ΟΔΟΣ Straße é é \x1c\x00 三體 😀😀", "a b " * 40]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_grammars_expand_to_the_same_ids_from_any_place():
    r = random.Random(1)
    for _ in range(200):
        ids = np.array([r.randrange(r.choice([1, 2, 6])) for _ in range(r.randint(1, 300))], np.uint32)
        shard = token_files.compress(ids, fewest=2)
        start = r.randrange(len(ids))
        stop = r.randint(start, len(ids))
        assert token_files.expand(shard).tolist() == ids.tolist()
        assert token_files.expand(shard, start, stop).tolist() == ids[start:stop].tolist()
    assert len(token_files.compress(np.tile(ids[:5], 1000), 2)["symbols"]) < 100


def test_token_files_return_what_the_tokenizer_gives(spark, tokenizer):
    texts = [*ODD, *("made up text number %d, again and again" % i for i in range(60))]
    rows = [(None if i == 9 else 1000 - i // 2, text, "x") for i, text in enumerate(texts)]
    folder = fresh_dir(spark, "test-token-ids")
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    token_files.write_ids(docs, folder, tokenizer, end=1, shard=50)
    whole = Tokenizer.from_str(tokenizer)
    expected = [(i, [*whole.encode(text or "", add_special_tokens=False).ids, 1]) for i, text, _ in rows]
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_ids(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    places = sorted((r.start, r.n_tokens, -1 if r.doc_id is None else r.doc_id) for r in token_files.read_ids(spark, folder).collect())
    assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places[:-1])]).tolist()
    assert [p[2] for p in places] == sorted(p[2] for p in places)
    some = token_files.read_ids(spark, folder, doc_ids=[999, 970, 5]).collect()
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in some) == sorted(e for e in expected if e[0] in (999, 970))


def test_token_files_of_an_empty_table(spark, tokenizer):
    folder = fresh_dir(spark, "test-token-ids")
    token_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer, end=1)
    assert token_files.read_ids(spark, folder).count() == 0


def all_runs(words: list[str], shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, repeats * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_every_lag(spark):
    r = random.Random(4)
    texts = list(ODD)
    for _ in range(60):
        kinds, words = r.choice([1, 2, 5, 1000]), []
        for _ in range(r.randint(0, 4)):
            words += [str(r.randrange(kinds)) for _ in range(r.randint(0, 50))]
            period = [str(r.randrange(kinds)) for _ in range(r.randint(1, 120))]
            words += [period[i % len(period)] for i in range(3 * len(period) + r.randint(-2, 30))]
        texts.append(" ".join(words))
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {d.doc_id: d for d in periodic.find_runs(docs).withColumn("most", periodic.most_repeated("runs")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        assert [tuple(run) for run in found[i].runs] == runs
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in repeated)
        most = max(runs, key=lambda run: (run[1] / run[2], -run[0]), default=None)
        assert (found[i].most and tuple(found[i].most)) == most
    assert periodic.find_runs(docs.limit(0)).count() == 0


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_roots_and_proofs(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)
    sizes = {None: 1, "": 8, "a": 9, "b": 200, "é": 65}
    rows = [(i, group, f"{group}{i}", None) for group, n in sizes.items() for i in range(n)]
    rows += [(3, "b", "b3", None)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, place string")
    leaves = docs.withColumn("leaf", merkle.row_digest(["id", "text", "place"]))
    proved = merkle.manifest(leaves, "lang").withColumn("again", merkle.root_from("leaf", "proof"))
    found = proved.withColumn("other", merkle.root_from(merkle.row_digest(["text"]), "proof")).collect()

    def leaf(i, text):
        return digest([f"{len(str(i))}:{i}", f"{len(text.encode())}:{text}", "-"])

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    roots = {g: tree_root([leaf(r[0], r[2]) for r in sorted((r for r in rows if r[1] == g), key=lambda r: r[0])]) for g in groups}
    root = tree_root([roots[g] for g in groups])
    assert sorted((r.id, r.lang, r.text) for r in found if r.lang) == sorted(r[:3] for r in rows if r[1])
    assert len(found) == len(rows)
    assert all((r.leaf, r.subroot, r.root, r.again) == (leaf(r.id, r.text), roots[r.lang], root, root) for r in found)
    assert all(r.other != root for r in found)


def test_manifests_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "x", "one")], "id long, lang string, text string")
    leaves = docs.withColumn("leaf", merkle.row_digest(["text"]))
    (row,) = merkle.manifest(leaves, "lang").collect()
    assert row.leaf == row.subroot == row.root == digest(["3:one"]) and row.proof == []
    assert merkle.manifest(leaves.limit(0), "lang").count() == 0
    with pytest.raises(ValueError):
        merkle.manifest(leaves.withColumn("root", leaves.leaf), "lang")
