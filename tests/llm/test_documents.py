"""Operators on documents, against plain Python over small made-up rows.

Keys and passwords here are invented for the tests."""

from __future__ import annotations

import base64
import math
import random
import re
from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from ringside.llm import decontamination, fingerprints, near_duplicates, packing, passages, secrets, sharding, toxicity
from ringside.llm.tables import possibly_in

SCHEMA = "doc_id long, text string, source string"
ODD = [(None, "alone"), (7, None), (8, ""), (8, ""), (9, " \n "), (10, "one two"), (10, "one two")]


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n)]


def sentence_text(seed: int, sentences: int) -> str:
    return " ".join(" ".join(words(seed * 1000 + i, 12)) + "." for i in range(sentences))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in range(0, 60, 10)]
    rows = [(100 + i, " ".join(text)) for i, text in enumerate([base, base, *near])]
    rows += [(200 + i, " ".join(words(50 + i, 80))) for i in range(20)] + ODD
    return spark.createDataFrame([(i, text, "made up") for i, text in rows], SCHEMA)


def jaccard_groups(rows, k):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        size = min(k, len(w))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    found = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        found.append((doc_id, len(sets[i]), min(ids, default=None) if sets[i] else doc_id))
    return sorted(found, key=str)


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert sorted(map(tuple, found), key=str) == jaccard_groups(rows, 4)


def test_first_of_groups_keeps_one_row_and_all_columns(docs):
    kept = near_duplicates.first_of_groups(docs)
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert kept.columns == docs.columns
    assert ids == sorted([100, *range(200, 220), None, 7, 8, 8, 9, 10], key=str)
    assert near_duplicates.first_of_groups(docs.limit(0)).count() == 0


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    base = words(3, 120)
    texts = [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(0, 100, 7)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(df).collect()} == {0}


def test_shards_hold_equal_texts_and_number_rows(docs):
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.text_crc32 == 0}) == 1
    assert sharding.shard_by_bytes(docs.limit(0)).count() == 0


def test_smallest_capacity_is_that_of_all_ways_to_cut():
    from itertools import combinations

    r = random.Random(2)
    for _ in range(200):
        sizes = [r.randint(1, 30) for _ in range(r.randint(3, 9))]
        ways = combinations(range(1, len(sizes)), 2)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in ways)
        cuts = [0, *sharding.cut_points(sizes, 3), len(sizes)]
        assert sharding.smallest_capacity(sizes, 3) == best
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) <= best


def test_packed_pieces_give_back_every_text(docs):
    ranks = "\n".join(f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256))
    pieces = packing.pack_documents(docs, ranks, sequence_tokens=64, max_segments=3).collect()
    texts: dict = {}
    for p in sorted(pieces, key=lambda p: p.start):
        texts[p.doc_id] = texts.get(p.doc_id, b"") + bytes(p.ids[::4])
    for row in docs.filter("doc_id < 8 or doc_id > 99").collect():
        assert texts[row.doc_id] == (row.text or "").encode() + b"\0"
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64 and len(parts) <= 3


def test_secrets_equal_python_patterns_and_random_runs_are_added(spark):
    texts = ["", None, 'é😀 secret="ab.cd=ef" x', "password=token:longvalue1", "AKIA" * 9, "token:abc password = 'longvalue1'",
             "PassWord:" + "a1" * 20, "key Ab9xQ27zLm3Kp0Vt8Rw5Yc1N here", "-" * 60]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    r = random.Random(4)
    keys = ["".join(r.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(32)) for _ in range(400)]
    samples = [(k, True) for k in keys] + [("".join(words(i, 4)), False) for i in range(400)]
    ratios = secrets.train(spark.createDataFrame(samples, "value string, secret boolean"))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = {row.doc_id: row.secrets for row in secrets.find_secrets(df, ratios).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.kind, s.end) for s in found[i] if s.kind < 3] == sorted(expected)
    assert [s.value for s in found[7]] == ["Ab9xQ27zLm3Kp0Vt8Rw5Yc1N"] and not found[8]
    masked = {row.doc_id: row.text for row in secrets.mask_secrets(df, ratios).collect()}
    assert masked[7] == "key [secret] here" and masked[1] is None and masked[6] == "[secret]"


def test_many_secrets_in_one_text_are_found_and_masked(spark):
    # The passwords are made up for this test.
    text = "".join(f"é{i} password = abc{i:06d}; " for i in range(1234))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    none = [0.0] * secrets.CODES**2
    spans = secrets.find_secrets(df, none).first().secrets
    assert [text[s.start : s.end] for s in spans] == [f"password = abc{i:06d}" for i in range(1234)]
    assert secrets.mask_secrets(df, none).first().text == re.sub(r"password = \w+", "[secret]", text)


def test_fingerprints_follow_texts_and_next_rows_wrap(docs):
    text = docs.fillna("", ["text"])
    bits = fingerprints.lexicon(text, band=(0.1, 9.0))
    hashed = text.withColumn("hashes", fingerprints.fingerprint(text["text"], bits))
    rows = fingerprints.with_next(hashed, ["text", "hashes"]).withColumn(
        "near", fingerprints.likeness(hashed["hashes"], fingerprints.F.col("next_hashes"))
    ).collect()
    assert len(rows) == docs.count()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text, r.hashes) == r.hashes
    following = {r.doc_id: r.next_text for r in rows if r.doc_id is not None}
    texts = {r.doc_id: r.text for r in rows}
    assert all(following[i] == texts[i - 1] for i in [*range(201, 220), *range(101, 108)])
    assert next(r.next_text for r in rows if r.doc_id is None) == texts[219]
    near = {r.doc_id: r.near for r in rows}
    assert near[101] == 1.0 and near[104] > 0.5 > near[210]


def test_leaks_are_found_inside_texts_and_clean_ones_kept(spark):
    item = words(9, 30)
    changed = item[:15] + ["other"] + item[16:]
    texts = [" ".join(words(10, 50) + item + words(11, 40)), " ".join(words(12, 90)), None, " ".join(item[:10]), " ".join(item), ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(df, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(0, 1, 50), (4, 1, 0)]
    assert {r.doc_id for r in decontamination.without_leaks(df, bench).collect()} == {1, 2, 3, 5}
    index = decontamination.BenchmarkIndex([(1, " ".join(item * 2))], 0.7)
    assert 1 in index.leaks(" ".join(words(13, 20) + item + changed))


def test_fingerprint_index_misses_nothing_within_the_radius():
    index = decontamination.BenchmarkIndex([(i, " ".join(words(i, 20))) for i in range(300)], 0.8)
    for i in range(50):
        print_ = decontamination.simhash(decontamination.word_runs(" ".join(words(1000 + i, 20)), index.hashes))
        distance = decontamination.ONES[index.fingerprints ^ print_].sum(axis=1)
        assert index.within_radius(print_).tolist() == [j for j, d in enumerate(distance) if d <= decontamination.RADIUS]


def test_shared_passages_are_found_wherever_they_start(spark):
    # Each passage of 50 words without marks is set into the middle of two other texts.
    texts, places = [], {}
    for i in range(40):
        for copy in range(2):
            before = words(1000 + 2 * i + copy, 7 + i + 11 * copy)
            places[len(texts)] = len(before)
            texts.append(" ".join([*before, *words(i, 50), *words(2000 + 2 * i + copy, 30)]))
    clean = [sentence_text(3000 + i, 9) for i in range(20)]
    # The last texts repeat one word, from different places on.
    odd = [None, "", "one two three", "of " * 300, "start " + "of " * 200]
    df = spark.createDataFrame(list(enumerate(texts + clean + odd)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(df).collect()}
    first_odd = len(texts) + len(clean)
    assert set(found) == {*places, first_odd + 3, first_odd + 4}
    for doc_id, start in places.items():
        row = found[doc_id]
        assert start <= row.first_word and row.end_word <= start + 50
        assert row.first_doc_id == doc_id - doc_id % 2 and row.removed == bool(doc_id % 2)


def test_toxicity_ranks_held_out_texts(spark):
    r = random.Random(6)
    # Made-up insults with made-up endings.
    rude = lambda: r.choice(["zorpling", "vexnard"]) + r.choice(["", "o", "es", "ik"])
    rows = [(i, " ".join(words(i, 30) + ([rude()] if i % 4 == 0 else []))) for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {row.doc_id: row.toxicity for row in toxicity.score(df, toxicity.fit(df, labels)).collect()}
    held_out = range(300, 400)
    assert min(scores[i] for i in held_out if i % 4 == 0) > max(scores[i] for i in held_out if i % 4)
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


@pytest.mark.parametrize("labelled", [[], [(1, 0)], [(i, 0) for i in range(20)], [(0, 1), (1, 0), (2, 0)]])
def test_no_document_is_dropped_as_toxic_without_labels_of_both_classes(spark, tmp_path, labelled):
    spark.createDataFrame(labelled, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    df = spark.createDataFrame([(i, " ".join(words(i, 30))) for i in range(40)] + [(90, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, df, str(tmp_path)).count() == 41


def test_few_toxic_labels_serve_both_the_counts_and_the_curve(spark):
    # The made-up insult is in every tenth text; only a few of those are labelled.
    df = spark.createDataFrame([(i, " ".join(words(i, 30) + ["zorpling"] * (3 * (i % 10 == 0)))) for i in range(200)], "doc_id long, text string")
    for toxic in ([0, 10], [20, 30], [40, 50, 60]):
        labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(100) if i % 10 or i in toxic], "doc_id long, toxic int")
        scores = {row.doc_id: row.toxicity for row in toxicity.score(df, toxicity.fit(df, labels)).collect()}
        assert min(scores[i] for i in range(100, 200, 10)) > max(scores[i] for i in range(100, 200) if i % 10)


def test_every_letter_sequence_keeps_its_own_ratio(spark):
    names = ["".join(letters) for letters in product("abcdefghijklmnopqrstuvwxyz", repeat=3)]
    rows = [(f"^{name}$", i % 11 / 2, i) for i, name in enumerate(names)]
    ratios = toxicity.WordRatios(toxicity._table(spark.createDataFrame(rows, "gram string, ratio double, weight long")))
    assert all(ratios[name] == pytest.approx(math.exp(ratio)) for name, (_, ratio, _) in zip(names, rows))
    assert ratios["other"] == 1


def test_added_tokens_and_long_white_space_are_encoded():
    ranks = [bytes([i]) for i in range(256)] + [b"  ", b"    ", b" a"]
    lines = "\n".join(f"{base64.b64encode(token).decode()} {i}" for i, token in enumerate(ranks))
    tokenizer = packing.ByteLevelBpe(lines, {"<|end|>": 300})
    assert tokenizer.encode("b<|end|> a") == [98, 300, 258]
    for n, rest, last in [(1_200_001, "a", [258]), (1_200_000, "", []), (1_200_000, "<|end|>a", [300, 97])]:
        assert tokenizer.encode("b" + " " * n + rest) == [98] + [257] * 300_000 + last


def test_one_copy_of_every_word_stays_where_passages_meet(spark):
    x, y, z, own = words(1, 80), words(2, 80), words(3, 80), words(4, 9)
    texts = {1: x, 2: x + y, 3: y, 4: z, 5: y + own + z, 6: x + z + y}
    df = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    left = {i: list(text) for i, text in texts.items()}
    for row in passages.repeated_passages(df).collect():
        if row.removed:
            left[row.doc_id][row.first_word : row.end_word] = [None] * (row.end_word - row.first_word)
    assert left[1] == x and left[2][80:] == y and left[4] == z and left[5][80:89] == own
    assert all(left[i].count(None) > 0.7 * len(texts[i]) for i in (3, 5, 6))


def test_what_scoring_shares_needs_no_install(spark):
    """Executors unpickle shared values without this package."""
    table = toxicity.RatioTable.of(*np.zeros((3, 0), np.int64))
    with open(table.shared(spark)._path, "rb") as file:
        assert b"ringside" not in file.read()


def test_short_passages_with_a_changed_word_are_found(spark):
    r = random.Random(3)
    rows = []
    for i in range(100):
        passage = words(i, 60)
        for copy in (passage, [*passage[:30], "changed", *passage[31:]]):
            before, after = (words(10_000 + 2 * len(rows) + j, r.randint(5, 60)) for j in (0, 1))
            rows.append((len(rows), before, copy, after))
    clean = [(1000 + i, words(50_000 + i, 150), [], []) for i in range(100)]
    texts = {i: [*before, *copy, *after] for i, before, copy, after in rows + clean}
    df = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    found = passages.repeated_passages(df).collect()
    assert len({row.doc_id for row in found}) >= 0.9 * len(rows) and max(row.doc_id for row in found) < 1000
    # A passage that is removed has a changed word only inside a similar paragraph.
    for row in found:
        if row.removed:
            gone = texts[row.doc_id][row.first_word : row.end_word]
            assert 10 * len(set(gone) - set(texts[row.first_doc_id])) <= len(gone)


def test_tables_without_rows_give_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.repeated_passages(empty).isEmpty() and near_duplicates.first_of_groups(empty).isEmpty()


def test_columns_named_like_those_of_the_operators_stay(spark):
    # The password is made up for this test.
    rows = [(1, "password = abcdef123456", 5, "mine"), (2, "a b c d e f", 6, "mine"), (3, "a b c d e f", 7, "mine")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_key long, secrets string")
    assert sorted(near_duplicates.first_of_groups(df).collect()) == rows[:2]
    masked = secrets.mask_secrets(df, [0.0] * secrets.CODES**2).orderBy("doc_id").collect()
    assert [tuple(row) for row in masked] == [(1, "[secret]", 5, "mine"), *rows[1:]]


def test_wanted_rows_pass_the_bitmap_and_few_others(spark):
    rows, wanted = spark.range(100_000).withColumnRenamed("id", "key"), spark.range(0, 100_000, 100).withColumnRenamed("id", "key")
    passed = {row.key for row in possibly_in(rows, wanted, "key").collect()}
    assert set(range(0, 100_000, 100)) <= passed and len(passed) < 1100
