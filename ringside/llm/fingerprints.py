"""I-Match fingerprints: hashes of a text's terms in randomised parts of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band, so neither the commonest nor the rarest words count.  Document frequencies
are counted by slot of a hash table of fixed size over all documents.

The lexicon is dealt at random into 8 levels of 16 subsets.  Each level's
subsets are half as large as those of the level before, so short and long texts
both have levels at which a subset holds about one of their terms.  The terms of
a text in each subset are sorted and hashed.  Texts are alike in so far as their
hashes agree, which is judged at the levels fine enough for both.

All of it is built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 18
LEVELS, SUBSETS = 8, 16
#: Band of the inverse document frequency, ln(documents / documents with the term).
BAND = (1.2, 6.5)
#: A level is fine enough if at most so many of its subsets have terms.
FILLED = 12


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms, which are runs of letters and digits."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - SLOT_BITS)


def lexicon(documents: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """A bit for each slot, 64 to a number: whether its terms are in the band."""
    total = documents.count()
    slots = documents.select(F.explode(F.array_distinct(F.transform(_terms(F.col("text")), _slot))).alias("slot"))
    least, most = total * math.exp(-band[1]), total * math.exp(-band[0])
    words = (
        slots.groupBy("slot")
        .count()
        .filter(F.col("count").between(least, most))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .collect()
    )
    bits = [0] * (1 << SLOT_BITS - 6)
    for word, value in words:
        bits[word] = value
    return bits


def fingerprint(text: Column, bits: list[int]) -> Column:
    """Array of the hashes of the text's non-empty subsets, each a number made of
    the subset's and a checksum.  A text with no term of the lexicon is
    fingerprinted by all its terms, one without terms by none."""
    table = F.lit(np.array(bits, np.int64))
    in_band = lambda t: F.getbit(F.get(table, F.shiftrightunsigned(t, 70 - SLOT_BITS)), _slot(t).bitwiseAND(F.lit(63))) == 1
    chosen = lambda terms, known: F.when(F.size(known) > 0, known).otherwise(terms)
    return _let(_terms(text), lambda terms: _let(F.filter(terms, in_band), lambda known: _subset_hashes(chosen(terms, known))))


def _subset_hashes(terms: Column) -> Column:
    def placed(term: Column) -> Column:
        # Zeros at the end of a random number: half have none, a fourth one, ...
        zeros = F.bit_count(term.bitwiseAND(-term) - 1)
        subset = F.least(zeros, F.lit(LEVELS - 1)) * SUBSETS + F.pmod(F.shiftrightunsigned(term, 40), F.lit(SUBSETS))
        return F.struct(subset.cast("int").alias("subset"), term.alias("term"))

    def written(x: Column, i: Column, all_terms: Column) -> Column:
        same = (i > 0) & (F.get(all_terms, i - 1)["subset"] == x["subset"])
        return F.concat(F.when(same, ",").otherwise(F.concat(F.lit("|"), x["subset"], F.lit(":"))), F.hex(x["term"]))

    # One text of all subsets, "|3:AF01,B2|17:9C", is cut into theirs and hashed.
    ordered = F.array_sort(F.transform(terms, placed))
    text = _let(ordered, lambda o: F.array_join(F.transform(o, lambda x, i: written(x, i, o)), ""))
    parts = F.filter(F.split(text, r"\|"), lambda part: part != "")
    return F.transform(
        parts, lambda part: F.substring_index(part, ":", 1).cast("bigint") * (1 << 32) + F.crc32(part)
    )


def likeness(a: Column, b: Column) -> Column:
    """Part of the subsets filled in either fingerprint whose hashes agree, over the
    levels fine enough for both: 1 for equal fingerprints, even empty ones."""
    subset = lambda x: F.shiftright(x, 32)

    def by_level(filled: Column) -> Column:
        of_level = lambda level: F.size(F.filter(filled, lambda s: F.shiftright(s, 4) == level))
        fine = F.filter(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: of_level(level) <= FILLED)
        return _let(F.coalesce(F.get(fine, F.lit(0)), F.lit(LEVELS - 1)) * SUBSETS, lambda first: part(filled, first))

    def part(filled: Column, first: Column) -> Column:
        agree = F.size(F.filter(F.array_intersect(a, b), lambda x: subset(x) >= first))
        return F.coalesce(F.try_divide(agree, F.size(F.filter(filled, lambda s: s >= first))), F.lit(0.0))

    filled = F.array_union(F.transform(a, subset), F.transform(b, subset))
    return F.when(a == b, 1.0).otherwise(_let(filled, by_level).cast("double"))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(x))), " ")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the next row by descending ``doc_id``;
    the last row's next is the first.  Rows with one id are ordered by text.

    The ids are cut into blocks of about equal numbers of rows, each ordered by
    itself.  A block's first row is also dealt to the block before it, where it
    comes last, so rows move once.
    """
    blocks = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / blocks) for i in range(1, blocks)])
    cuts = sorted(set(documents.agg(F.percentile_approx("doc_id", shares, 10 * blocks)).first()[0] or []))
    table = F.lit(np.array(cuts, np.int64))
    above = F.size(F.filter(table, lambda cut: cut > F.col("doc_id")))
    keyed = documents.withColumns(
        {"block": F.when(F.col("doc_id").isNull(), blocks).otherwise(above), "tie": F.xxhash64("text")}
    )
    place = F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "tie")
    # One row for each block, of which there are a fixed number.
    heads = keyed.groupBy("block").agg(F.max(place).alias("head"))
    ordered = Window.orderBy("block")
    last = F.max("block").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    guests = heads.select(
        F.coalesce(F.lag("block").over(ordered), last).alias("guest_of"), "head.doc_id", "head.tie"
    )
    own, guest = keyed.alias("own"), F.broadcast(guests).alias("guest")
    same = F.col("own.doc_id").eqNullSafe(F.col("guest.doc_id")) & (F.col("own.tie") == F.col("guest.tie"))
    dealt = own.join(guest, same, "left").select(
        "own.*",
        F.explode(F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), "own.block"), F.when(F.col("guest_of").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("guest_of").alias("block")))))).alias("seat"),
    )
    order = Window.partitionBy("seat.block").orderBy("seat.guest", F.desc_nulls_last("doc_id"), F.desc("tie"))
    following = {f"next_{column}": F.lead(column).over(order) for column in columns}
    return dealt.withColumns(following).filter("not seat.guest").drop("block", "tie", "seat")
