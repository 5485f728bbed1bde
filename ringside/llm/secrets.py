"""Find secrets in texts: fixed patterns, and Markov models of characters.

Patterns find assignments, access keys and long hexadecimal numbers.  Other long
runs of key characters are judged by two models of which character follows
which, one of random strings and one of ordinary identifiers, trained from
labelled samples.  A run is a secret if its log-likelihood ratio says so.

All of it is built-in functions.  Positions count code points, and the end is
exclusive.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.tables import unused_name

#: Kind -> pattern and the fewest characters of a value, in the order of ties.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
}
ASSIGNED = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WORD = r"(?<![\p{L}\p{N}+/_-])[A-Za-z][a-z_-]{7,}(?![\p{L}\p{N}+/_-])"
#: Characters of a run have codes from 43 (+) to 122 (z).
FIRST, CODES = 43, 80
#: Log-likelihood ratio from which a run is a secret.
MARGIN = 10.0
#: Runs of fewer distinct characters, such as rules of dashes, are no keys.
FEWEST_DISTINCT = 8
PRIOR = 5.0
#: Samples of either label that the models are trained from, at most.
MAX_SAMPLES = 20_000

SPAN = "struct<start: int, kind: int, end: int, value: string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element, ``join`` over it and all before it, such as running totals.

    Each step doubles how far back an element reaches.  ``join`` gets NULL as its second
    value where nothing is left to join.
    """

    def reach(known: Column, back: Column) -> Column:
        return F.transform(known, lambda x, i: join(x, F.get(known, i - back)))

    def doubled(array: Column) -> Column:
        steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(array)))), lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(steps, array, reach)

    return bound(values, doubled)


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of the leftmost matches that don't overlap.

    The text is cut after each match; the lengths of the parts give the ends.
    """
    parts = f"(?s).*?({pattern}|\\z)"
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(parts), F.lit(0)).alias("part"),
        F.regexp_extract_all(text, F.lit(parts), F.lit(1)).alias("value"),
    )

    def span(x: Column, end: Column) -> Column:
        start = end - F.length(x["value"])
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))

    def spans(cut: Column) -> Column:
        ends = running(F.transform(cut, lambda x: F.length(x["part"])), lambda a, b: a + F.coalesce(b, F.lit(0)))
        return F.filter(F.zip_with(cut, ends, span), lambda x: x["value"] != "")

    return F.when(F.rlike(text, F.lit(pattern)), bound(zipped, spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _value(span: Column) -> Column:
    """What is secret about a match: of an assignment, what is assigned."""
    return F.when(span["kind"] == 0, F.regexp_extract(span["value"], ASSIGNED, 1)).otherwise(span["value"])


def pattern_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, by start, then kind."""
    found = F.concat(*[_matches(text, pattern, kind) for kind, (pattern, _) in enumerate(PATTERNS.values())])
    fewest = F.array(*[F.lit(fewest) for _, fewest in PATTERNS.values()])
    return F.array_sort(F.filter(found, lambda span: F.length(_value(span)) >= F.get(fewest, span["kind"])))


def _codes(value: Column) -> Column:
    return F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), lambda c: F.ascii(c) - FIRST)


def labelled_samples(documents: DataFrame, most: int = MAX_SAMPLES) -> DataFrame:
    """``value, secret``: values that the patterns find, and ordinary long words.

    Of either, the ``most`` with the lowest hashes are taken, over all documents.
    """
    text = F.coalesce("text", F.lit(""))
    secrets = documents.select(F.explode(F.transform(pattern_spans(text), _value)).alias("value"))
    words = documents.select(F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))).alias("value"))

    def chosen(values: DataFrame, secret: bool) -> DataFrame:
        return (
            values.distinct().orderBy(F.xxhash64("value"), "value").limit(most).withColumn("secret", F.lit(secret))
        )

    return chosen(secrets, True).unionByName(chosen(words, False))


def train(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log-likelihood ratio of the second after
    the first, random against ordinary.  ``samples`` has ``value, secret``.

    The character's own frequency counts as PRIOR more pairs.  Without samples of both labels all ratios are
    close to 0 and no run is a secret.
    """
    codes = samples.select("secret", _codes(F.col("value")).alias("codes"))
    pairs = F.transform(F.sequence(F.lit(2), F.size("codes")), lambda i: F.struct(F.get("codes", i - 2).alias("a"), F.get("codes", i - 1).alias("b")))
    counts = codes.filter(F.size("codes") > 1).select("secret", F.inline(pairs)).groupBy("secret", "a", "b").count()
    seen, after, single = defaultdict(int), defaultdict(int), defaultdict(int)
    for secret, a, b, n in counts.filter(f"a between 0 and {CODES - 1} and b between 0 and {CODES - 1}").collect():
        seen[secret, a, b] = n
        after[secret, a] += n
        single[secret, b] += n
    if not all(any(key[0] == secret for key in seen) for secret in (True, False)):
        return [0.0] * (CODES * CODES)
    total = {secret: sum(single[secret, b] for b in range(CODES)) for secret in (True, False)}

    def chance(secret: bool, a: int, b: int) -> float:
        alone = (single[secret, b] + 0.5) / (total[secret] + 0.5 * CODES)
        return (seen[secret, a, b] + PRIOR * alone) / (after[secret, a] + PRIOR)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(CODES) for b in range(CODES)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios over the value's pairs of characters."""
    table = F.lit(np.array(ratios, float))
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def add(before: Column, code: Column) -> Column:
        ratio = F.when(before["last"] < 0, 0.0).otherwise(F.get(table, before["last"] * CODES + code))
        return F.struct(code.alias("last"), (before["sum"] + ratio).alias("sum"))

    return F.aggregate(_codes(value), start, add, lambda x: x["sum"])


def secret_spans(text: Column, ratios: list[float], margin: float = MARGIN) -> Column:
    """All spans: those of the patterns, and random runs that overlap none of them."""
    varied = lambda run: F.size(F.array_distinct(_codes(run["value"]))) >= FEWEST_DISTINCT
    likely = lambda run: varied(run) & (log_ratio(run["value"], ratios) >= margin)
    random = F.filter(_matches(text, RANDOM, len(PATTERNS)), likely)
    fixed = lambda span: span["kind"] < len(PATTERNS)

    def apart(spans: Column) -> Column:
        # The last end of a pattern's span before each span, and the next start after it.
        ends = running(F.transform(spans, lambda x: F.when(fixed(x), x["end"])), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(spans, lambda x: F.when(fixed(x), x["start"]))), F.least))
        zipped = F.arrays_zip(spans.alias("span"), ends.alias("last"), starts.alias("next"))
        free = lambda x: (F.coalesce(x["last"], F.lit(0)) <= x["span"]["start"]) & (F.coalesce(x["next"], x["span"]["end"]) >= x["span"]["end"])
        return F.transform(F.filter(zipped, lambda x: fixed(x["span"]) | free(x)), lambda x: x["span"])

    return bound(F.array_sort(F.concat(pattern_spans(text), random)), apart)


def find_secrets(documents: DataFrame, ratios: list[float], margin: float = MARGIN) -> DataFrame:
    """``documents`` with a column ``secrets``: an array of ``start, kind, end,
    value`` by start, then kind, the number of a pattern or after these a random
    run.  NULL and empty texts have none."""
    return documents.withColumn("secrets", secret_spans(F.coalesce("text", F.lit("")), ratios, margin))


def mask_secrets(documents: DataFrame, ratios: list[float], mask: str = "[secret]") -> DataFrame:
    """``documents`` with each secret, and secrets that overlap as one, replaced by
    ``mask``.  Documents without secrets and all other columns stay as they are."""
    spans = unused_name(documents, "secrets")
    found = documents.withColumn(spans, secret_spans(F.coalesce("text", F.lit("")), ratios))
    masked = F.when(F.size(spans) > 0, F.array_join(_between(F.col("text"), F.col(spans)), mask)).otherwise(F.col("text"))
    return found.withColumn("text", masked).drop(spans)


def _between(text: Column, spans: Column) -> Column:
    """The parts of the text before, between and after the spans.

    Finding a place in a text takes time in proportion to its distance from the start,
    so the parts are cut from stretches that hold a hundred of them.
    """
    ends = running(F.transform(spans, lambda x: x["end"]), F.greatest)
    before = F.concat(F.array(F.lit(0)), ends)
    starts = F.concat(F.transform(spans, lambda x: x["start"]), F.array(F.length(text)))
    gaps = F.zip_with(before, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end")))

    def stretch(some: Column) -> Column:
        first = F.get(some, F.lit(0))["start"]
        inside = F.substring(text, first + 1, F.element_at(some, -1)["end"] - first)
        return bound(inside, lambda part: F.transform(some, lambda x: F.substring(part, x["start"] - first + 1, x["end"] - x["start"])))

    def cut(apart: Column) -> Column:
        hundreds = F.sequence(F.lit(1), F.size(apart), F.lit(100))
        return F.flatten(F.transform(hundreds, lambda at: bound(F.slice(apart, at, 100), stretch)))

    return bound(F.filter(gaps, lambda x: x["start"] <= x["end"]), cut)
