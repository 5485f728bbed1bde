"""Score texts for toxicity with class-conditional Kneser-Ney models.

Both classes have a model of how their words are spelled: the chance of a letter
given up to four letters before it in the word.  The highest order counts
toxic and ordinary texts apart, discounted as Kneser and Ney do; all lower
orders are shared by the classes and hold continuation counts (in how many
distinct longer contexts was this seen?), gathered from every document.  An
expression too rare to be counted in a class so gets its chance from the shared
counts, and inflected forms of a known expression from their common letters.

A word's log-likelihood ratio is the sum over its letters.  A text's is
length-normalised: the log of the mean likelihood ratio of its words.  A logistic
curve, fitted on labelled texts that the counts have not seen, turns it into a
probability.

Counting is aggregation over words and letter sequences.  What tasks need to
score a text is a hash table that grows with the number of counted sequences.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.session import keep

#: Letters only, so marks around and between words don't matter; cut at 40 letters.
WORDS = re.compile(r"[^\W\d_]{1,40}")
ORDER = 5
DISCOUNT = 0.75
#: Labelled texts used at most; the shared counts always cover all documents.
MAX_LABELLED = 200_000
#: One word counts for at most e to this power.
MOST = 12.0
CACHED_WORDS = 500_000
#: Slope and offset of a curve that is 0 for all texts.
NOTHING_LEARNED = 0.0, -math.inf


@dataclass(frozen=True)
class RatioTable:
    """Log-likelihood ratios of letter sequences, in a hash table.

    Slot ``i`` has the entries from ``starts[i]`` to ``starts[i + 1]``.  Each entry
    keeps a second checksum, that of the reversed letters, so sequences that share a
    slot don't take each other's ratio.
    """

    starts: np.ndarray
    checks: np.ndarray
    ratios: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, checks: np.ndarray, ratios: np.ndarray) -> RatioTable:
        """The table of sequences given by both checksums and their ratios."""
        slots = 1 << len(sums).bit_length()
        slot = sums & (slots - 1)
        order = np.argsort(slot, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(slot, minlength=slots)))
        return cls(starts.astype(np.uint32), checks[order].astype(np.uint32), ratios[order].astype(np.float32))

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter((self.starts, self.checks, self.ratios))

    def shared(self, spark: SparkSession) -> Broadcast:
        """The plain arrays on all executors, which needn't know this class."""
        return spark.sparkContext.broadcast(tuple(self))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of letter sequences, and the logistic curve."""

    ratios: RatioTable
    slope: float
    offset: float


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


class WordRatios(dict):
    """Log-likelihood ratio by word, worked out on first use."""

    def __init__(self, table: Iterable[np.ndarray]):
        super().__init__()
        self.starts, self.checks, self.ratios = map(memoryview, table)
        self.mask = len(self.starts) - 2

    def ratio(self, gram: str) -> float | None:
        """The gram's ratio, None where unknown."""
        slot = zlib.crc32(gram.encode()) & self.mask
        start, end = self.starts[slot], self.starts[slot + 1]
        if start < end:
            check = zlib.crc32(gram[::-1].encode())
            for i in range(start, end):
                if self.checks[i] == check:
                    return self.ratios[i]
        return None

    def __missing__(self, word: str) -> float:
        marked, total = f"^{word}$", 0.0
        for end in range(2, len(marked) + 1):
            gram = marked[max(0, end - ORDER) : end]
            ratio = self.ratio(gram)
            if ratio is None:  # not seen after these letters: what the letters alone say
                ratio = self.ratio(f"{gram[:-1]}*")
            total += ratio or 0.0
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = likelihood = math.exp(min(total, MOST))
        return likelihood

    def of_text(self, text: str | None) -> float:
        """Log of the mean likelihood ratio of the words; 0 without words."""
        found = words_of(text)
        return math.log(sum(map(self.__getitem__, found)) / len(found)) if found else 0.0


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Every fourth labelled id of each class, in the order of their hashes, only
    serves to fit the curve.  Of more than ``max_labelled`` labelled ids, those with
    the lowest hashes are used.  NULL labels and ids are left out, and so are labels
    of texts without letters; an id with several labels is toxic if one of them says
    so.  With fewer than two labelled texts of either class there is nothing to
    learn from, and every text scores 0.
    """
    with_words = documents.filter(F.col("text").rlike(r"\p{L}")).select("doc_id")
    known = (
        labels.filter("doc_id is not null and toxic is not null")
        .join(with_words, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .toArrow()
    )
    toxic = known["toxic"].to_numpy()
    if min(np.count_nonzero(toxic), np.count_nonzero(toxic == 0)) < 2:
        return ToxicityModel(RatioTable.of(*np.zeros((3, 0), np.int64)), *NOTHING_LEARNED)
    known = documents.sparkSession.createDataFrame(known.append_column("for_curve", pa.array(every_fourth(toxic))))
    # At most max_labelled rows of a few bytes: small enough to broadcast.
    joined = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
    grams = _grams(joined.select("text", F.when(~F.col("for_curve"), F.col("toxic")).alias("toxic")))
    ratios = _table(_log_ratios(grams))
    slope, offset = _curve(joined.filter("for_curve").select("text", "toxic"), ratios)
    return ToxicityModel(ratios, slope, offset)


def every_fourth(classes: np.ndarray) -> np.ndarray:
    """True for the second, sixth, tenth... row of each class, so that two rows of a
    class are parted."""
    chosen = np.zeros(len(classes), bool)
    for each in np.unique(classes):
        chosen[np.flatnonzero(classes == each)[1::4]] = True
    return chosen


def score(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 in ``column``.  NULL and empty texts
    and texts without letters get the score of a text whose words say nothing."""
    shared, slope, offset = model.ratios.shared(documents.sparkSession), model.slope, model.offset

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios = WordRatios(shared.value)
        for texts in parts:
            z = slope * np.array([ratios.of_text(text) for text in texts], float) + offset
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return documents.withColumn(column, toxicity("text"))


def _grams(texts: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary``: each letter of each word with the letters before
    it, and how often it was seen in either class (0 if in unlabelled texts only)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        classes = {0: Counter(), 1: Counter()}

        def counted() -> pa.RecordBatch:
            words = list(seen)
            toxic, ordinary = ([classes[c][word] for word in words] for c in (1, 0))
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(toxic, pa.int64()), pa.array(ordinary, pa.int64())],
                ["word", "toxic", "ordinary"],
            )

        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = words_of(text)
                seen.update(dict.fromkeys(found, 1))
                if toxic is not None:
                    classes[toxic].update(found)
            if len(seen) > CACHED_WORDS:
                yield counted()
                seen.clear()
                classes = {0: Counter(), 1: Counter()}
        yield counted()

    words = (
        texts.mapInArrow(count, "word string, toxic long, ordinary long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    ends = F.sequence(F.lit(2), F.length("word") + 2)
    pieces = F.transform(
        ends, lambda end: F.substring(marked, F.greatest(end - (ORDER - 1), F.lit(1)), F.least(end, F.lit(ORDER)))
    )
    return keep(
        words.select(F.explode(pieces).alias("gram"), "toxic", "ordinary")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def _before(gram: str) -> Column:
    return F.expr(f"substring({gram}, 1, length({gram}) - 1)")


def _log_ratios(grams: DataFrame) -> DataFrame:
    """``gram, ratio``: the log-likelihood ratio of a gram's last letter
    given those before it, and with ``*`` for that letter the ratio of any other."""
    endings = grams.select(
        F.explode(F.expr("transform(sequence(2, length(gram)), i -> substring(gram, i))")).alias("gram")
    )
    counts = endings.groupBy("gram").agg(F.count("*").alias("n"))
    by_context = counts.groupBy(_before("gram").alias("context")).agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
    lower = keep(
        counts.withColumn("context", _before("gram"))
        .join(by_context, "context")
        .select(
            "gram",
            (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("all")).alias("own"),
            (DISCOUNT * F.col("kinds") / F.col("all")).alias("rest"),
        )
    )
    shared = lower.filter("length(gram) = 1").select("gram", (F.col("own") + F.col("rest") / 64).alias("chance"))
    every = shared
    for length in range(2, ORDER):
        shorter = shared.select(F.col("gram").alias("ending"), "chance")
        shared = (
            lower.filter(F.length("gram") == length)
            .withColumn("ending", F.expr("substring(gram, 2)"))
            .join(shorter, "ending")
            .select("gram", (F.col("own") + F.col("rest") * F.col("chance")).alias("chance"))
        )
        every = every.unionByName(shared)
    classes = ("toxic", "ordinary")
    counted = grams.withColumn("context", _before("gram"))
    totals = counted.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_all") for c in classes],
        *[F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_kinds") for c in classes],
    )

    def log_chance(kind: str, count: Column, chance: Column) -> Column:
        total, kinds = F.col(f"{kind}_all"), F.col(f"{kind}_kinds")
        own = (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * chance) / total
        return F.log(F.when(total > 0, own).otherwise(chance))

    seen = (
        counted.withColumn("ending", F.expr("substring(gram, 2)"))
        .join(every.withColumnRenamed("gram", "ending"), "ending")
        .join(totals, "context")
        .select(
            "gram",
            (log_chance("toxic", F.col("toxic"), F.col("chance")) - log_chance("ordinary", F.col("ordinary"), F.col("chance"))).alias("ratio"),
        )
    )
    none, one = F.lit(0.0), F.lit(1.0)
    unseen = totals.select(
        F.concat("context", F.lit("*")).alias("gram"),
        (log_chance("toxic", none, one) - log_chance("ordinary", none, one)).alias("ratio"),
    )
    return seen.unionByName(unseen)


def _table(ratios: DataFrame) -> RatioTable:
    """The ratios of all grams."""
    rows = ratios.select(
        F.crc32("gram").alias("sum"), F.crc32(F.reverse("gram")).alias("check"), F.col("ratio").cast("float").alias("ratio")
    ).toArrow()
    return RatioTable.of(*[rows[name].to_numpy() for name in ("sum", "check", "ratio")])


def _curve(texts: DataFrame, ratios: RatioTable) -> tuple[float, float]:
    """Slope and offset of the logistic curve, fitted to counts of rounded ratios."""
    shared = ratios.shared(texts.sparkSession)

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = WordRatios(shared.value), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[round(known.of_text(text), 1), toxic] += 1
        rows = [(ratio, toxic, n) for (ratio, toxic), n in found.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("ratio", "toxic", "n"), row)) for row in rows],
            pa.schema([("ratio", pa.float64()), ("toxic", pa.int32()), ("n", pa.int64())]),
        )

    counts = texts.mapInArrow(rounded, "ratio double, toxic int, n long").groupBy("ratio", "toxic").agg(F.sum("n").alias("n"))
    return logistic_curve([tuple(row) for row in counts.collect()])


def logistic_curve(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit ``(x, class, count)`` rows; targets are drawn in a little, as Platt does,
    so that classes which don't overlap still give a finite slope.  If one class is
    missing, or ``x`` doesn't rise with it, no text can be told to be toxic."""
    ones = sum(n for _, c, n in counts if c)
    zeros = sum(n for _, c, n in counts if not c)
    if not ones or not zeros:
        return NOTHING_LEARNED
    x, n = np.array([r[0] for r in counts]), np.array([r[2] for r in counts], float)
    target = np.array([(ones + 1) / (ones + 2) if r[1] else 1 / (zeros + 2) for r in counts])
    features = np.stack([x, np.ones_like(x)], axis=1)
    weights = np.array([0.0, math.log((ones + 1) / (zeros + 1))])

    def loss(w: np.ndarray) -> float:
        z = features @ w
        return float(np.sum(n * (np.logaddexp(0, z) - target * z))) + 1e-3 * float(w @ w)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -500, 500)))
        gradient = features.T @ (n * (p - target)) + 2e-3 * weights
        curvature = (features * (n * p * (1 - p))[:, None]).T @ features + 2e-3 * np.eye(2)
        step, now = np.linalg.solve(curvature, gradient), loss(weights)
        while loss(weights - step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return (float(weights[0]), float(weights[1])) if weights[0] > 0 else NOTHING_LEARNED
