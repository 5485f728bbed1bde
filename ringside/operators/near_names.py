"""Names that differ by case, accents, white space or a single slip of the pen."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from unicodedata import category, normalize

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executors get the functions inside the task and need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_form(name: str) -> str:
    """Lower case, without accents, every run of white space as one space."""
    letters = "".join(c for c in normalize("NFD", name.lower()) if not category(c).startswith("M"))
    return re.sub(r"\s+", " ", letters)


def _with_forms(names: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = pa.array([plain_form(name) for name in batch["name"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["name"], forms], ["name", "form"])

    return names.select("name").mapInArrow(run, "name string, form string")


def _swapped(a: Column, b: Column) -> Column:
    """Whether ``b`` is ``a`` with two neighbouring letters swapped."""
    n = F.length(a)
    at = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))

    def swap(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, n))

    return (n == F.length(b)) & F.exists(at, lambda i: swap(i) == b)


def close_names(names: DataFrame) -> DataFrame:
    """Distinct ``names(name)`` -> ``name_a, name_b, edits``: all pairs whose plain forms
    are equal (0) or one edit apart (1): a letter added, left out or replaced, or two
    neighbours swapped.  ``name_a`` is the smaller one in binary order.

    Two forms one edit apart are equal once the right letter is left out of each, so
    names meet in a join on their forms with any one letter left out.
    """
    forms = _with_forms(names)
    length = F.length("form")
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
        lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, length)),
    )
    keyed = forms.select("name", "form", F.explode(F.array_distinct(F.concat(F.array("form"), shorter))).alias("key"))
    a = keyed.select(F.col("name").alias("name_a"), F.col("form").alias("form_a"), "key")
    b = keyed.select(F.col("name").alias("name_b"), F.col("form").alias("form_b"), "key")
    pairs = a.join(b, "key").filter("name_a < name_b").drop("key").distinct()
    one = (F.levenshtein("form_a", "form_b") == 1) | _swapped(F.col("form_a"), F.col("form_b"))
    edits = F.when(F.col("form_a") == F.col("form_b"), 0).when(one, 1)
    return pairs.select("name_a", "name_b", edits.alias("edits")).filter("edits is not null")
