"""A training corpus from raw documents, stage by stage.

Each stage is a function of ``(spark, docs, folder)`` that returns a DataFrame;
``folder`` holds the tables of labels and benchmark items.  All stages but the
last return the columns of ``documents``.  Every stage's result is written as
Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import secrets, toxicity
from ringside.llm.decontamination import without_leaks
from ringside.llm.near_duplicates import first_of_groups
from ringside.llm.packing import pack_documents, read_tokenizer
from ringside.llm.tables import unused_name
from ringside.session import stored
from ringside.sources.tables import read_table

#: Documents that score at least this much are left out.
MOST_TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the toxicity model rejects."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity.score(docs, model, score).filter(F.col(score) < MOST_TOXIC).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    ratios = secrets.train(secrets.labelled_samples(docs))
    return secrets.mask_secrets(docs, ratios).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in training sequences of 1,024 tokens."""
    tokenizer = read_tokenizer(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(docs, *tokenizer, sequence_tokens=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
