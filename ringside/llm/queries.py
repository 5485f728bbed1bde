"""The operators applied to the standard tables, as functions of
``(spark, folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import fingerprints, passages, secrets, toxicity
from ringside.llm.decontamination import find_leaks
from ringside.llm.main_text import extract_main_text
from ringside.llm.near_duplicates import near_duplicates
from ringside.llm.packing import pack_documents, read_tokenizer
from ringside.llm.sharding import shard_by_bytes
from ringside.llm.token_files import read_ids, write_ids
from ringside.session import fresh_dir
from ringside.sources.tables import read_table


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts stay together."""
    return shard_by_bytes(read_table(spark, folder, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids in training sequences of at most 1,024 tokens.

    The tokenizer's files lie in the folder that TOKENIZER_DIR names.
    """
    tokenizer = read_tokenizer(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(read_table(spark, folder, "documents"), *tokenizer, sequence_tokens=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels.

    Labels of the quarter ``held_out``, chosen by a checksum of the id, are never
    read, so they can measure how good the scores are.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, by runs of four words."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, similarity=0.8)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    The character models learn from values that the patterns find in the
    documents and from their long ordinary words.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secrets.train(secrets.labelled_samples(documents))
    names = F.array(*map(F.lit, [*secrets.PATTERNS, "random"]))

    def places(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    return secrets.find_secrets(documents, ratios).select(
        "doc_id",
        *[count(kind).alias(f"n_{name}") for kind, name in enumerate(secrets.PATTERNS)],
        F.sha2(places(fixed), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of two other texts: the document
    with its second half replaced by the start of the next one, and the next one."""
    text = F.coalesce("text", F.lit("")).alias("text")
    documents = read_table(spark, folder, "documents").select("doc_id", text)
    bits = fingerprints.lexicon(documents)
    hashed = documents.withColumn("hashes", fingerprints.fingerprint(F.col("text"), bits))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        fingerprints.with_next(hashed, ["text", "hashes"])
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "hashes", "next_hashes")
        .withColumn("edited_hashes", fingerprints.fingerprint(F.col("edited"), bits))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.as_text(F.col("hashes")).alias("fingerprint"),
            fingerprints.as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
            fingerprints.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        )
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others, and which copies to remove."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a new set of token files, and a checksum of its ids,
    as read back from them."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    files = fresh_dir(spark, "token-ids")
    write_ids(read_table(spark, folder, "documents"), files, tokenizer, end=1)
    return read_ids(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
