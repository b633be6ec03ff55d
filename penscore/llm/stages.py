"""Stages of the corpus pipeline: (spark, docs, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penscore.llm import digest_index, language, mixing, near_duplicates, packing
from penscore.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents written in some language, each with its language.

    Texts without any letter go. A missing ``lang`` is filled with the predicted one, and
    stays null if no document names a language to learn from.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify(rows, language.fit(docs), id_col="row").where("has_letter")
    named = F.coalesce("id.lang", F.nullif("lang_pred", F.lit(language.UNNAMED)))
    return found.select(*(named.alias(c) if c == "lang" else F.col("id")[c].alias(c) for c in docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return digest_index.unique_documents(docs, digest_index.DigestIndex(spark, scratch_path(spark, "digest_index")))


def distinct_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80 % alike).

    Rows are told apart by id and text together, so missing or repeated ids lose no
    document.
    """
    row_hash = F.xxhash64("doc_id", "text")
    found = near_duplicates.near_duplicates(docs.select(row_hash.alias("doc_id"), "text"), width=5, percent=80)
    dropped = found.where("not kept").select(F.col("id").alias("dropped"))
    return docs.select(F.struct("*").alias("row"), row_hash.alias("row_hash")).join(
        dropped, F.col("row_hash") == F.col("dropped"), "left_anti"
    ).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents repeated and ordered by the training curriculum."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens in the order of the stored documents, one row per piece of a document.

    The tokenizer file is read from the folder that TOKENIZER_DIR names.
    """
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", in_file_order=True)
