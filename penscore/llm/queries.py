"""Corpus jobs over the tables of one folder, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penscore.llm import (
    archive,
    collocations,
    digest_index,
    fingerprints,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    toxicity,
)
from penscore.session import scratch_path
from penscore.sources.stores import materialize


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, from a fresh digest index."""
    index = digest_index.DigestIndex(spark, scratch_path(spark, "digest_index"))
    found = digest_index.deduplicate(_documents(spark, tables_dir), index)
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    found = near_duplicates.near_duplicates(_documents(spark, tables_dir), width=2, percent=80)
    return found.withColumnRenamed("id", "doc_id")


def _training_rows(docs: DataFrame, folds: int, held_out: int) -> tuple[DataFrame, Column]:
    """Documents that a model may learn from, and whether a row is held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return docs.where(fold != held_out), (fold == held_out).alias("held_out")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens.

    The tokenizer file is read from the folder that TOKENIZER_DIR names.
    """
    packed = packing.pack_documents(_documents(spark, tables_dir), os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a network trained on two thirds of the labelled ones."""
    docs = _documents(spark, tables_dir)
    training, held_out = _training_rows(docs, 3, 1)
    found = language.identify(docs, language.fit(training))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out, "lang_pred", "score")


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    return scored.withColumnRenamed("id", "doc_id").select("doc_id", held_out, "score", predicted)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    training, held_out = _training_rows(labels, 3, 1)
    measured = materialize(quality.measures(_documents(spark, tables_dir)), "document_measures")
    return _predictions(quality.score(measured, quality.fit(measured, training)), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    training, held_out = _training_rows(labels, 5, 0)
    return _predictions(toxicity.score(docs, toxicity.fit(docs, training)), held_out)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to compressed archives, then read the records back."""
    path = scratch_path(spark, "web_archives")
    archive.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return archive.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes seen earlier are removed."""
    found = repeated_passages.remove_repeats(_documents(spark, tables_dir))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited version and of the next document."""
    found = fingerprints.compare_versions(_documents(spark, tables_dir))
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next",
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language."""
    return collocations.collocations(_documents(spark, tables_dir), longest=3, least=10, best=2000)
