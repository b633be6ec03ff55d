"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is
first reduced to one row per distinct text, those rows are anti-joined with the
index (a sort-merge join that reads the index without shuffling it), and what
is left is appended. The decision for every document then follows from its
digest. Only digests and ids are shuffled, never texts.

Nulls and odd input: a null text counts as empty, and empty texts are equal to
each other. Of equal texts in one batch the row with the largest id stays; a row
without an id stays only if no equal row has one. A text that an earlier batch
brought keeps that batch's id. Rows repeated with the same id share one
decision. An empty batch appends nothing and gives no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penscore.sources.stores import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the row that stays.

    ``buckets`` is fixed when the index is created; choose it so that one bucket
    fits a task (about 50 bytes a distinct text). Opening a stored index again
    needs the same number, which is part of the folder's name.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.location = f"{path.rstrip('/')}/buckets={buckets}"
        self.table = "digest_index_" + hashlib.sha256(self.location.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Append the rows (digest, keep_id) whose digest the index lacks.

        Running the same batch twice appends nothing the second time.
        """
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        # One task per bucket, so that each append adds one file to a bucket.
        new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and extend the index.

    Returns one row per input row: ``id``, ``digest``, ``keep_id`` (the row that
    stays, perhaps of an earlier batch), ``group_size`` (equal texts in this
    batch) and ``kept``.
    """
    hashed = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    texts = materialize(
        hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "distinct_texts",
    )
    index.append_new(texts)
    stored = index.rows().select("digest", F.col("keep_id").alias("stored_id"))
    # Written out, so that the join below shuffles both sides and a digest shared
    # by very many rows can be split over several tasks.
    decided = materialize(
        texts.join(stored.hint("merge"), "digest").select("digest", F.col("stored_id").alias("keep_id"), "group_size"),
        "decided_texts",
    )
    return hashed.join(decided, "digest").select(
        "id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def unique_documents(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows one."""
    kept = deduplicate(docs, index, id_col, text_col).where("kept").select("id", "digest").distinct()
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("row_id"), text_digest(F.col(text_col)).alias("row_digest")
    )
    stay = (F.col("row_id").eqNullSafe(F.col("id"))) & (F.col("row_digest") == F.col("digest"))
    return rows.join(kept, stay, "left_semi").dropDuplicates(["row_id", "row_digest"]).select("row.*")
