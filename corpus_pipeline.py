"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that the caller
writes as Parquet and reads again as the next stage's documents. All stages but
the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penscore.llm import stages
from penscore.sources.stores import materialize

STAGES = [
    ("language", stages.known_language),
    ("exact duplicates", stages.distinct_texts),
    ("near duplicates", stages.distinct_content),
    ("source mix", stages.mixed_sources),
    ("packing", stages.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
