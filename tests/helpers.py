"""Small builders for hand-made test frames."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from penscore.sources.schemas import TABLE_SCHEMAS
from penscore.sources.tables import Tables
from penscore.spec import ALL_OBSERVATIONS_SCHEMA, OBSERVATION_SCHEMA


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    frames = {name: table(spark, name, r) for name, r in rows.items()}
    for name in TABLE_SCHEMAS:
        frames.setdefault(name, spark.createDataFrame([], TABLE_SCHEMAS[name]))
    return Tables(spark, frames=frames)


def observations(spark: SparkSession, rows: list[tuple], metrics_id: int | None = None) -> DataFrame:
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    if metrics_id is not None:
        from pyspark.sql import functions as F

        df = df.withColumn("metrics_id", F.lit(metrics_id).cast("int"))
    return df


def tagged(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (metrics_id, order_id, writer_id, date, value)."""
    full = [(*r, None, None, None) for r in rows]
    return spark.createDataFrame(full, ALL_OBSERVATIONS_SCHEMA)


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def at(hhmm: str, day: str = "2024-01-01") -> datetime:
    return datetime.fromisoformat(f"{day} {hhmm}:00")
