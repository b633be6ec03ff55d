"""Declared schemas: compatible types are cast, missing or incompatible columns fail."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType

from penscore.sources.schemas import SOURCE_TABLES, TABLE_SCHEMAS
from penscore.sources.tables import SchemaMismatch, Tables, conform, load_report


def test_compatible_types_are_cast(spark):
    df = spark.createDataFrame([(1, 2, 3)], "user_id int, user_type_id int, is_test_user int")
    out = conform(df, TABLE_SCHEMAS["users"], "users")
    assert out.schema["user_id"].dataType == LongType()


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "user_id bigint, user_type_id int")
    with pytest.raises(SchemaMismatch):
        conform(df, TABLE_SCHEMAS["users"], "users")


def test_incompatible_type_fails(spark):
    df = spark.createDataFrame([("x", 2, 0)], "user_id string, user_type_id int, is_test_user int")
    with pytest.raises(SchemaMismatch):
        conform(df, TABLE_SCHEMAS["users"], "users")


def test_load_report_counts_every_row(spark, small_dir):
    t = Tables(spark, small_dir)
    got = {r.table_name: (r.row_count, r.column_count) for r in load_report(t, SOURCE_TABLES).collect()}
    assert set(got) == set(SOURCE_TABLES)
    assert got["work_orders"][0] == spark.read.parquet(f"{small_dir}/work_orders.parquet").count()
    assert got["work_orders"][1] == 10
