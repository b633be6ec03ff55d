"""Declared schemas of the operational tables and of the two stores."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from penscore.spec import HISTORY_SCHEMA, SUMMARY_SCHEMA

ID = LongType()
CODE = IntegerType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()
RATIO = DoubleType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    "work_orders": _schema(
        ("order_id", ID),
        ("writer_id", ID),
        ("order_date", TIME),
        ("date_state_change", TIME),
        ("state_id", CODE),
        ("is_paid_order", CODE),
        ("test_order", CODE),
        ("site_id", CODE),
        ("order_total_usd", MONEY),
        ("writer_total", MONEY),
    ),
    "ratings": _schema(
        ("rating_id", ID),
        ("receiver_id", ID),
        ("order_id", ID),
        ("date_upd", TIME),
        ("value_id", CODE),
        ("is_active", CODE),
    ),
    "users": _schema(("user_id", ID), ("user_type_id", CODE), ("is_test_user", CODE)),
    "user_roles": _schema(("user_id", ID), ("role_id", CODE)),
    "reassignments": _schema(
        ("order_id", ID), ("writer_id", ID), ("reason_id", CODE), ("date_create", TIME)
    ),
    "reasons": _schema(("id", CODE), ("name", StringType())),
    "products": _schema(("product_id", ID), ("order_id", ID), ("pages", CODE)),
    "revisions": _schema(
        ("revision_id", ID), ("order_id", ID), ("words_count", CODE), ("upload_user_id", ID)
    ),
    "similarity_reports": _schema(
        ("revision_id", ID), ("updated_at", TIME), ("external_percent", RATIO)
    ),
    "balance_transactions": _schema(
        ("order_id", ID),
        ("user_id", ID),
        ("state_id", CODE),
        ("type", CODE),
        ("value_usd", MONEY),
        ("date_state_change", TIME),
    ),
    "score_history": HISTORY_SCHEMA,
    "metric_summaries": SUMMARY_SCHEMA,
}

SOURCE_TABLES = tuple(TABLE_SCHEMAS)
