"""References between tables that lead nowhere.

Scoring joins drop such rows, or lose their details, without a word. Listing them first
shows what a score will miss.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.sources.tables import Tables

# The lookups of the scoring jobs: table, column, target table and the target's column.
SCORING_LOOKUPS = (
    ("ratings", "receiver_id", "users", "user_id"),
    ("reassignments", "order_id", "work_orders", "order_id"),
    ("reassignments", "reason_id", "reasons", "id"),
    ("revisions", "order_id", "work_orders", "order_id"),
    ("revisions", "order_id", "products", "order_id"),
    ("similarity_reports", "revision_id", "revisions", "revision_id"),
    ("balance_transactions", "order_id", "work_orders", "order_id"),
)


def missing_references(tables: Tables, lookups: Iterable[tuple[str, str, str, str]]) -> DataFrame:
    """Each value that a lookup doesn't find, with its number of rows.

    Rows are counted per value before they meet the target, so a value shared by many
    rows is one row there. NULL refers to nothing. No row is filtered out first.
    """
    found = []
    for table, column, target, key in lookups:
        values = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("missing_value"))
        known = tables[target].select(F.col(key).cast("long").alias("missing_value"))
        missing = values.agg(F.count(F.lit(1)).alias("row_count")).join(known, "missing_value", "left_anti")
        names = {"table_name": table, "column_name": column, "target_table": target}
        found.append(missing.select(*[F.lit(v).alias(k) for k, v in names.items()], "missing_value", "row_count"))
    return reduce(DataFrame.union, found)
