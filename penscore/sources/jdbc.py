"""Reading operational tables from a relational database with Spark's JDBC source.

Reads are split on a numeric key column into ``num_partitions`` ranges, so
executors fetch in parallel; the range bounds come from one pushed-down
``min``/``max`` query. Filters and projections written on the result are
pushed into the database queries by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from penscore.sources.schemas import TABLE_SCHEMAS
from penscore.sources.tables import Tables, conform

# Key column used to split each table's read into ranges.
SPLIT_COLUMNS = {
    "work_orders": "order_id",
    "ratings": "rating_id",
    "users": "user_id",
    "user_roles": "user_id",
    "reassignments": "order_id",
    "reasons": "id",
    "products": "product_id",
    "revisions": "revision_id",
    "similarity_reports": "revision_id",
    "balance_transactions": "order_id",
    "score_history": "id",
    "metric_summaries": "metrics_id",
}


def read_table(
    spark: SparkSession,
    url: str,
    name: str,
    db_table: str | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One operational table over JDBC, split on its key and conformed to its schema."""
    props = dict(properties or {})
    table = db_table or name
    key = SPLIT_COLUMNS[name]
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **props)
    if bounds is not None and bounds["lo"] is not None:
        reader = reader.options(
            partitionColumn=key,
            lowerBound=str(bounds["lo"]),
            upperBound=str(int(bounds["hi"]) + 1),
            numPartitions=str(num_partitions),
        )
    return conform(reader.load(), TABLE_SCHEMAS[name], name)


def jdbc_tables(
    spark: SparkSession,
    url: str,
    names: Mapping[str, str] | None = None,
    num_partitions: int = 64,
    properties: Mapping[str, str] | None = None,
) -> Tables:
    """All operational tables read over JDBC; ``names`` maps table names to database tables."""
    names = dict(names or {n: n for n in SPLIT_COLUMNS})
    frames = {n: read_table(spark, url, n, t, num_partitions, properties) for n, t in names.items()}
    return Tables(spark, frames=frames)
