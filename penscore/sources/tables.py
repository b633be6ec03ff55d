"""Reading the operational tables with their declared schemas.

Each table is read from Parquet (or handed in as a DataFrame) and conformed to
its declared schema: a missing column or an incompatible type fails the read,
compatible types are cast. Nothing is filtered, so predicates and projections
written later still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from penscore.sources.schemas import TABLE_SCHEMAS

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in an incompatible type."""


def _compatible(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, LongType):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, IntegerType):
        return isinstance(found, (ByteType, ShortType, IntegerType))
    if isinstance(declared, DoubleType):
        return isinstance(found, (FloatType, DoubleType, DecimalType, *_INTEGRAL))
    if isinstance(declared, DecimalType):
        return isinstance(found, (DecimalType, DoubleType, FloatType, *_INTEGRAL))
    if isinstance(declared, TimestampNTZType):
        return isinstance(found, (TimestampType, TimestampNTZType))
    return False


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types."""
    found = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in schema.fields:
        have = found.get(field.name.lower())
        if have is None:
            raise SchemaMismatch(f"{table}: required column {field.name!r} is missing")
        if not _compatible(have.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {have.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        c = F.col(f"`{have.name}`")
        if have.dataType != field.dataType:
            c = c.cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(out)


class Tables:
    """Lazily loaded operational tables.

    ``Tables(spark, root)`` reads ``{root}/{name}.parquet``; ``paths`` and
    ``frames`` override single tables with another path or a ready DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        paths: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})
        self.frames = dict(frames or {})
        self.schemas = {**TABLE_SCHEMAS, **(schemas or {})}
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise KeyError(f"no location for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            raw = self.frames.get(name)
            if raw is None:
                raw = self.spark.read.parquet(self.path(name))
            self._cache[name] = conform(raw, self.schemas[name], name)
        return self._cache[name]

    def with_frames(self, **frames: DataFrame) -> Tables:
        """A copy in which the named tables are replaced by the given frames."""
        return Tables(
            self.spark,
            self.root,
            self.paths,
            {**self.frames, **frames},
            {k: v for k, v in self.schemas.items() if k not in TABLE_SCHEMAS or v is not TABLE_SCHEMAS[k]},
        )


def load_report(tables: Tables, names: Iterable[str]) -> DataFrame:
    """One row per table: its name, rows read and declared column count.

    All counts run as one job: a union of single-row aggregates.
    """
    parts = []
    for name in names:
        df = tables[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.lower()).alias("table_name"),
                F.col("row_count").cast(LongType()),
                F.lit(len(tables.schemas[name].fields)).cast(IntegerType()).alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
