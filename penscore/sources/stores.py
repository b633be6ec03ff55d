"""Parquet stores for the score history and the metric summaries.

History: append-only, laid out as ``{path}/run={run_id}/metrics_id={m}/``.
Each run's rows are written to a staging folder first (folders starting with
``_`` are invisible to Spark readers) and published with one folder rename,
so a run's rows appear all together or not at all. Per-metric reads prune to
the metric's folders.

Summaries: one row per metric, laid out as ``{path}/metrics_id={m}/``. An
upsert overwrites only the partitions of the metrics it carries (dynamic
partition overwrite); other metrics' rows stay as stored.

Both stores may start from a ``base`` table (an existing history or summary
table that is read but never written).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from penscore.sources.tables import conform
from penscore.spec import HISTORY_COLUMNS, HISTORY_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA

STORED_HISTORY_SCHEMA = StructType([*HISTORY_SCHEMA.fields, StructField("as_of", TimestampNTZType())])
PROGRESS_SCHEMA = "metrics_id int, origin timestamp_ntz, finished_at timestamp_ntz"


class FileSystem:
    """The Hadoop file system behind a path, as Spark itself uses it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def is_folder(self, path: str) -> bool:
        return self.fs.getFileStatus(self._Path(path)).isDirectory()

    def has_data(self, path: str) -> bool:
        p = self._Path(path)
        if not self.fs.exists(p):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in self.fs.listStatus(p))

    def has_parquet_files(self, path: str) -> bool:
        p = self._Path(path)
        if not self.fs.exists(p):
            return False
        it = self.fs.listFiles(p, True)
        while it.hasNext():
            if it.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def file_count(self, path: str) -> int:
        return self.fs.getContentSummary(self._Path(path)).getFileCount()

    def matching(self, pattern: str) -> list[str]:
        return [s.getPath().toString() for s in self.fs.globStatus(self._Path(pattern)) or []]

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not publish {src} as {dst}")

    def delete(self, path: str) -> None:
        self.fs.delete(self._Path(path), True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan: it is
    computed once, its lineage is cut (a lost executor re-reads files instead
    of recomputing the joins), and the read-back carries size statistics for
    the optimizer.
    """
    return Scratch(df.sparkSession).keep(df, purpose)


class Scratch:
    """Intermediate tables of one job, which it can delete when nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` as ``materialize`` does."""
        from penscore.session import scratch_path

        path = scratch_path(self.spark, purpose)
        df.write.parquet(path)
        table = self.spark.read.parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote. Frames that still read them fail afterwards."""
        for table, path in self._paths:
            if any(table is t for t in tables):
                FileSystem(self.spark, path).delete(path)
        self._paths = [(table, path) for table, path in self._paths if not any(table is t for t in tables)]


def _as_frame(spark: SparkSession, base: str | DataFrame | None, schema: StructType) -> DataFrame | None:
    if base is None:
        return None
    df = spark.read.parquet(base) if isinstance(base, str) else base
    return conform(df, schema, "base table")


class HistoryStore:
    """Append-only change history of writer scores."""

    def __init__(self, spark: SparkSession, path: str, base: str | DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = _as_frame(spark, base, HISTORY_SCHEMA)
        self._fs = FileSystem(spark, self.path)

    def appended(self) -> DataFrame | None:
        """Rows written by runs (not the base table), with ``as_of`` and ``run``."""
        if not self._fs.has_data(self.path):
            return None
        # Declared, because runs that appended nothing hold no rows to infer it from.
        stored = StructType([*STORED_HISTORY_SCHEMA.fields, StructField("run", StringType())])
        df = self.spark.read.schema(stored).option("basePath", self.path).parquet(self.path)
        return df.select(*HISTORY_COLUMNS, "as_of", F.col("run").cast("string").alias("run"))

    def read(self, with_as_of: bool = False, after_id: int | None = None) -> DataFrame:
        """The whole history: the base table plus every published run.

        With ``after_id`` only rows with greater ids; files without any are skipped.
        """
        parts = []
        if self.base is not None:
            parts.append(self.base.withColumn("as_of", F.lit(None).cast(TimestampNTZType())))
        app = self.appended()
        if app is not None:
            parts.append(app.drop("run"))
        if not parts:
            parts.append(self.spark.createDataFrame([], STORED_HISTORY_SCHEMA))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if after_id is not None:
            out = out.where(F.col("id") > after_id)
        return out if with_as_of else out.drop("as_of")

    def max_id(self) -> int:
        """The greatest stored id (0 for an empty history): a one-value aggregate."""
        v = self.read().agg(F.max("id")).first()[0]
        return int(v) if v is not None else 0

    def progress(self) -> DataFrame:
        """How far backfills have come: per metric the start of its grid and the last finished cutoff."""
        paths = self._fs.matching(f"{self.path}/run=*/_progress/*.parquet")
        if not paths:
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        found = self.spark.read.schema(PROGRESS_SCHEMA).parquet(*paths)
        return found.groupBy("metrics_id").agg(F.min("origin").alias("origin"), F.max("finished_at").alias("finished_at"))

    def state(self, name: str, schema: str) -> DataFrame:
        """What the last run that published a state of this name left for the next one."""
        found = self._fs.matching(f"{self.path}/run=*/_{name}-*")
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(max(found, key=lambda path: int(path.rsplit("-", 1)[1])))

    def append(
        self, rows: DataFrame, progress: DataFrame | None = None, states: dict[str, DataFrame] | None = None
    ) -> DataFrame:
        """Publish ``rows`` (history columns plus optional ``as_of``) as one run.

        ``progress`` (see ``progress()``) and ``states`` (see ``state()``) are
        published in the same step, also when there are no rows.

        Returns the published rows as read back from the store; an empty input
        publishes nothing and returns an empty frame.
        """
        if "as_of" not in rows.columns:
            rows = rows.withColumn("as_of", F.lit(None).cast(TimestampNTZType()))
        rows = conform(rows.select(*HISTORY_COLUMNS, "as_of"), STORED_HISTORY_SCHEMA, "history rows")
        run_id = "r" + uuid.uuid4().hex
        staging = f"{self.path}/_staging/run={run_id}"
        rows.write.mode("errorifexists").partitionBy("metrics_id").parquet(staging)
        appended = self._fs.has_parquet_files(staging)
        if progress is not None:
            progress.write.parquet(f"{staging}/_progress")
            for name, frame in (states or {}).items():
                number = 1 + len(self._fs.matching(f"{self.path}/run=*/_{name}-*"))
                frame.write.parquet(f"{staging}/_{name}-{number}")
        elif not appended:
            self._fs.delete(staging)
        if appended or progress is not None:
            self._fs.mkdirs(self.path)
            self._fs.rename(staging, f"{self.path}/run={run_id}")
        if not appended:
            return self.spark.createDataFrame([], STORED_HISTORY_SCHEMA)
        out = self.spark.read.parquet(f"{self.path}/run={run_id}")
        return out.select(*HISTORY_COLUMNS, "as_of")


class SummaryStore:
    """One summary row per metric, replaced or inserted per metric."""

    def __init__(self, spark: SparkSession, path: str, base: str | DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = _as_frame(spark, base, SUMMARY_SCHEMA)
        self._fs = FileSystem(spark, self.path)

    def read(self) -> DataFrame:
        if self._fs.has_data(self.path):
            df = self.spark.read.parquet(self.path)
            return conform(df, SUMMARY_SCHEMA, "metric summaries")
        if self.base is not None:
            return self.base
        return self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def _write(self, df: DataFrame) -> None:
        (
            df.select(*SUMMARY_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("metrics_id")
            .parquet(self.path)
        )

    def upsert(self, new: DataFrame) -> DataFrame:
        """Replace or insert the rows of the metrics in ``new``; keep all others."""
        if not self._fs.has_data(self.path) and self.base is not None:
            self._write(self.base)
        self._write(conform(new, SUMMARY_SCHEMA, "new summaries"))
        return self.read()
