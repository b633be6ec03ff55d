"""Structured Streaming jobs that keep observations and scores current.

Sources are append-only folders of Parquet files read with the declared
schema; rows may arrive in any order and batching. None of the jobs drops
late rows: their results are aggregates whose merge does not depend on
arrival order (struct max/min, counts, sums, central moments), kept in the
state store without a watermark.

Each micro-batch's changed results are published under its batch number by one
rename, and a reader takes the newest row of every key. A batch replayed after a
restart finds its folder and writes nothing, so no row is lost or counted twice
wherever a run stops. Every ``COMPACT_EVERY`` batches the newest rows are also
written as one snapshot; readers then need only it and the batches after it, and
older folders may be removed. Checkpoints live below the shared checkpoint folder.

Every batch also costs time that follows what is already stored, not what is new: the
state is opened, fixed tables and the history are read. A backlog of any number of files
is therefore read in a fixed number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from penscore.operators import history as H
from penscore.operators import observations as O
from penscore.operators.scoring import writer_scores
from penscore.plans.jobs import number_new_rows
from penscore.session import apply_job_conf, scratch_path
from penscore.sources.schemas import TABLE_SCHEMAS
from penscore.sources.stores import HistoryStore, FileSystem, materialize
from penscore.sources.tables import Tables
from penscore.spec import CANCEL_RATE, DEFAULT_DATE_START, HISTORY_COLUMNS, SCORE_COLUMNS

# Batches between two snapshots of a stream's result.
COMPACT_EVERY = 20
# Batches in which the files waiting at the start of a run are read, at most.
BACKLOG_BATCHES = 4
# One row of state for every rated or fined order outgrows the executors' heap, so state is
# kept in RocksDB. A session may choose another store.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over the files of one table (declared schema, nothing inferred)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


class StreamResult:
    """The newest row of every key among the micro-batches of one stream (NULL keys match)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)
        self.schema = StructType([*schema.fields, StructField("batch_number", LongType())])
        self._fs = FileSystem(spark, self.path)

    def _numbers(self, kind: str) -> list[int]:
        return sorted(int(p.rsplit("=", 1)[1]) for p in self._fs.matching(f"{self.path}/{kind}=*"))

    def is_empty(self) -> bool:
        return not self._numbers("batch")

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rows.withColumn("batch_number", F.lit(number).cast(LongType())).write.parquet(staged)
        self._fs.rename(staged, f"{self.path}/{kind}={number}")

    def publish(self, batch: DataFrame, number: int) -> None:
        """Add a micro-batch, unless an earlier attempt has published it."""
        if number not in self._numbers("batch"):
            self._write(batch, "batch", number)
        if (number + 1) % COMPACT_EVERY == 0 and number not in self._numbers("snapshot"):
            self._write(self.read(), "snapshot", number)

    def read(self) -> DataFrame:
        snapshots = self._numbers("snapshot")[-1:]
        after = snapshots[0] if snapshots else -1
        paths = [f"{self.path}/snapshot={n}" for n in snapshots]
        paths += [f"{self.path}/batch={n}" for n in self._numbers("batch") if n > after]
        columns = self.schema.names[:-1]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(*columns)
        # One path for each read: otherwise the folder names would become columns.
        rows = reduce(DataFrame.unionAll, [self.spark.read.schema(self.schema).parquet(p) for p in paths])
        values = [c for c in columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_number").alias("newest"))
        return newest.select(*[F.col(c) if c in self.keys else F.col(f"newest.{c}").alias(c) for c in columns])


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use ``STATE_STORE`` for new checkpoints, unless the session names a state store."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)


def run_to_completion(frame: DataFrame, keys: Sequence[str], result_path: str, checkpoint: str) -> DataFrame:
    """Run an update-mode aggregate until its sources are drained, publishing each batch.

    A result folder belongs to one checkpoint folder. Returns the result as stored.
    """
    spark = frame.sparkSession
    result = StreamResult(spark, result_path, keys, frame.schema)
    if not result.is_empty() and not FileSystem(spark, checkpoint).matching(f"{checkpoint}/offsets/*"):
        raise ValueError(f"{result_path} holds results of another checkpoint than {checkpoint}")
    keep_state_on_disk(spark)
    q = (
        frame.writeStream.outputMode("update")
        .foreachBatch(result.publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return result.read()


# --- cancellation scores ---------------------------------------------------


def cancel_rate_scores_stream(orders: DataFrame, date_start: datetime = DEFAULT_DATE_START) -> DataFrame:
    """Streaming writer cancellation scores from a stream of orders."""
    t = Tables(orders.sparkSession, frames={"work_orders": orders})
    return writer_scores(O.cancel_rate(t, date_start), CANCEL_RATE)


def run_cancel_rate_scores(spark: SparkSession, orders: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    out = run_to_completion(cancel_rate_scores_stream(orders), ["metrics_id", "writer_id"], result_path, checkpoint)
    return out.select(*SCORE_COLUMNS)


# --- customer-rating observations ------------------------------------------


def customer_rating_latest_stream(ratings: DataFrame, tables: Tables, date_start: datetime = DEFAULT_DATE_START) -> DataFrame:
    """Streaming latest rating per (order, writer); fixed users and roles."""
    t = tables.with_frames(ratings=ratings)
    return O.customer_rating(t, date_start)


def run_customer_rating_observations(spark: SparkSession, ratings: DataFrame, tables: Tables, result_path: str, checkpoint: str) -> DataFrame:
    out = run_to_completion(
        customer_rating_latest_stream(ratings, tables), ["order_id", "writer_id"], result_path, checkpoint
    )
    return out.select("order_id", "writer_id", "date_observation", "metrics_value")


# --- fine observations -----------------------------------------------------

_ORDER_FIELDS = ("writer_id", "order_date", "writer_total")


def fine_partials_stream(orders: DataFrame, transactions: DataFrame, date_start: datetime = DEFAULT_DATE_START) -> DataFrame:
    """Per-order aggregate over one stream of qualifying orders and fines.

    Orders and fines are unioned (an order row carries its writer, date and
    total, a fine row its user, date and amount) and grouped by order id. A
    fine's fallbacks to its order are resolved only when the result is read,
    so a fine may arrive long before or after its order.
    """
    spark = orders.sparkSession
    t = Tables(spark, frames={"work_orders": orders, "balance_transactions": transactions})
    o = O.fined_orders(t, date_start).select(
        "order_id", *_ORDER_FIELDS, F.lit(True).alias("_order"),
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("timestamp_ntz").alias("date_state_change"),
        F.lit(None).cast("decimal(18,2)").alias("value_usd"),
    )
    f = O.fines(t).select(
        "order_id",
        F.lit(None).cast("bigint").alias("writer_id"),
        F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.lit(None).cast("decimal(18,2)").alias("writer_total"),
        F.lit(False).alias("_order"),
        "user_id",
        "date_state_change",
        "value_usd",
    )
    u = o.unionByName(f)
    is_fine = ~F.col("_order")
    masked = u.select(
        "order_id",
        *_ORDER_FIELDS,
        "_order",
        F.when(is_fine, F.col("user_id")).alias("user_id"),
        F.when(is_fine, F.col("date_state_change")).alias("date_state_change"),
        F.when(is_fine, F.col("value_usd")).alias("value_usd"),
        is_fine.alias("_fine"),
    )
    return masked.groupBy("order_id").agg(
        F.max(F.col("_order").cast("int")).alias("_has_order"),
        *[F.max(c).alias(c) for c in _ORDER_FIELDS],
        *O.fine_order_partials(only=F.col("_fine")),
    )


def resolve_fine_partials(partials: DataFrame) -> DataFrame:
    """Fine observations from the per-order partials (orders not yet seen are left out)."""
    return O.resolve_order_fines(partials.where(F.col("_has_order") == 1))


def run_fine_observations(spark: SparkSession, orders: DataFrame, transactions: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    """Keeps the per-order partials current; observations are resolved on read."""
    partials = run_to_completion(fine_partials_stream(orders, transactions), ["order_id"], result_path, checkpoint)
    return resolve_fine_partials(partials)


# --- change history --------------------------------------------------------


def run_change_history(spark: SparkSession, scores: DataFrame, history: HistoryStore, checkpoint: str) -> DataFrame:
    """Append changed scores to the history after every micro-batch of score updates.

    Each batch holds the writers whose score changed in it; they are compared
    with the latest stored rows and appended with ids above the stored ones.
    A batch replayed after a restart finds its rows already stored and
    appends nothing.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        # Written once: the comparison and the numbering read the batch several times.
        new = materialize(batch.select(*SCORE_COLUMNS), "stream_scores")
        changed = H.changed_scores(new, H.latest_scores(H.of_writers(history.read(), new)))
        numbered = number_new_rows(changed, history.max_id())
        history.append(numbered.select(*HISTORY_COLUMNS))

    keep_state_on_disk(spark)
    q = (
        scores.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    app = history.appended()
    if app is None:
        return spark.createDataFrame([], history.read().schema)
    return app.select(*HISTORY_COLUMNS)


# --- named streaming queries -----------------------------------------------

def _source(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table's file, or its part files if it is a folder; fails if it has neither."""
    path = f"{tables_dir}/{table}.parquet"
    fs = FileSystem(spark, path)
    if not fs.has_parquet_files(path):
        raise FileNotFoundError(f"no Parquet file of table {table} at {path}")
    if fs.is_folder(path):
        share = -(-fs.file_count(path) // BACKLOG_BATCHES)
        return read_stream(spark, path, table, glob="*.parquet", files_per_trigger=share)
    return read_stream(spark, tables_dir, table, glob=f"{table}.parquet", files_per_trigger=1)


def stream_cancel_rate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    root = scratch_path(spark, "stream_cancel_rate_scores")
    return run_cancel_rate_scores(spark, _source(spark, tables_dir, "work_orders"), f"{root}/result", f"{root}/checkpoint")


def stream_customer_rating_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    root = scratch_path(spark, "stream_customer_rating_observations")
    t = Tables(spark, tables_dir)
    return run_customer_rating_observations(spark, _source(spark, tables_dir, "ratings"), t, f"{root}/result", f"{root}/checkpoint")


def stream_fine_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    root = scratch_path(spark, "stream_fine_observations")
    return run_fine_observations(
        spark,
        _source(spark, tables_dir, "work_orders"),
        _source(spark, tables_dir, "balance_transactions"),
        f"{root}/result",
        f"{root}/checkpoint",
    )


def stream_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation scores from a stream of orders, appended to the history as they change."""
    apply_job_conf(spark)
    root = scratch_path(spark, "stream_change_history")
    t = Tables(spark, tables_dir)
    history = HistoryStore(spark, f"{root}/score_history", base=t.path("score_history"))
    scores = cancel_rate_scores_stream(_source(spark, tables_dir, "work_orders"))
    return run_change_history(spark, scores, history, f"{root}/checkpoint")
