"""The change-only score history: latest rows, change tests and new ids.

The history is append-only. The current score of a (metric, writer) pair is
its row with the greatest id. A new score is stored only when the pair has no
row yet, or when its count differs or a value is not close to the latest row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from penscore.functions.columns import CHANGE_ATOL, CHANGE_RTOL, is_close, micros_between, ts_lit
from penscore.operators.asof import scores_at
from penscore.spec import DEFAULT_TOP_QUANTILE, HISTORY_COLUMNS, SCORE_COLUMNS

COMPARED = ("metrics_value", "std_error", "top_quantile")


def latest_scores(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The greatest-id row per (metric, writer), optionally among rows dated before ``as_of``.

    A struct max keyed on ``id`` combines map-side, so a long history of one
    writer never gathers in one task.
    """
    if as_of is not None:
        history = history.where(F.col("date_observation") < ts_lit(as_of))
    payload = [c for c in history.columns if c not in ("metrics_id", "writer_id", "id")]
    agg = history.groupBy("metrics_id", "writer_id").agg(
        F.max(F.struct("id", *payload)).alias("r")
    )
    cols = {c: F.col(f"r.{c}") for c in ["id", *payload]}
    cols["metrics_id"] = F.col("metrics_id")
    cols["writer_id"] = F.col("writer_id")
    order = [c for c in HISTORY_COLUMNS if c in cols] + [c for c in payload if c not in HISTORY_COLUMNS]
    return agg.select(*[cols[c].alias(c) for c in order])


def of_writers(history: DataFrame, scores: DataFrame) -> DataFrame:
    """The stored rows of the (metric, writer) pairs in ``scores``."""
    return history.join(scores.select("metrics_id", "writer_id"), ["metrics_id", "writer_id"], "left_semi")


def change_flags(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Per new score: whether it is new, which fields changed, and whether to append.

    ``stored`` holds one row per (metric, writer), such as ``latest_scores``.
    Counts are compared exactly; values, errors and top quantiles with
    ``is_close`` (NULL read as 0). Dates are never compared.
    """
    old = stored.select(
        "metrics_id",
        "writer_id",
        F.lit(True).alias("_stored"),
        *[F.col(c).alias(f"_old_{c}") for c in ("observation_count", *COMPARED)],
    )
    j = new.join(old, ["metrics_id", "writer_id"], "left")
    is_new = F.col("_stored").isNull()

    def flag(expr: Column) -> Column:
        return F.when(~is_new, expr)

    count_changed = flag(~F.col("observation_count").eqNullSafe(F.col("_old_observation_count")))
    value_changed = flag(~is_close("_old_metrics_value", "metrics_value"))
    se_changed = flag(~is_close("_old_std_error", "std_error"))
    tq_changed = flag(~is_close("_old_top_quantile", "top_quantile"))
    append = is_new | count_changed | value_changed | se_changed | tq_changed
    return j.select(
        *new.columns,
        is_new.alias("is_new"),
        count_changed.alias("count_changed"),
        value_changed.alias("value_changed"),
        se_changed.alias("std_error_changed"),
        tq_changed.alias("top_quantile_changed"),
        append.alias("append"),
    )


def changed_scores(new: DataFrame, stored: DataFrame) -> DataFrame:
    """New scores worth storing; stored pairs missing from ``new`` give nothing."""
    return change_flags(new, stored).where(F.col("append")).select(*new.columns)


def new_writers(scores: DataFrame, history: DataFrame) -> DataFrame:
    """Scored (metric, writer) pairs with no stored history at all."""
    keys = history.select("metrics_id", "writer_id")
    return scores.join(keys, ["metrics_id", "writer_id"], "left_anti").select(
        "metrics_id", "writer_id", F.col("date_observation").alias("first_observation")
    )


def reconcile(history: DataFrame, obs: DataFrame) -> DataFrame:
    """Recompute every stored score as of its own date and tell which rows still agree.

    Stored rows without a date, and those without observations up to it, have no
    expected values and do not agree.
    """
    keys = ["metrics_id", "writer_id"]
    dates = history.where("metrics_id is not null and writer_id is not null").select(*keys, F.col("date_observation").alias("at"))
    expected = scores_at(dates.where("at is not null").distinct(), obs, inclusive=True).select(
        *keys, F.col("at").alias("date_observation"), F.col("score_value").alias("expected_value"),
        F.col("score_count").alias("expected_count"), F.col("score_std_error").alias("expected_std_error"),
    )
    agrees = (
        F.col("observation_count").eqNullSafe(F.col("expected_count"))
        & is_close("metrics_value", "expected_value")
        & is_close("std_error", "expected_std_error")
        & is_close("top_quantile", F.lit(DEFAULT_TOP_QUANTILE))
    )
    return history.join(expected, [*keys, "date_observation"], "left").select(
        "id", *keys, "date_observation", "expected_value", "expected_count", "expected_std_error",
        (F.col("expected_count").isNotNull() & agrees).alias("agrees"),
    )


def assign_ids(df: DataFrame, base: int | Column, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Give every row a distinct ``id`` above ``base``, ascending along ``key`` then ``order``.

    The rows are written once in sorted range parts of about equal size, each row with its
    place in its part. A part's ids go on behind all rows of the parts before it, so that
    only one row per part is ordered as a whole and no row is moved twice.
    """
    from penscore.sources.stores import materialize

    places = [*key, *order]
    # Spark numbers the rows of a partition in turn, in the low 33 bits.
    row_in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = df.repartitionByRange(*places).sortWithinPartitions(*places)
    parts = materialize(ranged.withColumns({"_part": F.spark_partition_id(), "_row": row_in_part}), "rows_in_order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    # One row per part, and never more parts than shuffle partitions.
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn("id", (base_col + F.col("_off") + F.col("_row") + 1).cast(LongType()))
        .drop("_off", "_part", "_row")
    )


def run_forward(history: DataFrame) -> DataFrame:
    """The history without rows that a later one repeats or precedes in time.

    After a backfill was repeated, a writer's scores run through the same past again.
    A row is superseded if one with a greater id has an equal or earlier date; a NULL
    date is earlier than all others. What is left rises in time with its ids, ends with
    the same current score and doesn't change when repaired again.
    """
    first = F.coalesce(micros_between(ts_lit("1970-01-01 00:00:00"), "date_observation"), F.lit(-(2**63)))
    later = Window.partitionBy("metrics_id", "writer_id").orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        history.withColumn("_date", first)
        .withColumn("_least", F.min("_date").over(later))
        .where("_least is null or _date < _least")
        .select(*history.columns)
    )


def history_rows(scores: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Scores in the history's column order (``id`` must be present)."""
    return scores.select(*HISTORY_COLUMNS, *extra)


def fold_changes(scores: DataFrame, seed: DataFrame | None = None, order: str = "k") -> DataFrame:
    """Keep each pair's first score and every later one that differs from the last kept.

    A sequential fold per (metric, writer) in ``order``: drift is measured from
    the last kept row, so small steps can add up to a kept row. The rows stream
    through their tasks sorted by pair and order, and only the last kept row is
    remembered, so a pair may have any number of rows. ``seed`` (latest stored
    rows, one for each pair) goes before each pair's first row. Seeds are never kept,
    so those of pairs without scores need no search: ``scores`` is computed once.
    """
    keys = ["metrics_id", "writer_id"]
    rows = scores.withColumn("_seed", F.lit(False))
    if seed is not None:
        stored = seed.where("metrics_id is not null and writer_id is not null")
        compared = stored.select(*keys, "observation_count", *COMPARED, F.lit(True).alias("_seed"))
        rows = rows.unionByName(compared, allowMissingColumns=True)
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, F.desc("_seed"), order)
    return ordered.mapInArrow(_kept_rows(scores.columns), scores.schema)


def _kept_rows(columns: Sequence[str]):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, last = None, None, ()
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch[c].to_numpy(zero_copy_only=False) for c in ("metrics_id", "writer_id")]
            # Counts are never negative, so -1 can stand for none.
            counts = batch["observation_count"].fill_null(-1).to_numpy()
            seeds = batch["_seed"].to_numpy(zero_copy_only=False)
            fields = np.column_stack([batch[c].cast(pa.float64()).fill_null(0.0).to_numpy() for c in COMPARED])
            # A new pair or count always begins a run, whose first row is kept.
            begins = np.ones(len(batch), bool)
            begins[1:] = (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]) | (counts[1:] != counts[:-1])
            begins[0] = pair != (keys[0][0], keys[1][0]) or count != counts[0]
            kept = begins.copy()
            # Only the other rows have to be compared one by one.
            before = -1
            for row in np.flatnonzero(~begins).tolist():
                if begins[before + 1 : row].any():
                    last = tuple(fields[before + 1 + np.flatnonzero(begins[before + 1 : row])[-1]].tolist())
                now = tuple(fields[row].tolist())
                if any(abs(o - n) > CHANGE_ATOL + CHANGE_RTOL * abs(n) for o, n in zip(last, now)):
                    kept[row], last = True, now
                before = row
            if begins[before + 1 :].any():
                last = tuple(fields[before + 1 + np.flatnonzero(begins[before + 1 :])[-1]].tolist())
            pair, count = (keys[0][-1], keys[1][-1]), counts[-1]
            yield batch.filter(pa.array(kept & ~seeds)).select(list(columns))

    return keep
