"""Point-in-time replay of scores on a regular grid of cutoffs.

For a metric whose dated observations span ``t0`` to ``t1``, cutoff ``k`` is
``c_k = t0 + k * period`` for ``k >= 1`` while ``c_k < t1`` (``include_tail``
adds cutoffs up to the first one past ``t1``). Cutoff ``k`` sees every row
dated strictly before ``c_k``.

Instead of rescoring every prefix, each row is put in the bucket of the
first cutoff that sees it, ``k = (t - t0) div period + 1``. Rows are reduced
per (metric, writer, bucket) first (map-side), then a running window over a
writer's buckets merges the partial moments. Work and output grow with the
number of (writer, bucket) pairs that hold data, never with writers times
cutoffs, and a writer with a huge share of the rows has at most one row per
cutoff after the first reduction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from penscore.functions.columns import add_micros, finite_or_null, micros_between, period_micros, safe_std_error
from penscore.spec import DEFAULT_TOP_QUANTILE

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def replay_bounds(
    obs: DataFrame, period: timedelta | int = HOUR, include_tail: bool = False, progress: DataFrame | None = None
) -> DataFrame:
    """Per metric: first and last observation dates and the number of cutoffs.

    ``progress`` (metrics_id, origin, finished_at) continues an earlier replay:
    its grid starts at ``origin`` whatever arrived since, and the result also
    has ``finished``, the number of cutoffs handled before.

    Rows without a writer still set the bounds; rows without a date do not.
    The result has one row per metric, a bound fixed by the metric
    definitions, so it is safe to broadcast.
    """
    p = period_micros(period)
    b = (
        obs.where(F.col("date_observation").isNotNull())
        .groupBy("metrics_id")
        .agg(F.min("date_observation").alias("first_observation"), F.max("date_observation").alias("last_observation"))
    )
    if progress is not None:
        b = b.join(F.broadcast(progress), "metrics_id", "left").withColumn(
            "first_observation", F.coalesce("origin", "first_observation")
        )
    span = micros_between("first_observation", "last_observation")
    if include_tail:
        n = F.floor(span / F.lit(p)) + 1
    else:
        n = F.when(span > 0, F.floor((span - 1) / F.lit(p))).otherwise(F.lit(0))
    return b.select(
        F.col("metrics_id").cast(IntegerType()).alias("metrics_id"),
        "first_observation",
        "last_observation",
        n.cast(LongType()).alias("cutoff_count"),
        *([] if progress is None else [
            F.coalesce(F.floor(micros_between("origin", "finished_at") / F.lit(p)), F.lit(0)).cast(LongType()).alias("finished")
        ]),
    )


def cutoff_time(k: str | Column = "k", period: timedelta | int = HOUR) -> Column:
    kk = F.col(k) if isinstance(k, str) else k
    return add_micros(F.col("first_observation"), kk * F.lit(period_micros(period)))


def bucket_observations(obs: DataFrame, period: timedelta | int = HOUR, include_tail: bool = False, bounds: DataFrame | None = None) -> DataFrame:
    """Each row with ``k``, the first cutoff that sees it (NULL if none ever does)."""
    p = period_micros(period)
    bounds = replay_bounds(obs, period, include_tail) if bounds is None else bounds
    j = obs.join(F.broadcast(bounds), "metrics_id", "left")
    k = F.floor(micros_between("first_observation", "date_observation") / F.lit(p)) + 1
    k = F.when(F.col("date_observation").isNotNull() & (k <= F.col("cutoff_count")), k)
    return j.withColumn("k", k.cast(LongType()))


def cutoffs(obs: DataFrame, period: timedelta | int = HOUR, include_tail: bool = False) -> DataFrame:
    """Every cutoff of each metric with the number of rows it sees.

    The cutoff list has one row per (metric, k): it grows with the replayed
    span divided by the period, not with the data. Row counts are reduced per
    bucket before they meet the list.
    """
    bounds = replay_bounds(obs, period, include_tail)
    buckets = bucket_observations(obs, period, include_tail, bounds)
    per_k = buckets.where(F.col("k").isNotNull()).groupBy("metrics_id", "k").agg(F.count(F.lit(1)).alias("_n"))
    grid = bounds.where(F.col("cutoff_count") >= 1).select(
        "metrics_id", "first_observation", F.explode(F.sequence(F.lit(1).cast(LongType()), F.col("cutoff_count"))).alias("k")
    )
    w = Window.partitionBy("metrics_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(per_k, ["metrics_id", "k"], "left").select(
        "metrics_id",
        "k",
        cutoff_time("k", period).alias("as_of"),
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w).cast(LongType()).alias("observations_seen"),
    )


def interval_moments(obs: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Count, mean and centred second moment of the values of each group."""
    v = finite_or_null("metrics_value")
    return obs.groupBy(*keys).agg(
        *extra,
        F.count(v).alias("_n"),
        F.avg(v).alias("_mean"),
        F.sum(v).alias("_sum"),
        (F.var_pop(v) * F.count(v)).alias("_m2"),
        F.count("order_id").alias("_orders"),
        F.max("date_observation").alias("_last"),
    )


def _bucket_moments(buckets: DataFrame) -> DataFrame:
    seen = buckets.where(F.col("k").isNotNull() & F.col("writer_id").isNotNull())
    first = F.first("first_observation").alias("first_observation")
    return interval_moments(seen, ["metrics_id", "writer_id", "k"], [first])


def running_moments(moments: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge the moments of each key's groups up to and including every one of them.

    The merge shifts by a constant for each key, its first mean, so that sums of
    squares do not cancel. Groups without rows (NULL moments) add nothing.
    """
    run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # The first non-NULL mean: constant for every row that has data before it, and
    # computed in the same sorted pass as the sums.
    shift = F.first("_mean", ignorenulls=True).over(run)
    d = F.col("_mean") - F.col("_shift")
    return moments.withColumn("_shift", F.coalesce(shift, F.lit(0.0))).select(
        "*",
        F.sum("_n").over(run).alias("_tot"),
        F.sum("_sum").over(run).alias("_value_sum"),
        F.sum(F.when(F.col("_n") > 0, F.col("_n") * d)).over(run).alias("_t1"),
        F.sum(F.when(F.col("_n") > 0, F.col("_m2") + F.col("_n") * d * d)).over(run).alias("_t2"),
        F.sum("_orders").over(run).alias("_count"),
        F.max("_last").over(run).alias("_date_seen"),
    )


def merged_statistics() -> tuple[Column, Column]:
    """Mean and sample deviation from the columns of ``running_moments``.

    The mean is a plain quotient, so equal rates of whole numbers are equal doubles,
    whatever cutoffs their observations fell into.
    """
    n = F.col("_tot").cast(DoubleType())
    mean = F.when(F.col("_tot") > 0, F.col("_value_sum") / n)
    m2 = F.greatest(F.col("_t2") - F.col("_t1") * F.col("_t1") / n, F.lit(0.0))
    return mean, F.when(F.col("_tot") > 1, F.sqrt(m2 / (n - 1)))


def _from_first_new_cutoff(running: DataFrame, bounds: DataFrame) -> DataFrame:
    """Running sums of the cutoffs not handled before.

    The first of them sees all earlier rows, those that came late too, so each
    writer's last sums up to there move to it. The sums themselves stay as an
    uninterrupted replay has them.
    """
    grid = bounds.select("metrics_id", "finished", "cutoff_count")
    moved = running.join(F.broadcast(grid), "metrics_id").withColumn("_new_k", F.greatest("k", F.col("finished") + 1))
    after = F.lead("_new_k").over(Window.partitionBy("metrics_id", "writer_id").orderBy("k"))
    last = moved.withColumn("_after", after).where(F.col("_after").isNull() | (F.col("_after") > F.col("_new_k")))
    return last.where(F.col("_new_k") <= F.col("cutoff_count")).withColumn("k", F.col("_new_k"))


KNOWN_MOMENTS = "metrics_id int, writer_id long, _n long, _mean double, _sum double, _m2 double, _orders long, _last timestamp_ntz"


def _running(buckets: DataFrame, bounds: DataFrame | None, known: DataFrame | None) -> DataFrame:
    moments = _bucket_moments(buckets)
    if known is not None:
        # What earlier runs counted stands before the first new cutoff.
        grid = F.broadcast(bounds.select("metrics_id", "first_observation", F.col("finished").alias("k")))
        moments = moments.unionByName(known.join(grid, "metrics_id"))
        moments = moments.withColumn("k", F.when(F.col("k") > 0, F.col("k")).otherwise(0))
    return running_moments(moments, ["metrics_id", "writer_id"], "k")


def _finished_scores(staged: DataFrame, period: timedelta | int, top_quantile: Column | float | None, keep_std: bool) -> DataFrame:
    mean, sd = merged_statistics()
    tq = F.lit(DEFAULT_TOP_QUANTILE) if top_quantile is None else (
        top_quantile if isinstance(top_quantile, Column) else F.lit(float(top_quantile))
    )
    out = staged.select(
        "metrics_id",
        "writer_id",
        "k",
        cutoff_time("k", period).alias("as_of"),
        finite_or_null(mean).alias("metrics_value"),
        F.col("_count").cast(LongType()).alias("observation_count"),
        safe_std_error(sd, F.col("_count")).alias("std_error"),
        F.col("_date_seen").alias("date_observation"),
        tq.cast(DoubleType()).alias("top_quantile"),
        finite_or_null(sd).alias("metrics_value_std"),
    )
    return out if keep_std else out.drop("metrics_value_std")


def scores_as_of(
    obs: DataFrame,
    period: timedelta | int = HOUR,
    include_tail: bool = False,
    top_quantile: Column | float | None = None,
    keep_std: bool = False,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Writer scores at every cutoff where the writer gained rows since the previous one.

    Equals scoring each prefix separately and keeping writers whose prefix
    grew. Per bucket the count, mean and centred second moment are computed
    by Spark, then merged along the cutoffs.
    """
    staged = _running(bucket_observations(obs, period, include_tail, bounds), bounds, None)
    if bounds is not None and "finished" in bounds.columns:
        staged = _from_first_new_cutoff(staged, bounds)
    return _finished_scores(staged, period, top_quantile, keep_std)


def continued_scores(
    new: DataFrame, known: DataFrame, bounds: DataFrame, period: timedelta | int, top_quantile: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Scores at the cutoffs not handled before, from new observations and ``known`` moments.

    ``known`` (columns of ``KNOWN_MOMENTS``) sums up what each writer had at the last
    finished cutoff. Returns the scores and the moments at the new last cutoff.
    """
    from penscore.sources.stores import materialize

    running = _running(bucket_observations(new, period, bounds=bounds), bounds, known)
    # Only the sums up to each cutoff are read again, not the parts they were added from.
    staged = materialize(running.drop("_n", "_mean", "_sum", "_m2", "_orders", "_last"), "running_moments")
    n = F.col("_tot").cast(DoubleType())
    latest = F.max(F.struct("k", "_tot", "_shift", "_t1", "_t2", "_value_sum", "_count", "_date_seen")).alias("l")
    moments = staged.groupBy("metrics_id", "writer_id").agg(latest).select("metrics_id", "writer_id", "l.*").select(
        "metrics_id", "writer_id", F.col("_tot").alias("_n"), F.when(n > 0, F.col("_shift") + F.col("_t1") / n).alias("_mean"),
        F.col("_value_sum").alias("_sum"),
        F.when(n > 0, F.greatest(F.col("_t2") - F.col("_t1") * F.col("_t1") / n, F.lit(0.0))).alias("_m2"),
        F.col("_count").alias("_orders"), F.col("_date_seen").alias("_last"),
    )
    return _finished_scores(_from_first_new_cutoff(staged, bounds), period, top_quantile, False), moments


def scores_of_moments(moments: DataFrame) -> DataFrame:
    """Writer scores from the moments of all of their observations, as a summary needs them."""
    from penscore.operators.scoring import finish_scores

    n = F.col("_n").cast(DoubleType())
    return finish_scores(
        moments.select(
            "metrics_id", "writer_id", F.when(n > 0, F.col("_sum") / n).alias("metrics_value"),
            F.col("_orders").alias("observation_count"), F.when(n > 1, F.sqrt(F.col("_m2") / (n - 1))).alias("metrics_value_std"),
            F.col("_last").alias("date_observation"),
        ),
        keep_std=True,
    )


def scores_at_time(obs: DataFrame, as_of, writer_scores_fn=None) -> DataFrame:
    """Scores from rows dated strictly before ``as_of`` (rows without a date excluded)."""
    from penscore.functions.columns import ts_lit
    from penscore.operators.scoring import writer_scores

    fn = writer_scores_fn or writer_scores
    cut = ts_lit(as_of)
    return fn(obs.where(F.col("date_observation") < cut), keep_std=True).withColumn("as_of", cut)


def final_cutoff_scores(obs: DataFrame, period: timedelta | int = HOUR, bounds: DataFrame | None = None) -> DataFrame:
    """Writer scores at each metric's last cutoff (metrics without a cutoff are absent)."""
    from penscore.operators.scoring import writer_scores

    bounds = (replay_bounds(obs, period) if bounds is None else bounds).where(F.col("cutoff_count") >= 1)
    last = bounds.select("metrics_id", cutoff_time("cutoff_count", period).alias("as_of"))
    seen = obs.join(F.broadcast(last), "metrics_id").where(F.col("date_observation") < F.col("as_of"))
    return writer_scores(seen, keep_std=True, extra=[F.first("as_of").alias("as_of")])
