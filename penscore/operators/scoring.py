"""Writer scores and metric summaries.

A writer's score is the mean of their observation values, with the number of
observations (non-NULL order ids), the standard error and the latest
observation date. A metric's summary describes the population of scores:
exact quantiles over all writers, and the signal (spread of scores) and noise
(mean per-writer spread) over writers with enough observations.

All aggregates are built-in and combine partially on the map side, so a
writer who owns a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from penscore.functions.columns import finite_or_null, safe_std_error
from penscore.spec import (
    BAN_THRESHOLD,
    DEFAULT_MIN_OBS_COUNT,
    DEFAULT_TOP_QUANTILE,
    METRIC_NAMES,
    OBSERVATION_COLUMNS,
    SCORE_COLUMNS,
)

QUANTILES = (0.5, 0.2, 0.8)
# Value-range buckets per group for exact quantiles; each bucket's window
# holds about 1/QUANTILE_BUCKETS of a group's distinct values.
QUANTILE_BUCKETS = 64


def require_observation_columns(obs: DataFrame) -> None:
    missing = [c for c in OBSERVATION_COLUMNS if c not in obs.columns]
    if missing:
        raise ValueError(f"observations lack required columns: {', '.join(missing)}")


def with_metric(obs: DataFrame, metrics_id: int | None) -> DataFrame:
    """Observations with a ``metrics_id`` column, added if a single metric is given."""
    require_observation_columns(obs)
    if "metrics_id" in obs.columns and metrics_id is None:
        return obs
    if metrics_id is None:
        raise ValueError("observations carry no metrics_id; pass one")
    return obs.withColumn("metrics_id", F.lit(metrics_id).cast(IntegerType()))


def score_aggregates(value: str = "metrics_value") -> list[Column]:
    """Per-writer aggregates; NaN values are treated as missing."""
    v = finite_or_null(F.col(value))
    return [
        F.avg(v).alias("metrics_value"),
        F.count("order_id").cast(LongType()).alias("observation_count"),
        F.stddev_samp(v).alias("metrics_value_std"),
        F.max("date_observation").alias("date_observation"),
    ]


def finish_scores(agg: DataFrame, top_quantile: Column | float | None = None, keep_std: bool = False) -> DataFrame:
    tq = F.lit(DEFAULT_TOP_QUANTILE) if top_quantile is None else (
        top_quantile if isinstance(top_quantile, Column) else F.lit(float(top_quantile))
    )
    out = agg.withColumn("std_error", safe_std_error("metrics_value_std", "observation_count")).withColumn(
        "top_quantile", tq.cast(DoubleType())
    )
    cols = [c for c in out.columns if c not in SCORE_COLUMNS and c != "metrics_value_std"]
    keep = list(SCORE_COLUMNS) + cols + (["metrics_value_std"] if keep_std else [])
    return out.select(*keep)


def writer_scores(
    obs: DataFrame,
    metrics_id: int | None = None,
    top_quantile: Column | float | None = None,
    keep_std: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One score per (metric, writer); rows without a writer are not scored.

    ``keep_std`` keeps the per-writer sample deviation of the values
    (``metrics_value_std``) that the summary's noise term needs.
    """
    obs = with_metric(obs, metrics_id)
    agg = (
        obs.where(F.col("writer_id").isNotNull())
        .groupBy("metrics_id", "writer_id")
        .agg(*score_aggregates(), *extra)
    )
    return finish_scores(agg, top_quantile, keep_std)


def _name_column(names: Mapping[int, str] | None) -> Column:
    names = dict(METRIC_NAMES if names is None else names)
    expr = F.lit(None).cast(StringType())
    for mid, name in sorted(names.items()):
        expr = F.when(F.col("metrics_id") == mid, F.lit(name)).otherwise(expr)
    return expr


def summary_aggregates(min_obs_count: int | Column, approx_accuracy: int | None = None, with_quantiles: bool = True) -> list[Column]:
    ok = F.col("observation_count") >= (min_obs_count if isinstance(min_obs_count, Column) else F.lit(min_obs_count))
    v = F.col("metrics_value")
    out = [
        F.stddev_samp(F.when(ok, v)).alias("std_mean"),
        F.avg(F.when(ok, F.col("metrics_value_std"))).alias("mean_std"),
    ]
    if not with_quantiles:
        return out
    if approx_accuracy is None:
        q = F.percentile(v, F.array(*[F.lit(p) for p in QUANTILES]))
    else:
        q = F.percentile_approx(v, F.array(*[F.lit(p) for p in QUANTILES]), approx_accuracy)
    return [q.alias("q"), *out]


def value_ranks(df: DataFrame, keys: Sequence[str], value: str = "metrics_value", buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Each distinct non-NULL ``value`` per ``keys`` group with its rank range.

    Rows: ``keys``, ``_v`` (the value), ``_n`` (its count), ``_end`` (values
    at most ``_v``; the value holds 0-based ranks ``_end - _n`` up to
    ``_end``) and ``_total`` (non-NULL values in the group). No task holds a
    whole group: values are reduced to (value, count) pairs, cut into
    value-range buckets at approximate quantiles, and written once to the
    checkpoint folder so that bucket ids stay fixed if a stage is
    recomputed. A running count inside each bucket plus the sizes of the
    buckets below it gives the rank range. A value shared by many rows is one
    row from the first step on.
    """
    from penscore.sources.stores import materialize

    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    keys = list(keys)
    vals = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast(DoubleType()).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    fracs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = vals.groupBy(*keys).agg(F.percentile_approx("_v", fracs, 10_000).alias("_b"))
    bucket = F.size(F.filter(F.col("_b"), lambda x: x < F.col("_v")))
    staged = materialize(
        vals.join(bounds, keys).select(*keys, "_v", "_n", bucket.alias("_bucket")), "value_rank_buckets"
    )

    within = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = staged.select(*keys, "_bucket", "_v", "_n", F.sum("_n").over(within).alias("_upto"))
    sizes = staged.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_bn"))
    below = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bn").over(below), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias("_total"),
    )
    return ranked.join(offsets, [*keys, "_bucket"]).select(
        *keys, "_v", "_n", (F.col("_off") + F.col("_upto")).alias("_end"), "_total"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "metrics_value",
    probs: Sequence[float] = QUANTILES,
    buckets: int = QUANTILE_BUCKETS,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group, as Spark's ``percentile``.

    Returns ``keys`` and ``q`` (an array in ``probs`` order), interpolated
    linearly at p * (n - 1); NULL values are skipped and a group with no
    value has no row. Ranks come from ``value_ranks``, so no task holds a
    whole group; a conditional ``max`` (combined map-side) picks the values
    at the needed ranks.
    """
    keys = list(keys)
    located = value_ranks(df, keys, value, buckets)
    end = F.col("_end")
    start = end - F.col("_n")

    def position(p: float) -> Column:
        return F.lit(float(p)) * (F.col("_total") - 1).cast(DoubleType())

    picks = []
    for i, p in enumerate(probs):
        for side, r in (("lo", F.floor(position(p))), ("hi", F.ceil(position(p)))):
            picks.append(F.max(F.when((start <= r) & (r < end), F.col("_v"))).alias(f"_{side}{i}"))
    found = located.groupBy(*keys).agg(F.max("_total").alias("_total"), *picks)
    q = []
    for i, p in enumerate(probs):
        pos, v_lo, v_hi = position(p), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lo, hi = F.floor(pos), F.ceil(pos)
        q.append(F.when((lo == hi) | (v_lo == v_hi), v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi))
    return found.select(*keys, F.array(*q).alias("q"))


def finish_summary(agg: DataFrame, names: Mapping[int, str] | None = None, threshold: float = BAN_THRESHOLD, with_name: bool = True) -> DataFrame:
    std_mean, mean_std = finite_or_null("std_mean"), finite_or_null("mean_std")
    cols = [c for c in agg.columns if c not in ("metrics_id", "q", "std_mean", "mean_std")]
    out = [F.col("metrics_id").cast(IntegerType()).alias("metrics_id"), *cols]
    if with_name:
        out.append(_name_column(names).alias("metrics_name"))
    out += [
        finite_or_null(F.col("q")[0]).alias("median"),
        finite_or_null(F.col("q")[1]).alias("q20"),
        finite_or_null(F.col("q")[2]).alias("q80"),
    ]
    if with_name:
        out.append(F.lit(threshold).cast(DoubleType()).alias("ban_threshold"))
    out += [
        mean_std.alias("mean_std"),
        std_mean.alias("std_mean"),
        finite_or_null(F.try_divide(std_mean, mean_std)).alias("signal2noise_ratio"),
    ]
    return agg.select(*out)


def metric_summary(
    scores: DataFrame,
    min_obs_count: int = DEFAULT_MIN_OBS_COUNT,
    names: Mapping[int, str] | None = None,
    threshold: float = BAN_THRESHOLD,
    approx_accuracy: int | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """One summary row per metric (and per ``group`` column) that has writers.

    Quantiles are exact (``exact_quantiles``: linear interpolation at
    p * (n - 1), computed without holding a metric's scores in one task).
    With ``approx_accuracy`` they come from ``percentile_approx`` (rank
    error about 1 / accuracy) instead. ``scores`` must come from
    ``writer_scores(..., keep_std=True)``.
    """
    if "metrics_value_std" not in scores.columns:
        raise ValueError("scores need metrics_value_std; use writer_scores(keep_std=True)")
    keys = ["metrics_id", *group]
    if approx_accuracy is not None:
        agg = scores.groupBy(*keys).agg(*summary_aggregates(min_obs_count, approx_accuracy))
    else:
        from penscore.sources.stores import materialize

        # Both branches read the scores; write them once so the scoring plan
        # runs once and a lost executor re-reads files.
        base = materialize(
            scores.select(*keys, "metrics_value", "observation_count", "metrics_value_std"), "summary_scores"
        )
        spread = base.groupBy(*keys).agg(*summary_aggregates(min_obs_count, with_quantiles=False))
        agg = spread.join(exact_quantiles(base, keys), keys, "left")
    return finish_summary(agg, names, threshold)


def population_share(scores: DataFrame) -> DataFrame:
    """Replace ``top_quantile`` by the writer's share of the metric's population.

    The share is the fraction of the metric's non-NULL scores that are at most
    the writer's own (a cumulative distribution); NULL scores get NULL. Ranks
    come from ``value_ranks``, so no task holds a metric's whole population.
    """
    share = value_ranks(scores, ["metrics_id"]).select(
        F.col("metrics_id").alias("_mid"),
        F.col("_v").alias("_value"),
        (F.col("_end") / F.col("_total")).alias("_share"),
    )
    same = (F.col("metrics_id") == F.col("_mid")) & (F.col("metrics_value").cast(DoubleType()) == F.col("_value"))
    out = scores.join(share, same, "left").drop("_mid", "_value")
    return out.withColumn("top_quantile", F.col("_share").cast(DoubleType())).drop("_share")
