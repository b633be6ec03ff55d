"""Scores as they stood at given moments, one moment for each asked row.

Observations and moments are merged in one pass along a writer's time. The time is cut
into stretches: running sums go through one stretch at a time, and the totals of the
stretches before are added. So a writer with a tenth of all rows is never sorted as a
whole.

Sums of values and squares are kept rather than means, so single observations can be
taken out again. Values are shifted by the metric's middle value first, which keeps the
squares small.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penscore.functions.columns import finite_or_null, micros_between, period_micros, safe_std_error, ts_lit

STRETCH = timedelta(days=91)


def _stretch(at: Column, length: timedelta) -> Column:
    return F.floor(micros_between(ts_lit("1970-01-01 00:00:00"), at) / F.lit(period_micros(length)))


def _sums(metric: int | None) -> dict[str, Column]:
    """Aggregates of observations, of one metric or of all. Rows that are moments add nothing."""
    def of(c: Column) -> Column:
        return c if metric is None else F.when(F.col("_metric") == metric, c)

    d = F.col("_d")
    return {
        "n": F.count(of(d)), "s1": F.sum(of(d)), "s2": F.sum(of(d * d)), "orders": F.count(of(F.col("_ordered"))),
        "seen": F.count(of(F.col("_seen"))), "last": F.max(of(F.col("_seen"))),
    }


def scores_at(
    moments: DataFrame, obs: DataFrame, inclusive: bool = False, own_order: str | None = None,
    stretch: timedelta = STRETCH, metrics: Mapping[int, str] | None = None,
) -> DataFrame:
    """Add the score of each row's writer and metric as it stood at the row's ``at``.

    ``moments`` has metrics_id, writer_id, at and any columns of its own. Observations
    dated before ``at`` count (with ``inclusive`` also those dated at it), and none
    without a date. ``own_order`` names a column with an order whose observations
    are left out. Adds score_value, score_count, score_std_error and score_date (the
    latest observation, own orders included); all are NULL without observations.

    With ``metrics``, each row gets its writer's scores on all these metrics and needs no
    metrics_id. They are named by each metric's prefix in ``metrics``, instead of score.
    """
    keys = ["metrics_id", "writer_id"] if metrics is None else ["writer_id"]
    prefixes = {"score": None} if metrics is None else {prefix: metric for metric, prefix in metrics.items()}
    sums = [_together(_sums(metric)).alias(prefix) for prefix, metric in prefixes.items()]

    # One row per metric.
    middle = obs.groupBy("metrics_id").agg(F.percentile_approx(finite_or_null("metrics_value"), 0.5, 100).alias("_shift"))
    seen = obs.where("writer_id is not null and date_observation is not null").join(F.broadcast(middle), "metrics_id")
    terms = seen.select(
        *keys, F.col("metrics_id").alias("_metric"), "order_id", F.col("date_observation").alias("_at"),
        F.col("date_observation").alias("_seen"), (finite_or_null("metrics_value") - F.col("_shift")).alias("_d"),
        F.when(F.col("order_id").isNotNull(), True).alias("_ordered"),
    )

    asked = moments.select(*keys, F.col("at").alias("_at"), F.struct(*moments.columns).alias("_row"))
    if own_order is not None:
        # Sums of the own order's observations travel with each moment.
        own = [*keys, "_at", "order_id"]
        asked = asked.withColumn("order_id", F.col("_row")[own_order])
        before = (F.col("_seen") <= F.col("_at")) if inclusive else (F.col("_seen") < F.col("_at"))
        mine = asked.where("order_id is not null").select(*own).repartition(*keys, "order_id").distinct()
        mine = mine.join(terms.drop("_at"), [*keys, "order_id"]).where(before).groupBy(*own).agg(*sums)
        asked = asked.join(mine.select(*own, F.struct(*prefixes).alias("_own")), own, "left").drop("order_id")
    both = terms.drop("order_id").withColumn("_asked", F.lit(1)).unionByName(
        asked.withColumn("_asked", F.lit(2 if inclusive else 0)), allowMissingColumns=True
    ).withColumn("_stretch", _stretch(F.col("_at"), stretch))
    run = Window.partitionBy(*keys, "_stretch").orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    inside = both.select(*keys, "_stretch", "_row", *(["_own"] if own_order is not None else []), *[
        _together({name: c.over(run) for name, c in _sums(metric).items()}).alias(f"_{prefix}") for prefix, metric in prefixes.items()
    ]).where("_row is not null")

    # Totals of all stretches before each one that holds observations or moments.
    marks = moments.select(*keys, F.col("at").alias("_at"))
    totals = terms.drop("order_id").unionByName(marks, allowMissingColumns=True).groupBy(*keys, _stretch(F.col("_at"), stretch).alias("_stretch"))
    totals = totals.agg(*sums)
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, "_stretch", F.struct(*[
        _together({name: (F.max if name == "last" else F.sum)(F.col(prefix)[name]).over(before) for name in _sums(None)}).alias(prefix)
        for prefix in prefixes
    ]).alias("_before"))
    found = inside.join(earlier, [*keys, "_stretch"], "left")
    if metrics is None:
        found = found.join(F.broadcast(middle.withColumnRenamed("_shift", "_score_shift")), "metrics_id", "left")
    else:
        shifts = [F.max(F.when(F.col("metrics_id") == metric, F.col("_shift"))).alias(f"_{prefix}_shift") for prefix, metric in prefixes.items()]
        found = found.crossJoin(F.broadcast(middle.agg(*shifts)))
    # One expression for all metrics: written out for each, it is too long for the JVM to compile.
    parts = F.array(*[
        F.struct(
            F.col(f"_{prefix}").alias("inside"), F.col("_before")[prefix].alias("before"), F.col(f"_{prefix}_shift").alias("shift"),
            *([F.col("_own")[prefix].alias("own")] if own_order is not None else []),
        )
        for prefix in prefixes
    ])
    scores = F.transform(F.transform(parts, lambda part: _total(part, own_order is not None)), _score)
    found = found.select("_row", scores.alias("_scores"))
    return found.select("_row.*", *[
        F.col("_scores")[k][name].alias(f"{prefix}_{name}") for k, prefix in enumerate(prefixes) for name in ("value", "count", "std_error", "date")
    ])


def _together(columns: dict[str, Column]) -> Column:
    return F.struct(*[c.alias(name) for name, c in columns.items()])


def _total(part: Column, without_own: bool) -> Column:
    """A score's sums: those inside a stretch and before it, without the own order's."""
    def total(name: str) -> Column:
        everything = F.coalesce(part["inside"][name], F.lit(0)) + F.coalesce(part["before"][name], F.lit(0))
        return everything - F.coalesce(part["own"][name], F.lit(0)) if without_own else everything

    sums = {name: total(name) for name in ("n", "s1", "s2", "orders", "seen")}
    return _together(sums | {"last": F.greatest(part["inside"]["last"], part["before"]["last"]), "shift": F.coalesce(part["shift"], F.lit(0.0))})


def _score(total: Column) -> Column:
    n, s1, orders, some = total["n"], total["s1"], total["orders"], total["seen"] > 0
    squares = F.greatest(total["s2"] - s1 * s1 / n, F.lit(0.0))
    deviation = F.when(n > 1, F.sqrt(squares / (n - 1)))
    return _together({
        "value": F.when(n > 0, total["shift"] + s1 / n), "count": F.when(some, orders),
        "std_error": F.when(some, safe_std_error(deviation, orders)), "date": F.when(some, total["last"]),
    })
