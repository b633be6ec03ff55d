"""Top quantiles among all writers at every cutoff, and the streamed change fold."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from penscore.operators import history as H
from penscore.operators.replay import replay_bounds, scores_as_of
from tests.helpers import at


def made_up(seed: int, orders: int = 160, hours: int = 40) -> list[tuple]:
    """Made-up observations of 12 writers."""
    draw = random.Random(seed)
    return [
        (7, k, draw.randrange(12), at("00:00") + timedelta(minutes=draw.randrange(60 * hours)), float(draw.random() < 0.4))
        for k in range(orders)
    ]


def test_fold_measures_drift_from_the_last_kept_row_in_long_runs(spark):
    """One writer whose count never moves: 100,000 rows, each a little higher than the one before."""
    n, rise = 100_000, 4e-6
    rows = spark.range(n).select(
        F.lit(1).alias("metrics_id"), F.lit(5).cast("long").alias("writer_id"), (F.col("id") + 1).alias("k"),
        (1 + F.col("id") * rise).alias("metrics_value"), F.lit(0).cast("long").alias("observation_count"),
        F.lit(None).cast("double").alias("std_error"), F.lit(0.8).alias("top_quantile"),
    )
    found = sorted(r.k for r in H.fold_changes(rows).collect())
    want, last = [1], 1.0
    for k in range(n):
        value = 1 + k * rise
        if abs(last - value) > 1e-8 + 1e-5 * abs(value):
            want.append(k + 1)
            last = value
    assert found == want
