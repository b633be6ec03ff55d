"""Metric definitions, domain codes and output schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Metric ids and the names stored in the summary table.
CUSTOMER_RATING = 1
REASSIGN_RATE = 2
CANCEL_RATE = 3
PLAGIARISM_RATE = 4
FINE_RATE = 5

METRIC_NAMES = {
    CUSTOMER_RATING: "customer rating metric",
    REASSIGN_RATE: "reassign rate metric",
    CANCEL_RATE: "cancel rating metric",
    PLAGIARISM_RATE: "plag rate metric",
    FINE_RATE: "fine rate metric",
}

# Every built-in metric bans at the same threshold; it is stored, never applied.
BAN_THRESHOLD = 1.0
# Until a per-writer value is supplied, every score carries this top quantile.
DEFAULT_TOP_QUANTILE = 0.8
# Minimum observations for a writer to enter the signal and noise statistics.
DEFAULT_MIN_OBS_COUNT = 20
BACKFILL_MIN_OBS_COUNT = 50

DEFAULT_DATE_START = datetime(2018, 1, 1)


@dataclass(frozen=True)
class Rules:
    """Operational codes that decide which orders, users and fines count."""

    closed_states: tuple[int, ...] = (3, 4, 5, 6)
    completed_state: int = 3
    in_progress_state: int = 2
    excluded_site: int = 31
    writer_user_type: int = 2
    excluded_role: int = 20
    done_transaction_state: int = 2
    fine_transaction_type: int = 9
    words_per_page: int = 255
    # Minimum share of the ordered words, as the exact fraction 19/20.
    min_completeness_num: int = 19
    min_completeness_den: int = 20
    plagiarism_percent: float = 10.0


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class MetricSpec:
    """A metric: an id, a stored name, a ban threshold and an extractor.

    ``extract(tables, date_start, end_date)`` returns observations with at least
    ``order_id, writer_id, date_observation, metrics_value``. Any DataFrame with
    those columns gets scoring, replay and storage.
    ``top_quantile`` is a constant, or maps the writer scores to scores that carry a
    value for each writer.
    """

    metrics_id: int
    name: str
    extract: Callable[..., DataFrame]
    threshold: float = BAN_THRESHOLD
    top_quantile: float | Callable[[DataFrame], DataFrame] | None = field(default=None)


OBSERVATION_COLUMNS = ("order_id", "writer_id", "date_observation", "metrics_value")

OBSERVATION_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("writer_id", LongType()),
        StructField("date_observation", TimestampNTZType()),
        StructField("metrics_value", DoubleType()),
    ]
)

ALL_OBSERVATIONS_SCHEMA = StructType(
    [
        StructField("metrics_id", IntegerType()),
        *OBSERVATION_SCHEMA.fields,
        StructField("reason", StringType()),
        StructField("writer_total", DecimalType(18, 2)),
        StructField("total_fine_usd", DecimalType(28, 2)),
    ]
)

SCORE_COLUMNS = (
    "metrics_id",
    "writer_id",
    "metrics_value",
    "observation_count",
    "std_error",
    "date_observation",
    "top_quantile",
)

HISTORY_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("writer_id", LongType()),
        StructField("metrics_id", IntegerType()),
        StructField("metrics_value", DoubleType()),
        StructField("top_quantile", DoubleType()),
        StructField("observation_count", LongType()),
        StructField("std_error", DoubleType()),
        StructField("date_observation", TimestampNTZType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)

SUMMARY_SCHEMA = StructType(
    [
        StructField("metrics_id", IntegerType(), False),
        StructField("metrics_name", StringType()),
        StructField("median", DoubleType()),
        StructField("q20", DoubleType()),
        StructField("q80", DoubleType()),
        StructField("ban_threshold", DoubleType()),
        StructField("mean_std", DoubleType()),
        StructField("std_mean", DoubleType()),
        StructField("signal2noise_ratio", DoubleType()),
    ]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)
