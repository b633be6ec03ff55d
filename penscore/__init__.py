"""Writer quality scoring on Spark.

Turns the operational tables of a writing marketplace into per-event
observations for five quality metrics, scores every writer (mean, count,
standard error), summarises each metric's population (quantiles and a
signal-to-noise ratio), replays history as point-in-time snapshots, and keeps
a change-only history of scores plus one summary row per metric.
"""

__version__ = "0.1.0"
