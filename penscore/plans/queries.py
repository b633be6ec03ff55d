"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file per operational table. Queries that
store results write to fresh folders below the session's shared checkpoint
folder and leave the input tables untouched: the stored history and
summaries of ``tables_dir`` act as the stores' starting state.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from penscore.functions.columns import ts_lit
from penscore.operators import history as H
from penscore.operators import observations as O
from penscore.operators import replay as R
from penscore.operators.asof import scores_at
from penscore.operators.scoring import metric_summary as _metric_summary
from penscore.operators.scoring import population_share
from penscore.operators.scoring import writer_scores as _writer_scores
from penscore.plans import jobs
from penscore.session import apply_job_conf, scratch_path
from penscore.sources.current import CurrentScores
from penscore.sources.references import SCORING_LOOKUPS, missing_references
from penscore.sources.schemas import SOURCE_TABLES
from penscore.sources.stores import HistoryStore, SummaryStore, materialize
from penscore.sources.tables import Tables, load_report
from penscore.spec import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    FINE_RATE,
    HISTORY_COLUMNS,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
    SCORE_COLUMNS,
    SUMMARY_COLUMNS,
)

DATE_START = datetime(2018, 1, 1)
REFRESH_START = datetime(2017, 1, 1)
END_DATE = datetime(2024, 7, 1)
SCORE_AS_OF = datetime(2024, 1, 1)
HISTORY_AS_OF = datetime(2022, 7, 1)
RUN_TIME = datetime(2025, 3, 1)
RESUME_STOP = datetime(2023, 1, 1)
MIN_OBS = 50
# Column prefixes of each metric in tables with one row per writer or order.
SCORE_PREFIXES = {
    CUSTOMER_RATING: "rating",
    REASSIGN_RATE: "reassign",
    CANCEL_RATE: "cancel",
    PLAGIARISM_RATE: "plagiarism",
    FINE_RATE: "fine",
}


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_job_conf(spark)
    return Tables(spark, tables_dir)


def _stores(spark: SparkSession, t: Tables, purpose: str) -> tuple[HistoryStore, SummaryStore]:
    root = scratch_path(spark, purpose)
    return (
        HistoryStore(spark, f"{root}/score_history", base=t.path("score_history")),
        SummaryStore(spark, f"{root}/metric_summaries", base=t.path("metric_summaries")),
    )


# --- observations ----------------------------------------------------------


def obs_cancel_rate(spark, tables_dir):
    return O.cancel_rate(_tables(spark, tables_dir), DATE_START)


def obs_cancel_rate_bounded(spark, tables_dir):
    return O.cancel_rate(_tables(spark, tables_dir), DATE_START, END_DATE)


def obs_customer_rating(spark, tables_dir):
    return O.customer_rating(_tables(spark, tables_dir), DATE_START)


def obs_customer_rating_bounded(spark, tables_dir):
    return O.customer_rating(_tables(spark, tables_dir), DATE_START, END_DATE)


def obs_customer_rating_selected(spark, tables_dir):
    """Ratings of a caller's writer list; here every user id divisible by 3."""
    t = _tables(spark, tables_dir)
    selected = t["users"].where(F.col("user_id") % 3 == 0).select("user_id")
    return O.customer_rating(t, DATE_START, writer_ids=selected)


def obs_reassign_rate(spark, tables_dir):
    return O.reassign_rate(_tables(spark, tables_dir), DATE_START)


def obs_reassign_rate_bounded(spark, tables_dir):
    return O.reassign_rate(_tables(spark, tables_dir), DATE_START, END_DATE)


def obs_plagiarism_rate(spark, tables_dir):
    return O.plagiarism_rate(_tables(spark, tables_dir), DATE_START)


def obs_plagiarism_rate_bounded(spark, tables_dir):
    return O.plagiarism_rate(_tables(spark, tables_dir), DATE_START, END_DATE)


def obs_fine_rate(spark, tables_dir):
    return O.fine_rate(_tables(spark, tables_dir), DATE_START)


def obs_fine_rate_bounded(spark, tables_dir):
    return O.fine_rate(_tables(spark, tables_dir), DATE_START, END_DATE)


def obs_fine_rate_by_writer(spark, tables_dir):
    return O.fine_rate(_tables(spark, tables_dir), DATE_START, grain="order_writer")


def all_observations(spark, tables_dir):
    return O.all_observations(_tables(spark, tables_dir), DATE_START)


def eligible_rating_receivers(spark, tables_dir):
    return O.eligible_rating_receivers(_tables(spark, tables_dir))


def latest_rating_per_order_writer(spark, tables_dir):
    return O.latest_rating_per_order_writer(_tables(spark, tables_dir)["ratings"])


def order_fine_totals(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return O.order_fine_totals(O.fines(t))


def complete_revisions(spark, tables_dir):
    return O.complete_revisions(_tables(spark, tables_dir))


def reassignments_by_reason(spark, tables_dir):
    return O.reassignments_by_reason(O.counted_reassignments(_tables(spark, tables_dir), DATE_START))


# --- scores and summaries --------------------------------------------------


def _all_scores(spark, tables_dir, keep_std=False):
    obs = O.all_observations(_tables(spark, tables_dir), DATE_START)
    return _writer_scores(obs, keep_std=keep_std)


def writer_scores(spark, tables_dir):
    return _all_scores(spark, tables_dir)


def cancel_rate_writer_scores(spark, tables_dir):
    obs = O.cancel_rate(_tables(spark, tables_dir), DATE_START)
    return _writer_scores(obs, CANCEL_RATE).select(*SCORE_COLUMNS)


def metric_summary(spark, tables_dir):
    return _metric_summary(_all_scores(spark, tables_dir, keep_std=True), MIN_OBS)


def approx_metric_summary(spark, tables_dir):
    """Quantiles from ``percentile_approx`` (accuracy 10000: rank error about 0.01%)."""
    return _metric_summary(_all_scores(spark, tables_dir, keep_std=True), MIN_OBS, approx_accuracy=10_000)


def scores_at_time(spark, tables_dir):
    obs = O.all_observations(_tables(spark, tables_dir), DATE_START)
    s = R.scores_at_time(obs, SCORE_AS_OF)
    return s.select("metrics_id", "writer_id", "as_of", *[c for c in SCORE_COLUMNS if c not in ("metrics_id", "writer_id")])


def metric_summary_at_time(spark, tables_dir):
    obs = O.all_observations(_tables(spark, tables_dir), DATE_START)
    s = R.scores_at_time(obs, SCORE_AS_OF)
    out = _metric_summary(s, MIN_OBS, group=("as_of",))
    return out.select("metrics_id", "as_of", *SUMMARY_COLUMNS[1:])


def writer_scorecard(spark, tables_dir):
    """One wide row per writer: value, count and error of each metric side by side."""
    s = _all_scores(spark, tables_dir)
    aggs = []
    for mid, pre in SCORE_PREFIXES.items():
        on = F.col("metrics_id") == mid
        aggs += [
            F.max(F.when(on, F.col("metrics_value"))).alias(f"{pre}_value"),
            F.max(F.when(on, F.col("observation_count"))).cast(LongType()).alias(f"{pre}_count"),
            F.max(F.when(on, F.col("std_error"))).alias(f"{pre}_std_error"),
        ]
    aggs.append(F.max("date_observation").alias("last_observation"))
    return s.groupBy("writer_id").agg(*aggs)


def fine_rate_writer_scores_by_writer(spark, tables_dir):
    obs = O.fine_rate(_tables(spark, tables_dir), DATE_START, grain="order_writer")
    s = _writer_scores(obs, FINE_RATE, extra=[F.sum("total_fine_usd").alias("total_fine_usd")])
    return s.select(*SCORE_COLUMNS, "total_fine_usd")


def writer_top_quantile(spark, tables_dir):
    """Each score with its writer's place in the metric's population."""
    return population_share(_all_scores(spark, tables_dir)).select(*SCORE_COLUMNS)


# --- replay ----------------------------------------------------------------


def _obs(spark, tables_dir):
    """All observations, materialized once: every replay reads them in several branches."""
    return materialize(O.all_observations(_tables(spark, tables_dir), DATE_START), "observations")


def replay_bounds(spark, tables_dir):
    return R.replay_bounds(O.all_observations(_tables(spark, tables_dir), DATE_START), R.HOUR)


def replay_cutoffs(spark, tables_dir):
    return R.cutoffs(_obs(spark, tables_dir), R.HOUR)


def observation_buckets(spark, tables_dir):
    b = R.bucket_observations(_obs(spark, tables_dir), R.HOUR)
    return b.select("metrics_id", "order_id", "writer_id", "date_observation", "metrics_value", "k")


_REPLAY_COLUMNS = ("metrics_id", "writer_id", "k", "as_of", "metrics_value", "observation_count", "std_error", "date_observation", "top_quantile")


def scores_as_of(spark, tables_dir):
    return R.scores_as_of(_obs(spark, tables_dir), R.HOUR).select(*_REPLAY_COLUMNS)


def scores_as_of_tail(spark, tables_dir):
    return R.scores_as_of(_obs(spark, tables_dir), R.HOUR, include_tail=True).select(*_REPLAY_COLUMNS)


def daily_scores_as_of(spark, tables_dir):
    return R.scores_as_of(_obs(spark, tables_dir), R.DAY).select(*_REPLAY_COLUMNS)


def final_snapshot_summary(spark, tables_dir):
    s = R.final_cutoff_scores(_obs(spark, tables_dir), R.HOUR)
    out = _metric_summary(s, MIN_OBS, group=("as_of",))
    return out.select("metrics_id", "metrics_name", "as_of", *SUMMARY_COLUMNS[2:])


def replay_change_history(spark, tables_dir):
    s = R.scores_as_of(_obs(spark, tables_dir), R.HOUR).select(*_REPLAY_COLUMNS)
    return H.fold_changes(s, None, order="k")


# --- stored history --------------------------------------------------------


def latest_scores(spark, tables_dir):
    return H.latest_scores(_tables(spark, tables_dir)["score_history"])


def history_at_time(spark, tables_dir):
    return H.latest_scores(_tables(spark, tables_dir)["score_history"], as_of=HISTORY_AS_OF)


def history_writer_counts(spark, tables_dir):
    hist = _tables(spark, tables_dir)["score_history"]
    counts = hist.groupBy("metrics_id").agg(
        F.countDistinct("writer_id").cast(LongType()).alias("writers"),
        F.count(F.lit(1)).cast(LongType()).alias("rows"),
        F.max("date_observation").alias("latest_observation"),
    )
    current = H.latest_scores(hist).groupBy("metrics_id").agg(F.avg("metrics_value").alias("current_mean"))
    return counts.join(current, "metrics_id", "left")


def _changes(spark, tables_dir):
    t = _tables(spark, tables_dir)
    new = _writer_scores(O.all_observations(t, DATE_START))
    return new, H.latest_scores(t["score_history"]), t


def changed_scores(spark, tables_dir):
    new, stored, _ = _changes(spark, tables_dir)
    return H.changed_scores(new, stored)


def score_change_flags(spark, tables_dir):
    new, stored, _ = _changes(spark, tables_dir)
    f = H.change_flags(new, stored)
    return f.select("metrics_id", "writer_id", "is_new", "count_changed", "value_changed", "std_error_changed", "top_quantile_changed", "append")


def new_writers(spark, tables_dir):
    new, _, t = _changes(spark, tables_dir)
    return H.new_writers(new, t["score_history"])


def history_append(spark, tables_dir):
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "history_append")
    jobs.refresh(t, hist, sums, date_start=DATE_START, min_obs_count=MIN_OBS)
    return hist.read().select(*HISTORY_COLUMNS)


def summary_upsert(spark, tables_dir):
    t = _tables(spark, tables_dir)
    _, sums = _stores(spark, t, "summary_upsert")
    new = _metric_summary(_writer_scores(O.all_observations(t, DATE_START), keep_std=True), MIN_OBS)
    return sums.upsert(new)


def _refresh_one(spark, tables_dir, metric, min_obs, purpose):
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, purpose)
    out = jobs.refresh(t, hist, sums, metrics=(metric,), date_start=REFRESH_START, min_obs_count=min_obs)
    return out.select(*HISTORY_COLUMNS)


def cancel_rate_refresh(spark, tables_dir):
    return _refresh_one(spark, tables_dir, CANCEL_RATE, 10, "cancel_rate_refresh")


def customer_rating_refresh(spark, tables_dir):
    return _refresh_one(spark, tables_dir, CUSTOMER_RATING, 50, "customer_rating_refresh")


def reassign_rate_refresh(spark, tables_dir):
    return _refresh_one(spark, tables_dir, REASSIGN_RATE, 20, "reassign_rate_refresh")


def plagiarism_rate_refresh(spark, tables_dir):
    return _refresh_one(spark, tables_dir, PLAGIARISM_RATE, 50, "plagiarism_rate_refresh")


def fine_rate_refresh(spark, tables_dir):
    return _refresh_one(spark, tables_dir, FINE_RATE, 50, "fine_rate_refresh")


def refresh_all_metrics(spark, tables_dir):
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "refresh_all_metrics")
    return jobs.refresh(t, hist, sums, date_start=DATE_START, min_obs_count=MIN_OBS, as_of=RUN_TIME)


def history_reconciliation(spark, tables_dir):
    """Every stored score recomputed as of its own date, and whether it still agrees."""
    t = _tables(spark, tables_dir)
    return H.reconcile(t["score_history"], O.all_observations(t, DATE_START))


def order_writer_features(spark, tables_dir):
    """Every order with its writer's scores as they stood when it was placed.

    Features for models that predict how orders end: the order's own observations
    are left out, even if they are dated before it.
    """
    t = _tables(spark, tables_dir)
    orders = t["work_orders"].select("order_id", "writer_id", "order_date")
    # Only orders with a writer and a date have scores.
    placed = F.col("order_id").isNotNull() & F.col("writer_id").isNotNull() & F.col("order_date").isNotNull()
    moments = orders.where(placed).withColumn("at", F.col("order_date"))
    scored = scores_at(moments, _obs(spark, tables_dir), own_order="order_id", metrics=SCORE_PREFIXES)
    features = [f"{prefix}_{name}" for prefix in SCORE_PREFIXES.values() for name in ("value", "count", "std_error")]
    return scored.select(*orders.columns, *features).unionByName(orders.where(~placed), allowMissingColumns=True)


def dangling_references(spark, tables_dir):
    """Values that the scoring jobs look up in another table and don't find there."""
    return missing_references(_tables(spark, tables_dir), SCORING_LOOKUPS)


def backfill_all_metrics(spark, tables_dir):
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "backfill_all_metrics")
    return jobs.backfill(t, hist, sums, date_start=DATE_START, period=R.HOUR, min_obs_count=MIN_OBS)


def refresh_at_time(spark, tables_dir):
    """A refresh as it would have run at ``SCORE_AS_OF``: later observations don't count."""
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "refresh_at_time")
    return jobs.refresh(t, hist, sums, date_start=DATE_START, min_obs_count=MIN_OBS, as_of=SCORE_AS_OF, before=SCORE_AS_OF)


def current_scores_table(spark, tables_dir):
    """The table of current scores after two refreshes that keep it in step with the history."""
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "current_scores_table")
    current = CurrentScores(hist, f"{hist.path}_current")
    for as_of, before in ((SCORE_AS_OF, SCORE_AS_OF), (RUN_TIME, None)):
        jobs.refresh(t, hist, sums, date_start=DATE_START, min_obs_count=MIN_OBS, as_of=as_of, before=before, current=current)
    return current.read()


def daily_backfill(spark, tables_dir):
    """The backfill on a daily grid, for histories where hourly cutoffs are too many."""
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "daily_backfill")
    return jobs.backfill(t, hist, sums, date_start=DATE_START, period=R.DAY, min_obs_count=MIN_OBS)


def backfill_resume(spark, tables_dir):
    """A backfill stopped before ``RESUME_STOP`` and resumed: all rows both runs appended."""
    t = _tables(spark, tables_dir)
    hist, sums = _stores(spark, t, "backfill_resume")
    jobs.backfill(t, hist, sums, date_start=DATE_START, period=R.HOUR, min_obs_count=MIN_OBS, until=RESUME_STOP)
    jobs.backfill(t, hist, sums, date_start=DATE_START, period=R.HOUR, min_obs_count=MIN_OBS)
    return hist.appended().select(*HISTORY_COLUMNS, "as_of")


def load_operational_tables(spark, tables_dir):
    return load_report(_tables(spark, tables_dir), SOURCE_TABLES)
