"""End-to-end scoring jobs: one-shot refresh and hourly backfill.

Both jobs write the history first and the summaries second, and any write
error fails the run. Scores that feed both writes are checkpointed once to
the shared checkpoint folder, which also cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from penscore.functions.columns import micros_between, period_micros, ts_lit
from penscore.operators import history as H
from penscore.operators.observations import all_observations
from penscore.operators.peers import PeerTiers
from penscore.operators.replay import (
    HOUR,
    KNOWN_MOMENTS,
    bucket_observations,
    continued_scores,
    cutoff_time,
    final_cutoff_scores,
    replay_bounds,
    scores_as_of,
    scores_of_moments,
)
from penscore.operators.scoring import metric_summary, require_observation_columns, writer_scores
from penscore.sources.current import CurrentScores
from penscore.sources.stores import HistoryStore, SummaryStore, materialize
from penscore.sources.tables import Tables
from penscore.spec import (
    BAN_THRESHOLD,
    BACKFILL_MIN_OBS_COUNT,
    CANCEL_RATE,
    CUSTOMER_RATING,
    DEFAULT_DATE_START,
    FINE_RATE,
    HISTORY_COLUMNS,
    OBSERVATION_COLUMNS,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
    SCORE_COLUMNS,
)

ALL_METRICS = (CUSTOMER_RATING, REASSIGN_RATE, CANCEL_RATE, PLAGIARISM_RATE, FINE_RATE)
# Observations that no cutoff has counted yet.
WAITING = "metrics_id int, order_id long, writer_id long, date_observation timestamp_ntz, metrics_value double"


def number_new_rows(rows: DataFrame, base: int, by_cutoff: bool = False) -> DataFrame:
    """Ids above ``base`` in (metric, [cutoff,] writer) order, assigned in parallel."""
    return H.assign_ids(rows, base, key=["metrics_id", "k"] if by_cutoff else ["metrics_id"], order=["writer_id"])


def min_obs_column(min_obs_count: int | Mapping[int, int]) -> int | Column:
    if not isinstance(min_obs_count, Mapping):
        return int(min_obs_count)
    expr = F.lit(BACKFILL_MIN_OBS_COUNT)
    for mid, n in min_obs_count.items():
        expr = F.when(F.col("metrics_id") == mid, F.lit(int(n))).otherwise(expr)
    return expr


def store_scores(
    scores: DataFrame,
    history: HistoryStore,
    summaries: SummaryStore,
    min_obs_count: int | Mapping[int, int] = BACKFILL_MIN_OBS_COUNT,
    as_of: datetime | None = None,
    names: Mapping[int, str] | None = None,
    threshold: float = BAN_THRESHOLD,
    current: CurrentScores | None = None,
) -> DataFrame:
    """Append changed scores to the history, then upsert each metric's summary.

    ``scores`` must carry ``metrics_value_std`` (``writer_scores(keep_std=True)``).
    With ``current``, the stored scores are read from that table instead of the
    history, and the table is brought up to date. Returns the appended history rows.
    """
    scores = scores.checkpoint(eager=True)
    stored = H.latest_scores(H.of_writers(history.read(), scores)) if current is None else current.read()
    changed = H.changed_scores(scores.select(*SCORE_COLUMNS), stored)
    base = (history if current is None else current).max_id()
    numbered = number_new_rows(changed, base)
    stamp = ts_lit(as_of) if as_of is not None else F.lit(None).cast(TimestampNTZType())
    appended = history.append(numbered.select(*HISTORY_COLUMNS, stamp.alias("as_of")))
    if current is not None:
        current.update()
    summaries.upsert(metric_summary(scores, min_obs_column(min_obs_count), names=names, threshold=threshold))
    return appended


def refresh(
    tables: Tables,
    history: HistoryStore,
    summaries: SummaryStore,
    metrics: Sequence[int] = ALL_METRICS,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    min_obs_count: int | Mapping[int, int] = BACKFILL_MIN_OBS_COUNT,
    as_of: datetime | None = None,
    before: datetime | None = None,
    current: CurrentScores | None = None,
) -> DataFrame:
    """Score the given metrics now and store the results.

    ``as_of`` is stamped on appended rows. With ``before``, only observations
    dated before it count.
    """
    obs = all_observations(tables, date_start, end_date, metrics)
    if before is not None:
        obs = obs.where(F.col("date_observation") < ts_lit(before))
    return store_scores(writer_scores(obs, keep_std=True), history, summaries, min_obs_count, as_of, current=current)


def backfill(
    tables: Tables | None,
    history: HistoryStore,
    summaries: SummaryStore,
    metrics: Sequence[int] = ALL_METRICS,
    date_start: datetime = DEFAULT_DATE_START,
    period: timedelta | int = HOUR,
    min_obs_count: int | Mapping[int, int] = BACKFILL_MIN_OBS_COUNT,
    until: datetime | None = None,
    obs: DataFrame | None = None,
    names: Mapping[int, str] | None = None,
    threshold: float = BAN_THRESHOLD,
    top_quantile: float | PeerTiers | None = None,
    current: CurrentScores | None = None,
) -> DataFrame:
    """Build the change-only history cutoff by cutoff, then store final summaries.

    Each run publishes, together with its rows, where its grid of cutoffs
    started and the last cutoff it finished. The next run goes on from there:
    the grid never moves, and its first cutoff scores every writer on all rows
    seen by then, so rows that arrived late reach the history. One-shot
    refreshes leave this progress alone. ``until`` stops after the cutoffs
    before it (and then leaves the summaries untouched, as a stopped run would).
    With ``PeerTiers`` as top quantile, writers are also stored where only their
    place among the others changed. Returns the rows appended by this run.
    """
    if obs is None:
        obs = all_observations(tables, date_start, None, metrics)
    require_observation_columns(obs)
    # Read by the bounds, the score changes and the final summary.
    obs = materialize(obs, "backfill_observations")
    grid = replay_bounds(obs, period, progress=history.progress())
    if until is not None:
        before = F.floor((micros_between("first_observation", ts_lit(until)) - 1) / F.lit(period_micros(period)))
        grid = grid.withColumn("cutoff_count", F.greatest(F.least("cutoff_count", before), F.lit(0)).cast("long"))
    # One row per metric; fixed here, since the run changes the progress it reads.
    grid = materialize(grid, "backfill_grid")
    seed = H.latest_scores(history.read()) if current is None else current.read()
    ranked = isinstance(top_quantile, PeerTiers)
    scores = scores_as_of(obs, period, top_quantile=None if ranked else top_quantile, bounds=grid)
    if ranked:
        # Read by the population's sweep and by the writers that join it.
        scores = top_quantile.along(materialize(scores, "score_changes"), grid, period)
    # Written once: numbering reads the rows twice.
    kept = materialize(H.fold_changes(scores, seed, order="k"), "kept_scores")
    numbered = number_new_rows(kept, (history if current is None else current).max_id(), by_cutoff=True)
    last = F.greatest("cutoff_count", "finished")
    progress = grid.select(
        "metrics_id", F.col("first_observation").alias("origin"), cutoff_time(last, period).alias("finished_at")
    )
    appended = history.append(numbered.select(*HISTORY_COLUMNS, "as_of"), progress)
    if current is not None:
        current.update()
    if until is None:
        final = final_cutoff_scores(obs, period, grid)
        summaries.upsert(metric_summary(final, min_obs_column(min_obs_count), names=names, threshold=threshold))
    return appended


def backfill_new(
    new: DataFrame,
    history: HistoryStore,
    summaries: SummaryStore,
    period: timedelta | int = HOUR,
    min_obs_count: int | Mapping[int, int] = BACKFILL_MIN_OBS_COUNT,
    names: Mapping[int, str] | None = None,
    threshold: float = BAN_THRESHOLD,
    top_quantile: float | None = None,
) -> DataFrame:
    """The recurring backfill from observations that no earlier run has seen.

    Equals ``backfill`` over all observations, but reads only ``new`` ones. Every run
    leaves, beside its rows, each writer's moments at the last finished cutoff and the
    observations dated after it. The next run starts from these, so its cost follows
    the new rows and the number of writers, not the length of the past. An observation
    must be given once. To continue a history, all of its backfills have to be runs of
    this function; a first run takes all observations.

    Observations that were replaced since can't be taken back: correct them with
    ``backfill`` on a new history. Returns the rows appended by this run.
    """
    require_observation_columns(new)
    columns = ["metrics_id", *OBSERVATION_COLUMNS]
    waiting = history.state("waiting", WAITING)
    seen = materialize(new.where("date_observation is not null").select(*columns).unionByName(waiting), "new_observations")
    grid = materialize(replay_bounds(seen, period, progress=history.progress()), "backfill_grid")
    known = history.state("moments", KNOWN_MOMENTS)
    mine = known.join(grid.select("metrics_id"), "metrics_id", "left_semi")
    scores, moments = continued_scores(seen, mine, grid, period, top_quantile)
    moments = materialize(moments, "writer_moments")
    kept = materialize(H.fold_changes(scores, H.latest_scores(history.read()), order="k"), "kept_scores")
    numbered = number_new_rows(kept, history.max_id(), by_cutoff=True)
    last = F.greatest("cutoff_count", "finished")
    progress = grid.select("metrics_id", F.col("first_observation").alias("origin"), cutoff_time(last, period).alias("finished_at"))
    later = bucket_observations(seen, period, bounds=grid).where("k is null").select(*columns)
    untouched = known.join(grid.select("metrics_id"), "metrics_id", "left_anti")
    appended = history.append(
        numbered.select(*HISTORY_COLUMNS, "as_of"), progress, {"moments": moments.unionByName(untouched), "waiting": later}
    )
    summaries.upsert(metric_summary(scores_of_moments(moments), min_obs_column(min_obs_count), names=names, threshold=threshold))
    return appended
