"""The table of current scores, scores at given moments, history repair and dangling references."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from penscore.operators.asof import scores_at
from penscore.operators.history import latest_scores, run_forward
from penscore.operators.scoring import writer_scores
from penscore.plans import jobs
from penscore.sources.current import CurrentScores
from penscore.sources.references import missing_references
from penscore.sources.stores import HistoryStore, SummaryStore
from penscore.spec import HISTORY_SCHEMA
from tests.helpers import at, close, table, tables, tagged


def stored(spark, rows):
    """Made-up history rows of (id, writer, value, date) on metric 3."""
    return spark.createDataFrame([(i, w, 3, v, 0.8, 2, 0.1, d) for i, w, v, d in rows], HISTORY_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def test_current_scores_follow_the_history(spark, tmp_path):
    base = stored(spark, [(1, 10, 0.5, at("01:00")), (2, 10, 0.25, None), (3, 20, 0.75, at("02:00"))])
    history = HistoryStore(spark, f"{tmp_path}/h", base=base)
    summaries, current = SummaryStore(spark, f"{tmp_path}/s"), CurrentScores(history, f"{tmp_path}/c", buckets=4)

    def newest():
        return rows_of(latest_scores(history.read(with_as_of=True)))

    assert rows_of(current.read()) == newest()
    obs = tagged(spark, [(3, 1, 10, at("03:00"), 1.0), (3, 2, 30, at("03:30"), 0.0)])
    scores = writer_scores(obs, keep_std=True)
    assert jobs.store_scores(scores, history, summaries, 1, as_of=at("04:00"), current=current).count() == 2
    state = current._newest()
    assert state[0] == current.max_id() == 5 and rows_of(current.read()) == newest()
    # Nothing appended: the same state stays.
    assert jobs.store_scores(scores, history, summaries, 1, as_of=at("05:00"), current=current).count() == 0
    assert current._newest() == state
    # A job that stopped before it updated the table: its rows count all the same.
    history.append(stored(spark, [(9, 20, 0.1, at("06:00"))]))
    assert rows_of(current.read()) == newest() and current.max_id() == 9


@pytest.mark.parametrize("inclusive", [False, True])
def test_scores_at_equal_naive_scoring(spark, inclusive):
    draw = random.Random(5)
    rows = [
        (draw.choice([1, 2]), draw.choice([None, *range(40)]), draw.choice([7, 8]),
         draw.choice([None, at("00:00") + timedelta(days=draw.randrange(400))]), draw.choice([None, 1.0, 2.0, 5.0]))
        for _ in range(300)
    ]
    moments = [(m, w, k, at("00:00") + timedelta(days=draw.randrange(-5, 420))) for k, (m, w) in enumerate([(1, 7), (1, 8), (2, 7), (2, 9)] * 20)]
    asked = spark.createDataFrame(moments, "metrics_id int, writer_id long, placed long, at timestamp_ntz")
    found = scores_at(asked, tagged(spark, rows), inclusive, own_order="placed", stretch=timedelta(days=30)).collect()
    assert len(found) == len(moments)
    for r in found:
        seen = [
            o for o in rows
            if o[0] == r.metrics_id and o[2] == r.writer_id and o[3] is not None and o[1] != r.placed
            and (o[3] < r.at or (inclusive and o[3] == r.at))
        ]
        values, orders = [o[4] for o in seen if o[4] is not None], sum(o[1] is not None for o in seen)
        assert r.score_count == (orders if seen else None)
        assert close(r.score_value, statistics.mean(values) if values else None)
        spread = statistics.stdev(values) / orders**0.5 if len(values) > 1 and orders else None
        assert close(r.score_std_error, spread)

    # One row may ask for several metrics: the same scores, and repeated rows stay.
    writers = [(w, k, moment) for _, w, k, moment in moments] * 2
    asked = spark.createDataFrame(writers, "writer_id long, placed long, at timestamp_ntz")
    both = scores_at(asked, tagged(spark, rows), inclusive, own_order="placed", stretch=timedelta(days=30), metrics={1: "a", 2: "b"}).collect()
    assert sorted((r.writer_id, r.placed, r["at"]) for r in both) == sorted(writers)
    scores = {r.placed: (r.a_value, r.a_count, r.a_std_error, r.a_date, r.b_value, r.b_count, r.b_std_error, r.b_date) for r in both}
    for r in found:
        own = scores[r.placed][:4] if r.metrics_id == 1 else scores[r.placed][4:]
        assert close(own[0], r.score_value) and close(own[2], r.score_std_error) and (own[1], own[3]) == (r.score_count, r.score_date)


def test_repaired_history_runs_forward_once(spark):
    rows = [(1, 10, 0.1, None), (2, 10, 0.2, at("01:00")), (3, 10, 0.3, at("02:00")), (4, 20, 0.4, None), (5, 20, 0.5, None)]
    again = [(i + 10, w, v, d) for i, w, v, d in rows]
    repaired = run_forward(stored(spark, [*rows, *again]))
    assert sorted(r.id for r in repaired.collect()) == [11, 12, 13, 15]
    assert rows_of(run_forward(repaired)) == rows_of(repaired)
    assert sorted(r.id for r in run_forward(stored(spark, rows)).collect()) == [1, 2, 3, 5]


def test_missing_references_count_rows_and_skip_null(spark):
    t = tables(spark, reassignments=[(1, 5, 7, at("01:00")), (1, 5, None, None), (None, 5, 8, None), (2, 6, 8, None)])
    t = t.with_frames(reasons=table(spark, "reasons", [(7, "late")]))
    found = missing_references(t, [("reassignments", "order_id", "work_orders", "order_id"), ("reassignments", "reason_id", "reasons", "id")])
    assert sorted((r.column_name, r.missing_value, r.row_count) for r in found.collect()) == [
        ("order_id", 1, 2), ("order_id", 2, 1), ("reason_id", 8, 2),
    ]
    assert found.where(F.col("missing_value").isNull()).isEmpty()
