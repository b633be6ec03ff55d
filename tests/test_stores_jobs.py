"""Stores and end-to-end jobs: append-only history, per-metric upserts, refresh and backfill."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from penscore.operators.observations import customer_rating
from penscore.operators.scoring import writer_scores
from penscore.plans import jobs
from penscore.sources.stores import HistoryStore, SummaryStore
from penscore.sources.tables import Tables
from penscore.spec import HISTORY_SCHEMA, SUMMARY_SCHEMA
from penscore.streaming.jobs import stream_cancel_rate_scores
from tests.helpers import at, tagged


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def test_history_append_publishes_a_run(spark, folder):
    base = spark.createDataFrame([(5, 1, 3, 0.5, 0.8, 2, 0.1, datetime(2024, 1, 1))], HISTORY_SCHEMA)
    store = HistoryStore(spark, f"{folder}/h", base=base)
    assert store.max_id() == 5
    rows = spark.createDataFrame([(6, 2, 3, 0.25, 0.8, 4, 0.2, datetime(2024, 2, 1))], HISTORY_SCHEMA)
    out = store.append(rows.withColumn("as_of", F.lit("2024-03-01").cast("timestamp_ntz")))
    assert [r.id for r in out.collect()] == [6]
    assert sorted(r.id for r in store.read().collect()) == [5, 6]
    assert store.read(with_as_of=True).where("id = 6").first().as_of == datetime(2024, 3, 1)


def test_history_empty_append_writes_nothing(spark, folder):
    store = HistoryStore(spark, f"{folder}/h")
    out = store.append(spark.createDataFrame([], HISTORY_SCHEMA))
    assert out.count() == 0 and store.appended() is None and store.max_id() == 0


def test_summary_upsert_replaces_only_its_metrics(spark, folder):
    base = spark.createDataFrame(
        [(1, "a", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (9, "retired", 0.5, 0.3, 0.8, 1.0, 0.2, 0.07, None)], SUMMARY_SCHEMA
    )
    store = SummaryStore(spark, f"{folder}/s", base=base)
    new = spark.createDataFrame([(1, "b", 2.0, 2.0, 2.0, 1.0, 2.0, None, None), (2, "c", 3.0, 3.0, 3.0, 1.0, 3.0, 3.0, 1.0)], SUMMARY_SCHEMA)
    first = sorted((r.metrics_id, r.metrics_name, r.std_mean) for r in store.upsert(new).collect())
    assert first == [(1, "b", None), (2, "c", 3.0), (9, "retired", 0.07)]
    again = sorted((r.metrics_id, r.metrics_name, r.std_mean) for r in store.upsert(new).collect())
    assert again == first


def stores(spark, folder, t):
    return (
        HistoryStore(spark, f"{folder}/history", base=t["score_history"]),
        SummaryStore(spark, f"{folder}/summaries", base=t["metric_summaries"]),
    )


def test_refresh_twice_appends_nothing_new(spark, small_dir, folder):
    t = Tables(spark, small_dir)
    hist, sums = stores(spark, folder, t)
    first = jobs.refresh(t, hist, sums, as_of=datetime(2025, 3, 1)).collect()
    assert first and min(r.id for r in first) > t["score_history"].agg(F.max("id")).first()[0]
    assert len({r.id for r in first}) == len(first)
    assert jobs.refresh(t, hist, sums).count() == 0
    summary = {r.metrics_id for r in sums.read().collect()}
    assert summary == {1, 2, 3, 4, 5, 9}


def test_backfill_resume_equals_uninterrupted(spark, small_dir, folder):
    t = Tables(spark, small_dir)
    hist_a, sums_a = stores(spark, f"{folder}/a", t)
    whole = jobs.backfill(t, hist_a, sums_a, metrics=(3, 5))
    hist_b, sums_b = stores(spark, f"{folder}/b", t)
    jobs.backfill(t, hist_b, sums_b, metrics=(3, 5), until=datetime(2023, 1, 1))
    jobs.backfill(t, hist_b, sums_b, metrics=(3, 5))
    resumed = hist_b.appended()

    def key(df):
        return sorted((r.metrics_id, r.writer_id, r.as_of, r.observation_count, r.metrics_value) for r in df.collect())

    assert key(whole) == key(resumed)
    ids = resumed.select("id").collect()
    assert len({r.id for r in ids}) == len(ids)
    per_pair = resumed.groupBy("metrics_id", "writer_id").agg(
        F.sort_array(F.collect_list(F.struct("as_of", "id"))).alias("s")
    )
    for r in per_pair.collect():
        assert [x.id for x in r.s] == sorted(x.id for x in r.s)
    a = sorted(tuple(r) for r in sums_a.read().collect())
    b = sorted(tuple(r) for r in sums_b.read().collect())
    assert a == b
    assert jobs.backfill(t, hist_b, sums_b, metrics=(3, 5)).count() == 0


def test_backfill_goes_on_after_refreshes_and_takes_in_late_rows(spark, folder):
    """Made-up observations of two writers; hourly cutoffs from 00:00."""
    def run(rows, history, summaries):
        added = jobs.backfill(None, history, summaries, obs=tagged(spark, rows), min_obs_count=1)
        return sorted((r.writer_id, r.as_of, r.observation_count) for r in added.collect())

    history, summaries = HistoryStore(spark, f"{folder}/h"), SummaryStore(spark, f"{folder}/s")
    first = [(3, 1, 10, at("00:00"), 1.0), (3, 2, 20, at("00:30"), 0.0), (3, 3, 10, at("02:10"), 0.0)]
    assert run(first, history, summaries) == [(10, at("01:00"), 1.0), (20, at("01:00"), 1.0)]
    assert run(first, history, summaries) == []
    # A refresh that stamps a later instant leaves the backfill's progress alone.
    jobs.store_scores(writer_scores(tagged(spark, first), keep_std=True), history, summaries, 1, as_of=at("09:00"))
    late = [(3, 4, 20, at("00:10"), 1.0), (3, 5, 20, at("20:00", "2023-12-31"), 1.0)]
    more = [*first, *late, (3, 6, 30, at("05:30"), 1.0)]
    # The late rows count from the first new cutoff, and the oldest one doesn't move the grid.
    assert run(more, history, summaries) == [(20, at("03:00"), 3)]
    assert run(more, history, summaries) == []


def test_backfill_from_new_rows_equals_one_over_all_rows(spark, folder):
    """Made-up observations in three deliveries, some of them late; the whole past is read only by the other job."""
    draw = random.Random(8)
    rows = [
        (draw.choice([3, 5]), k, draw.randrange(6), at("00:00") + timedelta(minutes=draw.randrange(3000)), draw.choice([0.0, 1.0, 2.5]))
        for k in range(240)
    ]
    rows.append((3, 999, 1, None, 1.0))
    deliveries = [[], [], []]
    for row in rows:
        late = draw.random() < 0.2
        deliveries[min(2, (row[3] is not None and row[3] > at("20:00")) + late)].append(row)
    whole, new = ((HistoryStore(spark, f"{folder}/{n}/h"), SummaryStore(spark, f"{folder}/{n}/s")) for n in "ab")

    def found(added):
        return sorted(
            (r.metrics_id, r.writer_id, r.as_of, r.observation_count, r.date_observation, round(r.metrics_value, 9), round(r.std_error or 0, 9))
            for r in added.collect()
        )

    seen = []
    for delivery in deliveries:
        seen += delivery
        want = found(jobs.backfill(None, *whole, obs=tagged(spark, seen), min_obs_count=1))
        assert found(jobs.backfill_new(tagged(spark, delivery), *new, min_obs_count=1)) == want
        summaries = [sorted((r.metrics_id, r.median, round(r.mean_std, 9)) for r in s.read().collect()) for _, s in (whole, new)]
        assert summaries[0] == summaries[1]
    assert jobs.backfill_new(tagged(spark, []), *new).count() == 0


def test_empty_writer_list_means_no_list(spark, small_dir):
    t = Tables(spark, small_dir)
    nobody = spark.createDataFrame([], "writer_id long")
    assert customer_rating(t, writer_ids=nobody).count() == customer_rating(t).count() > 0


def test_stream_reads_tables_of_several_files(spark, small_dir, folder):
    orders = spark.read.parquet(f"{small_dir}/work_orders.parquet")
    orders.repartition(3).write.parquet(f"{folder}/work_orders.parquet")
    found = stream_cancel_rate_scores(spark, folder).count()
    assert found == stream_cancel_rate_scores(spark, small_dir).count() > 0
    with pytest.raises(FileNotFoundError):
        stream_cancel_rate_scores(spark, f"{folder}/none")
