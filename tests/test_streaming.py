"""Streaming jobs reach the batch result for any arrival order, batching and restart."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from penscore.operators import history as H
from penscore.operators import observations as O
from penscore.operators.scoring import writer_scores
from penscore.sources.stores import HistoryStore
from penscore.sources.tables import Tables
from penscore.spec import CANCEL_RATE, SCORE_COLUMNS
from penscore.streaming import jobs as S
from tests.helpers import close


def split_into_files(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files whose rows are shuffled across files."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    paths = []
    for i, p in enumerate(order):
        path = f"{folder}/batch_{i:03d}"
        shuffled.where(f"_part = {p}").drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(spark, paths, source):
    """Publish batch folders' parquet files into the stream's source folder."""
    import glob
    import os
    import shutil

    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{source}/{os.path.basename(p)}-{os.path.basename(f)}")


def backlog(spark, small_dir, tmp_path, *names):
    """A folder with the named tables, each in 11 files."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in names:
        Tables(spark, small_dir)[name].repartition(11).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def batches_of(run):
    return len([p for p in (run / "checkpoint" / "commits").iterdir() if p.name.isdigit()])


def as_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: tuple((x is None, 0 if x is None else x) for x in r))


def same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (close(u, v) if isinstance(u, float) or isinstance(v, float) else u == v), (x, y)


@pytest.mark.parametrize("seed", [3, 11])
def test_cancel_scores_stream_with_restart(spark, small_dir, tmp_path, seed):
    t = Tables(spark, small_dir)
    batch = writer_scores(O.cancel_rate(t), CANCEL_RATE)
    paths = split_into_files(spark, t["work_orders"], str(tmp_path / "parts"), 6, seed)
    source, result, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    move_files(spark, paths[:3], source)
    S.run_cancel_rate_scores(spark, S.read_stream(spark, source, "work_orders", files_per_trigger=1), result, ckpt)
    move_files(spark, paths[3:], source)
    out = S.run_cancel_rate_scores(spark, S.read_stream(spark, source, "work_orders", files_per_trigger=2), result, ckpt)
    same(as_rows(out, SCORE_COLUMNS), as_rows(batch, SCORE_COLUMNS))


def test_stream_result_survives_a_stop_between_publishing_and_commit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    schema = spark.createDataFrame([], "writer_id long, n long").schema

    def rows(*values):
        return spark.createDataFrame(list(values), schema)

    def stored():
        return sorted(map(tuple, result.read().collect()), key=str)

    result = S.StreamResult(spark, str(tmp_path / "out"), ["writer_id"], schema)
    assert stored() == []
    result.publish(rows((1, 10), (2, 20), (None, 5)), 0)
    # A staged batch that was never published is not read.
    rows((1, 99)).write.parquet(str(tmp_path / "out" / "_staging" / "lost"))
    for _ in range(2):  # the second attempt replays a published batch
        result.publish(rows((1, 11), (None, 6)), 1)
        assert stored() == [(1, 11), (2, 20), (None, 6)]
    result.publish(rows((2, 21)), 2)
    assert stored() == [(1, 11), (2, 21), (None, 6)]


def test_stream_refuses_results_of_another_checkpoint(spark, small_dir, tmp_path):
    source = split_into_files(spark, Tables(spark, small_dir)["work_orders"], str(tmp_path / "parts"), 1, 3)[0]
    orders = S.read_stream(spark, source, "work_orders")
    S.run_cancel_rate_scores(spark, orders, str(tmp_path / "out"), str(tmp_path / "one"))
    with pytest.raises(ValueError, match="another checkpoint"):
        S.run_cancel_rate_scores(spark, orders, str(tmp_path / "out"), str(tmp_path / "two"))


def test_change_history_stream_with_restart(spark, small_dir, tmp_path):
    orders = Tables(spark, small_dir)["work_orders"]
    paths = split_into_files(spark, orders, str(tmp_path / "parts"), 4, 9)
    source, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    history = HistoryStore(spark, str(tmp_path / "history"))
    for part in (paths[:2], paths[2:]):
        move_files(spark, part, source)
        stream = S.cancel_rate_scores_stream(S.read_stream(spark, source, "work_orders", files_per_trigger=1))
        S.run_change_history(spark, stream, history, ckpt)
    final = writer_scores(O.cancel_rate(Tables(spark, small_dir)), CANCEL_RATE)
    cols = ["writer_id", "observation_count"]
    same(as_rows(H.latest_scores(history.read()), cols), as_rows(final, cols))
    assert history.read().select("id").distinct().count() == history.read().count()


def test_rating_observations_stream(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    batch = O.customer_rating(t)
    paths = split_into_files(spark, t["ratings"], str(tmp_path / "parts"), 5, 7)
    source = str(tmp_path / "src")
    move_files(spark, paths, source)
    out = S.run_customer_rating_observations(
        spark, S.read_stream(spark, source, "ratings", files_per_trigger=1), t, str(tmp_path / "out"), str(tmp_path / "ckpt")
    )
    cols = ["order_id", "writer_id", "date_observation", "metrics_value"]
    same(as_rows(out, cols), as_rows(batch, cols))


def test_fine_observations_stream_fines_before_orders(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    batch = O.fine_rate(t)
    fine_parts = split_into_files(spark, t["balance_transactions"], str(tmp_path / "fparts"), 4, 5)
    order_parts = split_into_files(spark, t["work_orders"], str(tmp_path / "oparts"), 4, 6)
    fsrc, osrc = str(tmp_path / "fsrc"), str(tmp_path / "osrc")
    result, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    move_files(spark, fine_parts, fsrc)
    move_files(spark, order_parts[:1], osrc)
    S.run_fine_observations(
        spark,
        S.read_stream(spark, osrc, "work_orders", files_per_trigger=1),
        S.read_stream(spark, fsrc, "balance_transactions", files_per_trigger=1),
        result,
        ckpt,
    )
    move_files(spark, order_parts[1:], osrc)
    out = S.run_fine_observations(
        spark,
        S.read_stream(spark, osrc, "work_orders", files_per_trigger=1),
        S.read_stream(spark, fsrc, "balance_transactions", files_per_trigger=1),
        result,
        ckpt,
    )
    cols = ["order_id", "writer_id", "date_observation", "metrics_value", "writer_total", "total_fine_usd"]
    same(as_rows(out, cols), as_rows(batch, cols))


def test_change_history_reads_a_backlog_in_few_batches(spark, small_dir, tmp_path, monkeypatch):
    folder = backlog(spark, small_dir, tmp_path, "work_orders")
    Tables(spark, small_dir)["score_history"].limit(0).write.parquet(f"{folder}/score_history.parquet")
    monkeypatch.setattr(S, "scratch_path", lambda spark, purpose: str(tmp_path / purpose))
    history = S.stream_change_history(spark, folder)
    assert 1 < batches_of(tmp_path / "stream_change_history") <= S.BACKLOG_BATCHES
    final = writer_scores(O.cancel_rate(Tables(spark, small_dir)), CANCEL_RATE)
    cols = ["writer_id", "metrics_value", "observation_count"]
    same(as_rows(H.latest_scores(history), cols), as_rows(final, cols))


def test_fine_observations_keep_their_state_on_disk(spark, small_dir, tmp_path, monkeypatch):
    folder = backlog(spark, small_dir, tmp_path, "work_orders", "balance_transactions")
    monkeypatch.setattr(S, "scratch_path", lambda spark, purpose: str(tmp_path / purpose))
    out = S.stream_fine_observations(spark, folder)
    run = tmp_path / "stream_fine_observations"
    assert 1 < batches_of(run) <= S.BACKLOG_BATCHES
    assert list(run.glob("checkpoint/state/0/*/*.changelog")) and not list(run.glob("checkpoint/state/0/*/*.delta"))
    cols = ["order_id", "writer_id", "date_observation", "metrics_value", "writer_total", "total_fine_usd"]
    same(as_rows(out, cols), as_rows(O.fine_rate(Tables(spark, small_dir)), cols))


def test_rating_observations_read_a_backlog_in_few_batches(spark, small_dir, tmp_path, monkeypatch):
    folder = backlog(spark, small_dir, tmp_path, "ratings", "users", "user_roles")
    monkeypatch.setattr(S, "scratch_path", lambda spark, purpose: str(tmp_path / purpose))
    out = S.stream_customer_rating_observations(spark, folder)
    assert 1 < batches_of(tmp_path / "stream_customer_rating_observations") <= S.BACKLOG_BATCHES
    cols = ["order_id", "writer_id", "date_observation", "metrics_value"]
    same(as_rows(out, cols), as_rows(O.customer_rating(Tables(spark, small_dir)), cols))


def test_cancel_scores_read_a_backlog_in_few_batches(spark, small_dir, tmp_path, monkeypatch):
    folder = backlog(spark, small_dir, tmp_path, "work_orders")
    monkeypatch.setattr(S, "scratch_path", lambda spark, purpose: str(tmp_path / purpose))
    out = S.stream_cancel_rate_scores(spark, folder)
    assert 1 < batches_of(tmp_path / "stream_cancel_rate_scores") <= S.BACKLOG_BATCHES
    same(as_rows(out, SCORE_COLUMNS), as_rows(writer_scores(O.cancel_rate(Tables(spark, small_dir)), CANCEL_RATE), SCORE_COLUMNS))
