"""Scoring, summaries and replay on a worked example worked out by hand.

Period one hour, minimum two observations. Times are on 2024-01-01; the
first row at 00:10 puts the grid off the clock hour, so the cutoffs are
01:10, 02:10 and 03:10 (04:10 is not below the last observation).
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from penscore.operators import replay as R
from penscore.operators import scoring as S
from tests.helpers import at, close, observations, tagged

ROWS = [
    (1, 1, at("00:10"), 0.0),
    (2, 1, at("00:40"), 1.0),
    (3, 2, at("01:10"), 0.0),
    (4, 2, at("01:30"), 0.0),
    (5, 1, at("02:20"), 1.0),
    (6, 3, at("02:50"), 1.0),
    (7, None, at("03:00"), 1.0),
    (8, 2, at("04:10"), 1.0),
    (9, 3, None, 0.0),
]


@pytest.fixture(scope="module")
def obs(spark):
    return observations(spark, ROWS, metrics_id=3)


def by_writer(df):
    return {r.writer_id: r for r in df.collect()}


def test_one_shot_scores(obs):
    s = by_writer(S.writer_scores(obs))
    assert set(s) == {1, 2, 3}
    assert close(s[1].metrics_value, 2 / 3) and s[1].observation_count == 3 and close(s[1].std_error, 1 / 3)
    assert close(s[2].metrics_value, 1 / 3) and close(s[2].std_error, 1 / 3) and s[2].date_observation == at("04:10")
    assert close(s[3].metrics_value, 0.5) and s[3].observation_count == 2 and close(s[3].std_error, 0.5)
    assert s[3].date_observation == at("02:50")
    assert all(r.top_quantile == 0.8 for r in s.values())


def test_one_shot_summary(obs):
    row = S.metric_summary(S.writer_scores(obs, keep_std=True), 2).collect()[0]
    assert close(row.median, 0.5) and close(row.q20, 0.4) and close(row.q80, 0.6)
    assert close(row.std_mean, 1 / 6) and close(row.mean_std, 0.620602, 1e-6)
    assert close(row.signal2noise_ratio, 0.268556, 1e-5)
    assert row.metrics_name == "cancel rating metric" and row.ban_threshold == 1.0


def test_bounds_and_cutoffs(obs):
    b = R.replay_bounds(obs).collect()[0]
    assert (b.first_observation, b.last_observation, b.cutoff_count) == (at("00:10"), at("04:10"), 3)
    cuts = [(r.k, r.as_of, r.observations_seen) for r in R.cutoffs(obs).orderBy("k").collect()]
    assert cuts == [(1, at("01:10"), 2), (2, at("02:10"), 4), (3, at("03:10"), 7)]


def test_buckets(obs):
    got = {r.order_id: r.k for r in R.bucket_observations(obs).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 3, 8: None, 9: None}


def test_scores_as_of(obs):
    got = {(r.k, r.writer_id): r for r in R.scores_as_of(obs).collect()}
    assert set(got) == {(1, 1), (2, 2), (3, 1), (3, 3)}
    r = got[(1, 1)]
    assert close(r.metrics_value, 0.5) and r.observation_count == 2 and close(r.std_error, 0.5)
    assert r.date_observation == at("00:40") and r.as_of == at("01:10")
    r = got[(2, 2)]
    assert r.metrics_value == 0.0 and r.std_error == 0.0
    r = got[(3, 1)]
    assert close(r.metrics_value, 2 / 3) and r.observation_count == 3 and close(r.std_error, 1 / 3)
    r = got[(3, 3)]
    assert r.metrics_value == 1.0 and r.std_error is None


def test_tail_reaches_every_dated_row(obs):
    got = {(r.k, r.writer_id): r for r in R.scores_as_of(obs, include_tail=True).collect()}
    assert (5, 2) in got and close(got[(5, 2)].metrics_value, 1 / 3)


def test_period_must_be_positive(obs):
    with pytest.raises(ValueError):
        R.replay_bounds(obs, timedelta(0))


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2.0)], "writer_id bigint, metrics_value double")
    with pytest.raises(ValueError):
        S.writer_scores(df, 3)


def test_empty_input_gives_no_scores(spark):
    empty = observations(spark, [], metrics_id=3)
    assert S.writer_scores(empty).count() == 0
    assert S.metric_summary(S.writer_scores(empty, keep_std=True)).count() == 0


def test_nan_values_count_as_missing(spark):
    df = observations(spark, [(1, 1, at("00:10"), float("nan")), (2, 1, at("00:20"), 1.0)], metrics_id=3)
    r = S.writer_scores(df).collect()[0]
    assert r.metrics_value == 1.0 and r.observation_count == 2 and r.std_error is None


def _naive(rows, k_max, t0, period):
    """Score each prefix directly: the definition the sparse replay must equal."""
    out = {}
    for k in range(1, k_max + 1):
        cut = t0 + k * period
        prev = t0 + (k - 1) * period
        for w in {r[2] for r in rows if r[2] is not None}:
            mine = [r for r in rows if r[2] == w and r[3] is not None and r[3] < cut]
            if not any(prev <= r[3] < cut for r in mine):
                continue
            vals = [r[4] for r in mine if r[4] is not None]
            n = sum(1 for r in mine if r[1] is not None)
            mean = sum(vals) / len(vals) if vals else None
            sd = None
            if len(vals) > 1:
                sd = (sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5
            se = sd / n ** 0.5 if sd is not None and n > 0 else None
            out[(w, k)] = (mean, n, se)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sparse_replay_equals_prefix_scoring(spark, seed):
    rnd = random.Random(seed)
    t0 = datetime(2024, 3, 1, 0, 7, 13)
    rows = []
    for i in range(160):
        w = rnd.choice([1, 1, 1, 2, 3, 4, None])
        t = t0 + timedelta(minutes=rnd.randrange(0, 60 * 12)) if i else t0
        v = rnd.choice([0.0, 1.0, 2.5, None])
        oid = None if rnd.random() < 0.1 else i
        rows.append((3, oid, w, t, v))
    rows.append((3, 999, 2, None, 1.0))
    df = tagged(spark, rows).repartition(5)
    t1 = max(r[3] for r in rows if r[3] is not None)
    k_max = (int((t1 - t0).total_seconds() * 1e6) - 1) // 3_600_000_000
    want = _naive(rows, k_max, t0, timedelta(hours=1))
    got = {(r.writer_id, r.k): (r.metrics_value, r.observation_count, r.std_error) for r in R.scores_as_of(df).collect()}
    assert set(got) == set(want)
    for key, (m, n, se) in want.items():
        gm, gn, gse = got[key]
        assert gn == n and close(gm, m, 1e-9) and close(gse, se, 1e-9), key


def test_scores_do_not_depend_on_partitioning(spark, small_dir):
    from penscore.operators.observations import all_observations
    from penscore.sources.tables import Tables

    obs = all_observations(Tables(spark, small_dir))
    a = S.writer_scores(obs.repartition(1)).orderBy("metrics_id", "writer_id").collect()
    b = S.writer_scores(obs.repartition(13, "order_id")).orderBy("metrics_id", "writer_id").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x.metrics_id, x.writer_id, x.observation_count) == (y.metrics_id, y.writer_id, y.observation_count)
        assert close(x.metrics_value, y.metrics_value) and close(x.std_error, y.std_error)


def test_no_python_udf_outside_the_summary_sweep(spark, small_dir):
    from penscore.operators.observations import all_observations
    from penscore.sources.tables import Tables

    obs = all_observations(Tables(spark, small_dir))
    for df in (S.writer_scores(obs), R.scores_as_of(obs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    plan = F.broadcast(R.replay_bounds(obs))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("buckets", [2, 4])
def test_exact_quantiles_equal_percentile(spark, buckets):
    # Made-up scores: repeats, NULLs, a one-value group, an all-NULL group and
    # a group where one value holds a third of the rows.
    rnd = random.Random(7)
    rows = [(1, rnd.choice([0.0, 0.25, 0.5, 1.0, None])) for _ in range(60)]
    rows += [(2, float(rnd.randint(0, 500)) / 7) for _ in range(90)]
    rows += [(3, 4.5), (4, None), (4, None)]
    rows += [(5, 1.0)] * 40 + [(5, rnd.random()) for _ in range(80)]
    df = spark.createDataFrame(rows, "metrics_id int, metrics_value double")
    want = {
        r.metrics_id: r.q
        for r in df.groupBy("metrics_id")
        .agg(F.percentile("metrics_value", F.array(*[F.lit(p) for p in S.QUANTILES])).alias("q"))
        .collect()
    }
    got = {r.metrics_id: r.q for r in S.exact_quantiles(df, ["metrics_id"], buckets=buckets).collect()}
    assert want.pop(4) is None and 4 not in got
    assert sorted(got) == sorted(want)
    for mid, q in want.items():
        assert all(close(a, b) for a, b in zip(got[mid], q)), mid
