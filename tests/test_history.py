"""Change detection, latest rows, the change fold and id assignment (made-up rows)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from penscore.operators import history as H

SCORES = "metrics_id int, writer_id bigint, metrics_value double, observation_count bigint, std_error double, date_observation timestamp_ntz, top_quantile double"
STORED = "id bigint, writer_id bigint, metrics_id int, metrics_value double, top_quantile double, observation_count bigint, std_error double, date_observation timestamp_ntz"
D1, D2 = datetime(2024, 1, 1), datetime(2024, 2, 1)


def test_change_cases(spark):
    # (writer, stored tuple or None, new tuple): tuples are (count, value, std_error, top_quantile).
    cases = {
        1: (None, (1, 1.0, None, 0.8), True),
        2: ((2, 0.5, 0.5, 0.8), (2, 0.5, 0.5, 0.8), False),
        3: ((2, 0.5, 0.5, 0.8), (3, 0.5, 0.5, 0.8), True),
        4: ((2, 1.0, 0.5, 0.8), (2, 1.000009, 0.5, 0.8), False),
        5: ((2, 1.0, 0.5, 0.8), (2, 1.000018, 0.5, 0.8), True),
        6: ((1, 5.0, None, 0.8), (1, 5.0, 0.0, 0.8), False),
        7: ((2, 0.5, 0.5, 0.8), (2, 0.5, 0.5, 0.7), True),
    }
    new = spark.createDataFrame([(3, w, n[1], n[0], n[2], D2, n[3]) for w, (_, n, _) in cases.items()], SCORES)
    stored_rows = [(10 + w, w, 3, s[1], s[3], s[0], s[2], D1) for w, (s, _, _) in cases.items() if s]
    stored_rows.append((99, 8, 3, 0.5, 0.8, 2, 0.5, D1))
    stored = spark.createDataFrame(stored_rows, STORED)
    flags = {r.writer_id: r for r in H.change_flags(new, stored).collect()}
    assert {w: flags[w].append for w in cases} == {w: c[2] for w, c in cases.items()}
    assert flags[1].is_new and flags[1].count_changed is None
    assert flags[3].count_changed and not flags[3].value_changed
    assert flags[7].top_quantile_changed
    changed = {r.writer_id for r in H.changed_scores(new, stored).collect()}
    assert changed == {1, 3, 5, 7}


def test_latest_is_by_id_not_date(spark):
    rows = [
        (1, 5, 3, 0.1, 0.8, 1, None, datetime(2024, 3, 1)),
        (2, 5, 3, 0.2, 0.8, 2, 0.1, datetime(2024, 1, 1)),
        (3, 6, 3, 0.3, 0.8, 1, None, datetime(2021, 1, 1)),
    ]
    h = spark.createDataFrame(rows, STORED)
    got = {r.writer_id: r.id for r in H.latest_scores(h).collect()}
    assert got == {5: 2, 6: 3}
    at = {r.writer_id: r.id for r in H.latest_scores(h, as_of=datetime(2024, 2, 1)).collect()}
    assert at == {5: 2, 6: 3}
    at = {r.writer_id: r.id for r in H.latest_scores(h, as_of=datetime(2023, 2, 1)).collect()}
    assert at == {6: 3}


def test_fold_measures_drift_from_last_kept(spark):
    schema = "metrics_id int, writer_id bigint, k bigint, metrics_value double, observation_count bigint, std_error double, top_quantile double"
    steps = [1.0, 1.000006, 1.000012, 1.000013, 1.000025]
    rows = [(3, 1, i + 1, v, 5, 0.5, 0.8) for i, v in enumerate(steps)]
    rows += [(3, 2, 1, 0.5, 1, None, 0.8), (3, 2, 2, 0.5, 2, 0.1, 0.8)]
    df = spark.createDataFrame(rows, schema)
    kept = sorted((r.writer_id, r.k) for r in H.fold_changes(df).collect())
    assert kept == [(1, 1), (1, 3), (1, 5), (2, 1), (2, 2)]
    seed = spark.createDataFrame([(3, 1, 1.000003, 5, 0.5, 0.8)], "metrics_id int, writer_id bigint, metrics_value double, observation_count bigint, std_error double, top_quantile double")
    kept = sorted((r.writer_id, r.k) for r in H.fold_changes(df, seed).collect())
    assert kept == [(1, 5), (2, 1), (2, 2)]


def test_fold_computes_its_scores_once_and_ignores_other_seeds(spark, tmp_path):
    columns = "metrics_id int, writer_id long, observation_count long, metrics_value double, std_error double, top_quantile double"
    big = 2**60 + 1
    rows = [(1, big, 5, 0.5, 0.1, 0.8), (1, 2, 7, 0.5, 0.1, 0.8)]
    spark.createDataFrame([(*r, 1) for r in rows], columns + ", k long").write.parquet(str(tmp_path / "scores"))
    seed = spark.createDataFrame([rows[0], (1, None, 7, 0.5, 0.1, 0.8), (None, 2, 7, 0.5, 0.1, 0.8), (2, 2, 7, 0.5, 0.1, 0.8)], columns)
    kept = H.fold_changes(spark.read.parquet(str(tmp_path / "scores")), seed)
    assert [tuple(r) for r in kept.collect()] == [(*rows[1], 1)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_assign_ids_sorts_rows_only_once(spark):
    rows = spark.range(5000).selectExpr("cast(id % 3 as int) as g", "id * 7919 % 5003 as v")
    out = H.assign_ids(rows, 10, key=["g"], order=["v"])
    assert "row_number" not in out._jdf.queryExecution().optimizedPlan().toString()
    found = [tuple(r) for r in out.orderBy("id").select("id", "g", "v").collect()]
    assert [r[0] for r in found] == list(range(11, 5011)) and [r[1:] for r in found] == sorted(r[1:] for r in found)


def test_assign_ids_unique_ordered_and_above_base(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    out = H.assign_ids(df, 1000, key=["g"], order=["v"]).orderBy("g", "v").collect()
    ids = [r.id for r in out]
    assert ids == list(range(1001, 1501))


def test_new_writers(spark):
    new = spark.createDataFrame([(3, 1, 0.5, 2, 0.1, D2, 0.8), (3, 2, 0.5, 2, 0.1, None, 0.8)], SCORES)
    stored = spark.createDataFrame([(1, 1, 3, 0.5, 0.8, 2, 0.1, D1), (2, 2, 4, 0.5, 0.8, 2, 0.1, D1)], STORED)
    got = [(r.writer_id, r.first_observation) for r in H.new_writers(new, stored).collect()]
    assert got == [(2, None)]
