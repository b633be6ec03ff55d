"""Extractor rules on small hand-made tables (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from penscore.operators import observations as O
from tests.helpers import tables

START = datetime(2018, 1, 1)
D = datetime(2020, 5, 1, 12, 0)
LATER = datetime(2020, 6, 1, 9, 30)


def order(oid, writer=7, state=3, paid=1, test=0, site=1, date=D, changed=LATER, total="100.00", wtotal="40.00"):
    return (oid, writer, date, changed, state, paid, test, site, Decimal(total), Decimal(wtotal))


def _key(row):
    return tuple((x is None, 0 if x is None else x) for x in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_cancel_rate_states_and_nulls(spark):
    t = tables(
        spark,
        work_orders=[
            order(1, state=2),
            order(2, state=3),
            order(3, state=4),
            order(4, site=None),
            order(5, test=None),
            order(6, writer=None),
            order(7, date=START),
            order(8, paid=0),
            order(9, site=31),
        ],
    )
    got = rows(O.cancel_rate(t, START), "order_id", "metrics_value", "date_observation")
    assert got == [(2, 0.0, LATER), (3, 1.0, LATER)]


def test_cancel_rate_end_bound_applies_to_order_date(spark):
    t = tables(spark, work_orders=[order(1, date=datetime(2020, 1, 1)), order(2, date=datetime(2021, 1, 1, 5))])
    got = rows(O.cancel_rate(t, START, datetime(2021, 1, 1, 18, 0)), "order_id")
    assert got == [(1,)]


def ratings_tables(spark, ratings):
    return tables(
        spark,
        ratings=ratings,
        users=[(10, 2, 0), (11, 2, 0), (12, 2, 0), (13, 1, 0), (14, 2, 1), (15, 2, None)],
        user_roles=[(11, 20), (11, 2), (10, 2), (10, 2), (99, 20)],
    )


def test_customer_rating_latest_rating_wins(spark):
    t = ratings_tables(
        spark,
        [
            (1, 10, 500, datetime(2020, 1, 1), 3, 1),
            (2, 10, 500, datetime(2020, 2, 1), 5, 1),
            (3, 10, None, datetime(2020, 1, 1), 1, 1),
            (4, 10, None, datetime(2020, 3, 1), 4, 1),
            (5, 11, 501, datetime(2020, 1, 1), 4, 1),
            (6, 13, 502, datetime(2020, 1, 1), 4, 1),
            (7, 14, 503, datetime(2020, 1, 1), 4, 1),
            (8, 15, 504, datetime(2020, 1, 1), 4, 1),
            (9, 12, 505, datetime(2020, 1, 1), 2, 0),
            (10, 12, 506, START, 2, 1),
        ],
    )
    got = rows(O.customer_rating(t, START), "order_id", "writer_id", "metrics_value")
    assert got == sorted([(500, 10, 5.0), (None, 10, 4.0)], key=_key)


def test_customer_rating_writer_list_replaces_active_test(spark):
    t = ratings_tables(
        spark,
        [(1, 12, 505, datetime(2020, 1, 1), 2, 0), (2, 12, 506, datetime(2020, 1, 2), 3, None), (3, 10, 507, datetime(2020, 1, 2), 3, 1)],
    )
    got = rows(O.customer_rating(t, START, writer_ids=[12]), "order_id", "metrics_value")
    assert got == [(505, 2.0), (506, 3.0)]
    assert rows(O.customer_rating(t, START, writer_ids=[]), "order_id") == [(507,)]


def test_latest_rating_counts_replaced_and_ranks_null_dates_low(spark):
    t = ratings_tables(
        spark,
        [(1, 10, 500, None, 3, 1), (2, 10, 500, datetime(2020, 1, 1), 5, 1), (3, 10, 500, datetime(2020, 1, 1), 4, 0)],
    )
    got = O.latest_rating_per_order_writer(t["ratings"]).collect()
    assert [(r.rating_id, r.replaced) for r in got] == [(3, 2)]


def test_eligible_receivers(spark):
    t = ratings_tables(spark, [])
    assert rows(O.eligible_rating_receivers(t), "user_id") == [(10,), (12,)]


def test_reassign_rate_branches(spark):
    t = tables(
        spark,
        work_orders=[order(1), order(2, state=2), order(3, date=datetime(2030, 1, 1)), order(4, total="0.00")],
        reassignments=[
            (1, 8, 1, datetime(2020, 5, 2)),
            (1, 9, 99, datetime(2020, 5, 3)),
            (2, 8, 1, datetime(2020, 5, 2)),
            (4, 8, 1, datetime(2020, 5, 2)),
            (3, None, None, datetime(2020, 5, 2)),
        ],
        reasons=[(1, "Late ")],
    )
    got = rows(O.reassign_rate(t, START, datetime(2025, 1, 1)), "order_id", "writer_id", "metrics_value", "reason")
    assert got == sorted(
        [(1, 8, 1.0, "Late "), (1, 9, 1.0, None), (3, None, 1.0, None), (1, 7, 0.0, None), (3, 7, 0.0, None)],
        key=_key,
    )


def test_plagiarism_completeness_and_threshold(spark):
    t = tables(
        spark,
        work_orders=[order(1, date=START), order(2), order(3), order(4), order(5)],
        products=[(11, 1, 4), (12, 2, 4), (13, 3, 0), (14, 4, 4), (15, 5, None)],
        revisions=[(101, 1, 969, 7), (102, 2, 968, 7), (103, 3, 500, 7), (104, 4, 1500, 7), (105, 5, 1500, 7), (106, 4, 1500, 8)],
        similarity_reports=[
            (101, datetime(2020, 6, 1), 10.0),
            (102, datetime(2020, 6, 1), 50.0),
            (103, datetime(2020, 6, 1), 50.0),
            (104, datetime(2020, 6, 2), 9.99),
            (104, datetime(2020, 6, 1), 12.0),
            (105, datetime(2020, 6, 1), 50.0),
            (106, None, 50.0),
            (106, datetime(2020, 6, 9), 1.0),
            (106, datetime(2020, 6, 9), None),
        ],
    )
    got = rows(O.plagiarism_rate(t, START), "order_id", "writer_id", "metrics_value", "date_observation")
    assert got == [
        (1, 7, 1.0, datetime(2020, 6, 1)),
        (4, 7, 1.0, datetime(2020, 6, 1)),
        (4, 8, 0.0, datetime(2020, 6, 9)),
    ]


def test_complete_revisions_exact_boundary(spark):
    t = tables(spark, products=[(11, 1, 4), (12, 1, 0)], revisions=[(101, 1, 969, 7), (102, 1, 968, 7)])
    got = O.complete_revisions(t).collect()
    assert [(r.revision_id, r.product_id, r.completeness) for r in got] == [(101, 11, 0.95)]


def fine(oid, user, value, date=LATER, state=2, typ=9):
    return (oid, user, state, typ, None if value is None else Decimal(value), date)


def test_fine_rate_grains(spark):
    t = tables(
        spark,
        work_orders=[order(1), order(2), order(3, writer=None), order(4, writer=None), order(5, state=2)],
        balance_transactions=[
            fine(1, 20, "5.00", datetime(2020, 7, 1)),
            fine(1, 21, "3.00", datetime(2020, 6, 15)),
            fine(1, None, None, None),
            fine(1, 20, "1.00", state=1),
            fine(1, 20, "1.00", typ=1),
            fine(3, None, "2.00"),
            fine(5, 20, "2.00"),
        ],
    )
    by_order = rows(O.fine_rate(t, START), "order_id", "writer_id", "metrics_value", "total_fine_usd", "date_observation")
    assert by_order == [
        (1, 7, 2.0, Decimal("8.00"), D),
        (2, 7, 0.0, Decimal("0.00"), D),
    ]
    by_writer = rows(O.fine_rate(t, START, grain="order_writer"), "order_id", "writer_id", "metrics_value", "total_fine_usd", "date_observation")
    assert by_writer == [
        (1, 7, 0.0, Decimal("0.00"), D),
        (1, 20, 1.0, Decimal("5.00"), datetime(2020, 7, 1)),
        (1, 21, 1.0, Decimal("3.00"), datetime(2020, 6, 15)),
        (2, 7, 0.0, Decimal("0.00"), D),
    ]


def test_fine_with_null_amount_is_charged_with_zero(spark):
    t = tables(spark, work_orders=[order(1)], balance_transactions=[fine(1, 20, None)])
    got = rows(O.fine_rate(t, START), "writer_id", "metrics_value", "total_fine_usd", "date_observation")
    assert got == [(20, 0.0, Decimal("0.00"), LATER)]


def test_order_fine_totals_groups_null_users(spark):
    t = tables(spark, balance_transactions=[fine(1, None, "1.00"), fine(1, None, None, None), fine(1, 5, "2.50"), fine(1, 5, "2.50")])
    got = rows(O.order_fine_totals(O.fines(t)), "user_id", "fines", "fines_with_value", "total_fine_usd", "first_fine")
    assert got == [(5, 2, 2, Decimal("5.00"), LATER), (None, 2, 1, Decimal("1.00"), LATER)]


def test_all_observations_union_keeps_counts(spark, small_dir):
    from penscore.sources.tables import Tables

    t = Tables(spark, small_dir)
    parts = [f(t).count() for f in (O.customer_rating, O.reassign_rate, O.cancel_rate, O.plagiarism_rate, O.fine_rate)]
    allobs = O.all_observations(t)
    assert allobs.count() == sum(parts)
    assert [f.name for f in allobs.schema.fields][:5] == ["metrics_id", "order_id", "writer_id", "date_observation", "metrics_value"]
