"""Observation extractors: operational tables to per-event metric values.

Each extractor returns ``order_id, writer_id, date_observation, metrics_value``
(plus metric-specific columns). Filters are written before joins so they are
pushed into the Parquet scans, and every "keep one row per key" rule is an
aggregate of a struct (``min``/``max``), which combines map-side and therefore
stays cheap even for a writer who owns a large share of all rows.

Date bounds: ``date_start`` is a lower bound and ``end_date`` an optional upper
bound, both cut to midnight except the reassignment branch's lower bound, which
is used as given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType

from penscore.functions.columns import as_datetime, to_midnight, ts_lit
from penscore.sources.tables import Tables
from penscore.spec import (
    CANCEL_RATE,
    CUSTOMER_RATING,
    DEFAULT_DATE_START,
    DEFAULT_RULES,
    FINE_RATE,
    PLAGIARISM_RATE,
    REASSIGN_RATE,
    Rules,
)

FINE_TOTAL = DecimalType(28, 2)


def _bounded(c: Column, date_start, end_date, inclusive_start: bool = False, cut_start: bool = True) -> Column:
    start = to_midnight(date_start) if cut_start else as_datetime(date_start)
    cond = (c >= ts_lit(start)) if inclusive_start else (c > ts_lit(start))
    if end_date is not None:
        cond = cond & (c < ts_lit(to_midnight(end_date)))
    return cond


def real_order(rules: Rules = DEFAULT_RULES) -> Column:
    """Not a test order and not on the excluded site; NULL fails."""
    return (F.col("test_order") == 0) & (F.col("site_id") != rules.excluded_site)


def closed_order(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("state_id").isin(*rules.closed_states)


def _obs(order_id, writer_id, date_observation, value) -> list[Column]:
    return [
        F.col(order_id).cast(LongType()).alias("order_id") if isinstance(order_id, str) else order_id.alias("order_id"),
        F.col(writer_id).cast(LongType()).alias("writer_id") if isinstance(writer_id, str) else writer_id.alias("writer_id"),
        F.col(date_observation).alias("date_observation") if isinstance(date_observation, str) else date_observation.alias("date_observation"),
        value.cast(DoubleType()).alias("metrics_value"),
    ]


# --- customer rating -------------------------------------------------------


def eligible_rating_receivers(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Writer accounts that are not test users and hold no excluded role."""
    users = tables["users"].where(
        (F.col("user_type_id") == rules.writer_user_type) & (F.col("is_test_user") == 0)
    )
    excluded = tables["user_roles"].where(F.col("role_id") == rules.excluded_role).select("user_id")
    return users.join(excluded, "user_id", "left_anti").select("user_id")


def latest_rating_per_order_writer(ratings: DataFrame) -> DataFrame:
    """The greatest ``(date_upd, rating_id)`` per ``(order_id, receiver_id)``.

    NULL keys form their own groups. ``replaced`` counts the other rows of the
    group. A struct max combines partially on the map side, so a receiver with
    many order-less ratings never lands whole in one task.
    """
    agg = ratings.groupBy("order_id", "receiver_id").agg(
        F.max(F.struct("date_upd", "rating_id", "value_id", "is_active")).alias("last"),
        (F.count(F.lit(1)) - 1).alias("replaced"),
    )
    return agg.select(
        F.col("last.rating_id").alias("rating_id"),
        "receiver_id",
        "order_id",
        F.col("last.date_upd").alias("date_upd"),
        F.col("last.value_id").alias("value_id"),
        F.col("last.is_active").alias("is_active"),
        F.col("replaced").cast(LongType()),
    )


def customer_rating(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    writer_ids: DataFrame | Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One observation per rated (order, writer): the latest rating's stars.

    Without ``writer_ids`` only active ratings count; a non-empty list of
    writers replaces that test and inactive ratings count too.
    """
    ratings = tables["ratings"].where(_bounded(F.col("date_upd"), date_start, end_date))
    if isinstance(writer_ids, DataFrame) and writer_ids.isEmpty():
        writer_ids = None
    if writer_ids is None or (not isinstance(writer_ids, DataFrame) and len(writer_ids) == 0):
        ratings = ratings.where(F.col("is_active") == 1)
    elif isinstance(writer_ids, DataFrame):
        ids = writer_ids.select(F.col(writer_ids.columns[0]).cast(LongType()).alias("receiver_id"))
        ratings = ratings.join(ids, "receiver_id", "left_semi")
    else:
        ratings = ratings.where(F.col("receiver_id").isin([int(w) for w in writer_ids]))
    receivers = eligible_rating_receivers(tables, rules).withColumnRenamed("user_id", "receiver_id")
    ratings = ratings.join(receivers, "receiver_id", "left_semi")
    latest = latest_rating_per_order_writer(ratings)
    return latest.select(*_obs("order_id", "receiver_id", "date_upd", F.col("value_id")))


# --- reassignment ----------------------------------------------------------


def counted_reassignments(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reassignments of real, priced orders not in progress, with the reason text."""
    orders = tables["work_orders"].where(
        real_order(rules) & (F.col("order_total_usd") > 0) & (F.col("state_id") != rules.in_progress_state)
    )
    reasg = tables["reassignments"].where(
        _bounded(F.col("date_create"), date_start, end_date, cut_start=False)
    )
    reasg = reasg.join(orders.select("order_id"), "order_id", "left_semi")
    reasons = tables["reasons"].select(F.col("id").alias("reason_id"), F.col("name").alias("reason"))
    return reasg.join(reasons, "reason_id", "left")


def reassign_rate(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """1 per counted reassignment, 0 per closed real priced order with a writer.

    The end date bounds only the reassignment branch; closed orders appear
    whether or not they were reassigned.
    """
    ones = counted_reassignments(tables, date_start, end_date, rules).select(
        *_obs("order_id", "writer_id", "date_create", F.lit(1.0)), F.col("reason").cast(StringType())
    )
    zeros = (
        tables["work_orders"]
        .where(
            real_order(rules)
            & closed_order(rules)
            & (F.col("order_total_usd") > 0)
            & F.col("writer_id").isNotNull()
            & (F.col("order_date") > ts_lit(to_midnight(date_start)))
        )
        .select(*_obs("order_id", "writer_id", "date_state_change", F.lit(0.0)), F.lit(None).cast(StringType()).alias("reason"))
    )
    return ones.unionByName(zeros)


def reassignments_by_reason(counted: DataFrame) -> DataFrame:
    """Counted reassignments and distinct writers per reason text, as stored."""
    return counted.groupBy("reason").agg(
        F.count(F.lit(1)).cast(LongType()).alias("reassignments"),
        F.countDistinct("writer_id").cast(LongType()).alias("writers"),
    )


# --- cancellation ----------------------------------------------------------


def cancel_rate(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """0 for a completed and 1 for a cancelled closed, paid, real order with a writer."""
    orders = tables["work_orders"].where(
        (F.col("is_paid_order") == 1)
        & real_order(rules)
        & closed_order(rules)
        & F.col("writer_id").isNotNull()
        & _bounded(F.col("order_date"), date_start, end_date)
    )
    value = F.when(F.col("state_id") == rules.completed_state, F.lit(0.0)).otherwise(F.lit(1.0))
    return orders.select(*_obs("order_id", "writer_id", "date_state_change", value))


# --- plagiarism ------------------------------------------------------------


def complete_enough(rules: Rules = DEFAULT_RULES) -> Column:
    """``words_count / (pages * words_per_page) >= 19/20`` in exact integer arithmetic.

    Zero or NULL pages and NULL word counts give NULL, which drops the row.
    """
    words = F.col("words_count").cast(LongType()) * rules.min_completeness_den
    need = F.col("pages").cast(LongType()) * (rules.words_per_page * rules.min_completeness_num)
    return F.when(F.col("pages") > 0, words >= need).when(F.col("pages") < 0, words <= need)


def completeness(rules: Rules = DEFAULT_RULES) -> Column:
    return F.try_divide(
        F.col("words_count").cast(DoubleType()),
        (F.col("pages").cast(LongType()) * rules.words_per_page).cast(DoubleType()),
    )


def complete_revisions(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every (revision, product of its order) pair with enough words for the pages."""
    rev = tables["revisions"].select("revision_id", "order_id", "words_count")
    prod = tables["products"].select("product_id", "order_id", "pages")
    pairs = rev.join(prod, "order_id").where(complete_enough(rules))
    return pairs.select(
        "revision_id", "product_id", "order_id", completeness(rules).alias("completeness")
    )


def plagiarism_rate(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """1 if the first checked complete revision matched >= 10 percent, per (order, uploader).

    Per group the least (revision_id, updated_at, external_percent) combination
    decides, a missing date ranking after every date. Reports are first reduced to the least one per revision and the
    products act only as an existence test, so the product and report fan-out
    never reaches the final shuffle.
    """
    orders = tables["work_orders"].where(
        real_order(rules) & _bounded(F.col("order_date"), date_start, end_date, inclusive_start=True)
    )
    prod = tables["products"].select("order_id", "pages")
    rev = tables["revisions"].join(orders.select("order_id"), "order_id", "left_semi")
    rev = rev.alias("r").join(
        prod.alias("p"),
        (F.col("r.order_id") == F.col("p.order_id")) & complete_enough(rules),
        "left_semi",
    )
    # A report without a date loses to any dated report of the same revision.
    reports = (
        tables["similarity_reports"]
        .where(F.col("external_percent").isNotNull())
        .groupBy("revision_id")
        .agg(
            F.min(
                F.struct(F.col("updated_at").isNull().alias("undated"), "updated_at", "external_percent")
            ).alias("rep")
        )
    )
    checked = rev.join(reports, "revision_id")
    best = checked.groupBy("order_id", "upload_user_id").agg(
        F.min(
            F.struct(
                "revision_id",
                F.col("rep.undated").alias("undated"),
                F.col("rep.updated_at").alias("updated_at"),
                F.col("rep.external_percent").alias("external_percent"),
            )
        ).alias("b")
    )
    value = F.when(F.col("b.external_percent") >= rules.plagiarism_percent, F.lit(1.0)).otherwise(F.lit(0.0))
    return best.select(*_obs("order_id", "upload_user_id", F.col("b.updated_at"), value))


# --- fines -----------------------------------------------------------------


def fines(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed fine transactions, repeats kept."""
    return tables["balance_transactions"].where(
        (F.col("state_id") == rules.done_transaction_state) & (F.col("type") == rules.fine_transaction_type)
    )


def order_fine_totals(fine_rows: DataFrame) -> DataFrame:
    """Per (order, fined user): fines, fines with an amount, total and first date."""
    return fine_rows.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("fines"),
        F.count("value_usd").cast(LongType()).alias("fines_with_value"),
        F.coalesce(F.sum("value_usd"), F.lit(0)).cast(FINE_TOTAL).alias("total_fine_usd"),
        F.min("date_state_change").alias("first_fine"),
    )


def fine_order_partials(only: Column | None = None) -> list[Column]:
    """Aggregates of one order's fines that can be resolved once its order is known.

    A fine's user falls back to the order's writer and its date to the order
    date, neither known while the fines are aggregated. Splitting the fines by
    which of the two is missing keeps the least (date, user) computable from
    four small partial values, so fines are reduced per order before any join
    (and a stream of fines can be aggregated before its orders arrive).
    ``only`` restricts the aggregates to the rows it marks as fines.
    """
    u, d = F.col("user_id"), F.col("date_state_change")
    fine = F.lit(True) if only is None else only
    known, orphan = fine & u.isNotNull(), fine & u.isNull()
    return [
        F.min(F.when(known & d.isNotNull(), F.struct(d.alias("d"), u.alias("u")))).alias("fa"),
        F.min(F.when(known & d.isNull(), u)).alias("fb_user"),
        F.min(F.when(orphan & d.isNotNull(), d)).alias("fc_date"),
        F.count(F.when(orphan & d.isNull(), F.lit(1))).alias("fd_n"),
        F.count(F.when(known, F.lit(1))).alias("known_n"),
        F.count(F.when(known, F.col("value_usd"))).alias("known_values"),
        F.sum(F.when(known, F.col("value_usd"))).alias("known_usd"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_n"),
        F.count(F.when(orphan, F.col("value_usd"))).alias("orphan_values"),
        F.sum(F.when(orphan, F.col("value_usd"))).alias("orphan_usd"),
    ]


def resolve_order_fines(orders_with_partials: DataFrame) -> DataFrame:
    """Turn per-order fine partials plus the order's columns into one observation.

    Expects ``order_id, writer_id, order_date, writer_total`` and the columns of
    ``fine_order_partials`` (NULL or 0 for an order without fines).
    """
    w, od = F.col("writer_id"), F.col("order_date")
    has_w = w.isNotNull()

    def cand(cond: Column, d: Column, u: Column) -> Column:
        return F.when(cond, F.struct(d.alias("d"), u.alias("u")))

    least = F.least(
        F.col("fa"),
        cand(F.col("fb_user").isNotNull(), od, F.col("fb_user")),
        cand(F.col("fc_date").isNotNull() & has_w, F.col("fc_date"), w),
        cand((F.coalesce(F.col("fd_n"), F.lit(0)) > 0) & has_w, od, w),
    )
    known_n = F.coalesce(F.col("known_n"), F.lit(0))
    orphan_n = F.when(has_w, F.coalesce(F.col("orphan_n"), F.lit(0))).otherwise(F.lit(0))
    any_fines = (F.coalesce(F.col("known_n"), F.lit(0)) + F.coalesce(F.col("orphan_n"), F.lit(0))) > 0
    values = F.coalesce(F.col("known_values"), F.lit(0)) + F.when(has_w, F.coalesce(F.col("orphan_values"), F.lit(0))).otherwise(F.lit(0))
    usd = F.coalesce(F.col("known_usd"), F.lit(0)) + F.when(has_w, F.coalesce(F.col("orphan_usd"), F.lit(0))).otherwise(F.lit(0))
    kept = orders_with_partials.where(F.when(any_fines, (known_n + orphan_n) > 0).otherwise(has_w))
    return kept.select(
        F.col("order_id"),
        F.when(any_fines, least["u"]).otherwise(w).cast(LongType()).alias("writer_id"),
        F.when(any_fines, least["d"]).otherwise(od).alias("date_observation"),
        F.when(any_fines, values).otherwise(F.lit(0)).cast(DoubleType()).alias("metrics_value"),
        F.col("writer_total"),
        F.when(any_fines, usd).otherwise(F.lit(0)).cast(FINE_TOTAL).alias("total_fine_usd"),
    )


def fined_orders(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return tables["work_orders"].where(
        (F.col("is_paid_order") == 1)
        & real_order(rules)
        & closed_order(rules)
        & _bounded(F.col("order_date"), date_start, end_date)
    ).select("order_id", "writer_id", "order_date", "writer_total")


def fine_rate(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    grain: str = "order",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Number of fines per closed paid real order, charged to a fined user.

    ``grain="order"`` gives one row per order charged to the least
    (date, user) fine; ``grain="order_writer"`` one row per order and fined
    user, each charged only their own fines. Fines are reduced per order (or
    per order and user) before they meet the orders.
    """
    orders = fined_orders(tables, date_start, end_date, rules)
    fine_rows = fines(tables, rules)
    if grain == "order":
        partials = fine_rows.groupBy("order_id").agg(*fine_order_partials())
        return resolve_order_fines(orders.join(partials, "order_id", "left"))
    if grain != "order_writer":
        raise ValueError(f"unknown fine grain {grain!r}")
    per_user = fine_rows.groupBy("order_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value_usd").alias("n_values"),
        F.sum("value_usd").alias("usd"),
        F.min("date_state_change").alias("first_date"),
        F.count(F.when(F.col("date_state_change").isNull(), F.lit(1))).alias("undated"),
    )
    joined = orders.join(per_user, "order_id", "left")
    with_fines = joined.where(F.col("n").isNotNull())
    charged = with_fines.select(
        "order_id",
        F.coalesce(F.col("user_id"), F.col("writer_id")).alias("u"),
        F.least(F.col("first_date"), F.when(F.col("undated") > 0, F.col("order_date"))).alias("d"),
        "n_values",
        "usd",
        "writer_total",
    ).where(F.col("u").isNotNull())
    per_order_user = charged.groupBy("order_id", "u").agg(
        F.min("d").alias("date_observation"),
        F.sum("n_values").cast(DoubleType()).alias("metrics_value"),
        F.coalesce(F.sum("usd"), F.lit(0)).cast(FINE_TOTAL).alias("total_fine_usd"),
        F.first("writer_total").alias("writer_total"),
    )
    without = joined.where(F.col("n").isNull() & F.col("writer_id").isNotNull()).select(
        "order_id",
        F.col("writer_id").cast(LongType()).alias("writer_id"),
        F.col("order_date").alias("date_observation"),
        F.lit(0.0).alias("metrics_value"),
        "writer_total",
        F.lit(0).cast(FINE_TOTAL).alias("total_fine_usd"),
    )
    return per_order_user.select(
        "order_id",
        F.col("u").cast(LongType()).alias("writer_id"),
        "date_observation",
        "metrics_value",
        "writer_total",
        "total_fine_usd",
    ).unionByName(without)


# --- all metrics -----------------------------------------------------------

EXTRACTORS = {
    CUSTOMER_RATING: customer_rating,
    REASSIGN_RATE: reassign_rate,
    CANCEL_RATE: cancel_rate,
    PLAGIARISM_RATE: plagiarism_rate,
    FINE_RATE: fine_rate,
}


def tag(obs: DataFrame, metrics_id: int) -> DataFrame:
    """Tag observations with their metric and give them the shared column set."""
    cols = {c: F.col(c) for c in obs.columns}
    return obs.select(
        F.lit(metrics_id).cast(IntegerType()).alias("metrics_id"),
        F.col("order_id"),
        F.col("writer_id"),
        F.col("date_observation"),
        F.col("metrics_value"),
        cols.get("reason", F.lit(None)).cast(StringType()).alias("reason"),
        cols.get("writer_total", F.lit(None)).cast(DecimalType(18, 2)).alias("writer_total"),
        cols.get("total_fine_usd", F.lit(None)).cast(FINE_TOTAL).alias("total_fine_usd"),
    )


def all_observations(
    tables: Tables,
    date_start: datetime = DEFAULT_DATE_START,
    end_date: datetime | None = None,
    metrics: Sequence[int] = (CUSTOMER_RATING, REASSIGN_RATE, CANCEL_RATE, PLAGIARISM_RATE, FINE_RATE),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The observations of several metrics in one table, keyed by ``metrics_id``."""
    parts = [tag(EXTRACTORS[m](tables, date_start, end_date, rules=rules), m) for m in metrics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
