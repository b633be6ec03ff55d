"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is a complete query over views named like the operational
tables. They restate the rules directly and naively (for example, replayed
scores rescore every prefix and the summary series carries every writer to
every cutoff), so they serve as an independent check of the Spark plans on
small data; they are not meant to run at scale.
"""

from __future__ import annotations

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
START = "TIMESTAMP '2018-01-01 00:00:00'"
REFRESH_START = "TIMESTAMP '2017-01-01 00:00:00'"
END = "TIMESTAMP '2024-07-01 00:00:00'"
SCORE_AS_OF = "TIMESTAMP '2024-01-01 00:00:00'"
HISTORY_AS_OF = "TIMESTAMP '2022-07-01 00:00:00'"
RUN_TIME = "TIMESTAMP '2025-03-01 00:00:00'"
RESUME_STOP = "TIMESTAMP '2023-01-01 00:00:00'"

# Stored names of the five built-in metrics, by id.
METRIC_NAME = (
    "CASE metrics_id WHEN 1 THEN 'customer rating metric' WHEN 2 THEN 'reassign rate metric' "
    "WHEN 3 THEN 'cancel rating metric' WHEN 4 THEN 'plag rate metric' WHEN 5 THEN 'fine rate metric' END"
)


def _close(old: str, new: str) -> str:
    return f"(abs(coalesce({old}, 0) - coalesce({new}, 0)) <= 1e-8 + 1e-5 * abs(coalesce({new}, 0)))"


# --- observation CTEs ------------------------------------------------------


def cancel_cte(start: str = START, end: str | None = None, name: str = "cancel_obs") -> str:
    bound = f" AND order_date < {end}" if end else ""
    return f"""{name} AS (
  SELECT order_id, writer_id, date_state_change AS date_observation,
         CAST(CASE WHEN state_id = 3 THEN 0 ELSE 1 END AS DOUBLE) AS metrics_value
  FROM work_orders
  WHERE is_paid_order = 1 AND test_order = 0 AND site_id <> 31 AND state_id IN (3, 4, 5, 6)
    AND writer_id IS NOT NULL AND order_date > {start}{bound})"""


def rating_cte(start: str = START, end: str | None = None, selected: bool = False, name: str = "rating_obs") -> str:
    bound = f" AND r.date_upd < {end}" if end else ""
    pick = "r.receiver_id IN (SELECT user_id FROM users WHERE user_id % 3 = 0)" if selected else "r.is_active = 1"
    return f"""{name}_elig AS (
  SELECT user_id FROM users
  WHERE user_type_id = 2 AND is_test_user = 0
    AND user_id NOT IN (SELECT user_id FROM user_roles WHERE role_id = 20)),
{name}_cand AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.order_id, r.receiver_id ORDER BY r.date_upd DESC, r.rating_id DESC) AS rn
  FROM ratings r JOIN {name}_elig e ON e.user_id = r.receiver_id
  WHERE r.date_upd > {start}{bound} AND {pick}),
{name} AS (
  SELECT order_id, receiver_id AS writer_id, date_upd AS date_observation, CAST(value_id AS DOUBLE) AS metrics_value
  FROM {name}_cand WHERE rn = 1)"""


def reassign_cte(start: str = START, end: str | None = None, name: str = "reassign_obs") -> str:
    bound = f" AND ra.date_create < {end}" if end else ""
    return f"""{name} AS (
  SELECT ra.order_id, ra.writer_id, ra.date_create AS date_observation, CAST(1 AS DOUBLE) AS metrics_value, rs.name AS reason
  FROM reassignments ra LEFT JOIN reasons rs ON rs.id = ra.reason_id
  WHERE ra.date_create > {start}{bound}
    AND ra.order_id IN (SELECT order_id FROM work_orders
                        WHERE test_order = 0 AND site_id <> 31 AND order_total_usd > 0 AND state_id <> 2)
  UNION ALL
  SELECT order_id, writer_id, date_state_change, CAST(0 AS DOUBLE), CAST(NULL AS VARCHAR)
  FROM work_orders
  WHERE test_order = 0 AND site_id <> 31 AND state_id IN (3, 4, 5, 6) AND order_total_usd > 0
    AND writer_id IS NOT NULL AND order_date > {start})"""


def plagiarism_cte(start: str = START, end: str | None = None, name: str = "plag_obs") -> str:
    bound = f" AND o.order_date < {end}" if end else ""
    return f"""{name}_combo AS (
  SELECT r.order_id, r.upload_user_id, r.revision_id, s.updated_at, s.external_percent,
         row_number() OVER (PARTITION BY r.order_id, r.upload_user_id
                            ORDER BY r.revision_id, s.updated_at, s.external_percent) AS rn
  FROM revisions r
  JOIN work_orders o ON o.order_id = r.order_id
  JOIN products p ON p.order_id = r.order_id
  JOIN similarity_reports s ON s.revision_id = r.revision_id
  WHERE o.order_date >= {start}{bound} AND o.test_order = 0 AND o.site_id <> 31
    AND s.external_percent IS NOT NULL AND p.pages <> 0
    AND CAST(r.words_count AS DECIMAL(38, 6)) / (CAST(p.pages AS DECIMAL(38, 6)) * 255) >= 0.95),
{name} AS (
  SELECT order_id, upload_user_id AS writer_id, updated_at AS date_observation,
         CAST(CASE WHEN external_percent >= 10 THEN 1 ELSE 0 END AS DOUBLE) AS metrics_value
  FROM {name}_combo WHERE rn = 1)"""


def fine_cte(start: str = START, end: str | None = None, by_writer: bool = False, name: str = "fine_obs") -> str:
    bound = f" AND order_date < {end}" if end else ""
    head = f"""{name}_orders AS (
  SELECT * FROM work_orders
  WHERE is_paid_order = 1 AND test_order = 0 AND site_id <> 31 AND state_id IN (3, 4, 5, 6)
    AND order_date > {start}{bound}),
{name}_fines AS (
  SELECT o.order_id, coalesce(t.user_id, o.writer_id) AS u, coalesce(t.date_state_change, o.order_date) AS d, t.value_usd
  FROM {name}_orders o JOIN balance_transactions t ON t.order_id = o.order_id AND t.state_id = 2 AND t.type = 9),
{name}_none AS (
  SELECT order_id, writer_id, order_date AS date_observation, CAST(0 AS DOUBLE) AS metrics_value, writer_total,
         CAST(0 AS DECIMAL(28, 2)) AS total_fine_usd
  FROM {name}_orders WHERE writer_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM {name}_fines))"""
    if by_writer:
        body = f"""{name}_kept AS (
  SELECT order_id, u, min(d) AS d, count(value_usd) AS n, sum(value_usd) AS usd
  FROM {name}_fines WHERE u IS NOT NULL GROUP BY order_id, u)"""
    else:
        body = f"""{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY d, u) AS rn FROM {name}_fines WHERE u IS NOT NULL),
{name}_kept AS (
  SELECT order_id, max(CASE WHEN rn = 1 THEN u END) AS u, max(CASE WHEN rn = 1 THEN d END) AS d,
         count(value_usd) AS n, sum(value_usd) AS usd
  FROM {name}_ranked GROUP BY order_id)"""
    return f"""{head},
{body},
{name} AS (
  SELECT k.order_id, k.u AS writer_id, k.d AS date_observation, CAST(k.n AS DOUBLE) AS metrics_value, o.writer_total,
         CAST(coalesce(k.usd, 0) AS DECIMAL(28, 2)) AS total_fine_usd
  FROM {name}_kept k JOIN {name}_orders o ON o.order_id = k.order_id
  UNION ALL SELECT * FROM {name}_none)"""


def all_obs_cte(start: str = START, name: str = "all_obs") -> str:
    return f"""{rating_cte(start)},
{reassign_cte(start)},
{cancel_cte(start)},
{plagiarism_cte(start)},
{fine_cte(start)},
{name} AS (
  SELECT 1 AS metrics_id, order_id, writer_id, date_observation, metrics_value, CAST(NULL AS VARCHAR) AS reason,
         CAST(NULL AS DECIMAL(18, 2)) AS writer_total, CAST(NULL AS DECIMAL(28, 2)) AS total_fine_usd FROM rating_obs
  UNION ALL SELECT 2, order_id, writer_id, date_observation, metrics_value, reason, NULL, NULL FROM reassign_obs
  UNION ALL SELECT 3, order_id, writer_id, date_observation, metrics_value, NULL, NULL, NULL FROM cancel_obs
  UNION ALL SELECT 4, order_id, writer_id, date_observation, metrics_value, NULL, NULL, NULL FROM plag_obs
  UNION ALL SELECT 5, order_id, writer_id, date_observation, metrics_value, NULL, writer_total, total_fine_usd FROM fine_obs)"""


def scores_cte(source: str, name: str = "scores", where: str = "TRUE") -> str:
    return f"""{name} AS (
  SELECT metrics_id, writer_id, avg(metrics_value) AS metrics_value, count(order_id) AS observation_count,
         stddev_samp(metrics_value) AS sd, max(date_observation) AS date_observation
  FROM {source} WHERE writer_id IS NOT NULL AND {where} GROUP BY metrics_id, writer_id)"""


def score_columns(src: str = "scores") -> str:
    return (
        f"{src}.metrics_id, {src}.writer_id, {src}.metrics_value, {src}.observation_count, "
        f"{src}.sd / nullif(sqrt({src}.observation_count), 0) AS std_error, {src}.date_observation, "
        "CAST(0.8 AS DOUBLE) AS top_quantile"
    )


def summary_select(source: str = "scores", min_obs: int = 50, extra: str = "") -> str:
    ok = f"observation_count >= {min_obs}"
    return f"""SELECT metrics_id{extra}, {METRIC_NAME} AS metrics_name,
       quantile_cont(metrics_value, 0.5) AS median, quantile_cont(metrics_value, 0.2) AS q20,
       quantile_cont(metrics_value, 0.8) AS q80, CAST(1.0 AS DOUBLE) AS ban_threshold,
       avg(CASE WHEN {ok} THEN sd END) AS mean_std,
       stddev_samp(CASE WHEN {ok} THEN metrics_value END) AS std_mean,
       stddev_samp(CASE WHEN {ok} THEN metrics_value END) / nullif(avg(CASE WHEN {ok} THEN sd END), 0) AS signal2noise_ratio
FROM {source} GROUP BY metrics_id{extra}"""


def latest_cte(name: str = "latest", where: str = "TRUE") -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY metrics_id, writer_id ORDER BY id DESC) AS rn
    FROM score_history WHERE {where}) WHERE rn = 1)"""


def bounds_cte(period: int = HOUR_US, tail: bool = False, name: str = "bounds") -> str:
    n = f"span // {period} + 1" if tail else f"CASE WHEN span > 0 THEN (span - 1) // {period} ELSE 0 END"
    return f"""{name}_raw AS (
  SELECT metrics_id, min(date_observation) AS t0, max(date_observation) AS t1,
         epoch_us(max(date_observation)) - epoch_us(min(date_observation)) AS span
  FROM all_obs WHERE date_observation IS NOT NULL GROUP BY metrics_id),
{name} AS (SELECT *, {n} AS n_cut FROM {name}_raw)"""


def bucket_cte(period: int = HOUR_US, name: str = "bucketed") -> str:
    k = f"(epoch_us(o.date_observation) - epoch_us(b.t0)) // {period} + 1"
    return f"""{name} AS (
  SELECT o.*, CASE WHEN o.date_observation IS NOT NULL AND {k} <= b.n_cut THEN {k} END AS k
  FROM all_obs o LEFT JOIN bounds b ON b.metrics_id = o.metrics_id)"""


def replay_scores_cte(period: int = HOUR_US, name: str = "replayed") -> str:
    """Every (writer, cutoff) where the writer gained rows, scored on its whole prefix."""
    cut = f"make_timestamp(epoch_us(b.t0) + ev.k * {period})"
    return f"""{name}_ev AS (
  SELECT DISTINCT metrics_id, writer_id, k FROM bucketed WHERE k IS NOT NULL AND writer_id IS NOT NULL),
{name} AS (
  SELECT ev.metrics_id, ev.writer_id, ev.k, {cut} AS as_of,
         avg(o.metrics_value) AS metrics_value, count(o.order_id) AS observation_count,
         stddev_samp(o.metrics_value) AS sd, max(o.date_observation) AS date_observation
  FROM {name}_ev ev JOIN bounds b ON b.metrics_id = ev.metrics_id
  JOIN all_obs o ON o.metrics_id = ev.metrics_id AND o.writer_id = ev.writer_id AND o.date_observation < {cut}
  GROUP BY ev.metrics_id, ev.writer_id, ev.k, b.t0)"""


REPLAY_COLUMNS = (
    "metrics_id, writer_id, k, as_of, metrics_value, observation_count, "
    "sd / nullif(sqrt(observation_count), 0) AS std_error, date_observation, CAST(0.8 AS DOUBLE) AS top_quantile"
)


def change_walk_cte(rows: str, seed: str | None, name: str = "walk") -> str:
    """The sequential change fold: keep a row when it differs from the last kept one."""
    changed = " OR ".join(
        [
            "s.observation_count IS DISTINCT FROM w.lc",
            "NOT " + _close("w.lv", "s.metrics_value"),
            "NOT " + _close("w.ls", "s.std_error"),
            "NOT " + _close("w.lt", "s.top_quantile"),
        ]
    )
    if seed:
        start = f"""SELECT r.metrics_id, r.writer_id, 0 AS i, sd.metrics_value AS lv, sd.std_error AS ls,
         sd.top_quantile AS lt, sd.observation_count AS lc, FALSE AS keep
  FROM (SELECT DISTINCT metrics_id, writer_id FROM {name}_seq) r
  JOIN {seed} sd ON sd.metrics_id = r.metrics_id AND sd.writer_id = r.writer_id
  UNION ALL
  SELECT q.metrics_id, q.writer_id, q.i, q.metrics_value, q.std_error, q.top_quantile, q.observation_count, TRUE
  FROM {name}_seq q WHERE q.i = 1
    AND NOT EXISTS (SELECT 1 FROM {seed} sd WHERE sd.metrics_id = q.metrics_id AND sd.writer_id = q.writer_id)"""
    else:
        start = f"""SELECT metrics_id, writer_id, i, metrics_value AS lv, std_error AS ls, top_quantile AS lt,
         observation_count AS lc, TRUE AS keep
  FROM {name}_seq WHERE i = 1"""
    return f"""{name}_seq AS (
  SELECT *, row_number() OVER (PARTITION BY metrics_id, writer_id ORDER BY k) AS i FROM {rows}),
{name}(metrics_id, writer_id, i, lv, ls, lt, lc, keep) AS (
  {start}
  UNION ALL
  SELECT metrics_id, writer_id, i,
         CASE WHEN keep THEN nv ELSE lv END, CASE WHEN keep THEN ns ELSE ls END,
         CASE WHEN keep THEN nt ELSE lt END, CASE WHEN keep THEN nc ELSE lc END, keep
  FROM (
    SELECT s.metrics_id, s.writer_id, s.i, w.lv, w.ls, w.lt, w.lc, s.metrics_value AS nv, s.std_error AS ns,
           s.top_quantile AS nt, s.observation_count AS nc, ({changed}) AS keep
    FROM {name} w JOIN {name}_seq s ON s.metrics_id = w.metrics_id AND s.writer_id = w.writer_id AND s.i = w.i + 1))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _with_recursive(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n"


# --- observations ----------------------------------------------------------

OBS_CANCEL_RATE = _with(cancel_cte()) + "SELECT * FROM cancel_obs"
OBS_CANCEL_RATE_BOUNDED = _with(cancel_cte(end=END)) + "SELECT * FROM cancel_obs"
OBS_CUSTOMER_RATING = _with(rating_cte()) + "SELECT * FROM rating_obs"
OBS_CUSTOMER_RATING_BOUNDED = _with(rating_cte(end=END)) + "SELECT * FROM rating_obs"
OBS_CUSTOMER_RATING_SELECTED = _with(rating_cte(selected=True)) + "SELECT * FROM rating_obs"
OBS_REASSIGN_RATE = _with(reassign_cte()) + "SELECT * FROM reassign_obs"
OBS_REASSIGN_RATE_BOUNDED = _with(reassign_cte(end=END)) + "SELECT * FROM reassign_obs"
OBS_PLAGIARISM_RATE = _with(plagiarism_cte()) + "SELECT * FROM plag_obs"
OBS_PLAGIARISM_RATE_BOUNDED = _with(plagiarism_cte(end=END)) + "SELECT * FROM plag_obs"
OBS_FINE_RATE = _with(fine_cte()) + "SELECT * FROM fine_obs"
OBS_FINE_RATE_BOUNDED = _with(fine_cte(end=END)) + "SELECT * FROM fine_obs"
OBS_FINE_RATE_BY_WRITER = _with(fine_cte(by_writer=True)) + "SELECT * FROM fine_obs"
ALL_OBSERVATIONS = _with(all_obs_cte()) + "SELECT * FROM all_obs"

ELIGIBLE_RATING_RECEIVERS = """SELECT user_id FROM users
WHERE user_type_id = 2 AND is_test_user = 0
  AND user_id NOT IN (SELECT user_id FROM user_roles WHERE role_id = 20)"""

LATEST_RATING_PER_ORDER_WRITER = """SELECT rating_id, receiver_id, order_id, date_upd, value_id, is_active, replaced FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, receiver_id ORDER BY date_upd DESC NULLS LAST, rating_id DESC) AS rn,
         count(*) OVER (PARTITION BY order_id, receiver_id) - 1 AS replaced
  FROM ratings) WHERE rn = 1"""

ORDER_FINE_TOTALS = """SELECT order_id, user_id, count(*) AS fines, count(value_usd) AS fines_with_value,
       CAST(coalesce(sum(value_usd), 0) AS DECIMAL(28, 2)) AS total_fine_usd, min(date_state_change) AS first_fine
FROM balance_transactions WHERE state_id = 2 AND type = 9 GROUP BY order_id, user_id"""

COMPLETE_REVISIONS = """SELECT r.revision_id, p.product_id, r.order_id,
       CAST(r.words_count AS DOUBLE) / (CAST(p.pages AS DOUBLE) * 255) AS completeness
FROM revisions r JOIN products p ON p.order_id = r.order_id
WHERE p.pages <> 0 AND CAST(r.words_count AS DECIMAL(38, 6)) / (CAST(p.pages AS DECIMAL(38, 6)) * 255) >= 0.95"""

REASSIGNMENTS_BY_REASON = _with(reassign_cte()) + """SELECT reason, count(*) AS reassignments, count(DISTINCT writer_id) AS writers
FROM reassign_obs WHERE metrics_value = 1 GROUP BY reason"""

# --- scores and summaries --------------------------------------------------

WRITER_SCORES = _with(all_obs_cte(), scores_cte("all_obs")) + f"SELECT {score_columns()} FROM scores"

CANCEL_RATE_WRITER_SCORES = (
    _with(cancel_cte(), "c AS (SELECT 3 AS metrics_id, * FROM cancel_obs)", scores_cte("c"))
    + f"SELECT {score_columns()} FROM scores"
)

METRIC_SUMMARY = _with(all_obs_cte(), scores_cte("all_obs")) + summary_select()

SCORES_AT_TIME = (
    _with(all_obs_cte(), scores_cte("all_obs", where=f"date_observation < {SCORE_AS_OF}"))
    + f"""SELECT metrics_id, writer_id, {SCORE_AS_OF} AS as_of, metrics_value, observation_count,
       sd / nullif(sqrt(observation_count), 0) AS std_error, date_observation, CAST(0.8 AS DOUBLE) AS top_quantile
FROM scores"""
)

METRIC_SUMMARY_AT_TIME = _with(
    all_obs_cte(),
    scores_cte("all_obs", where=f"date_observation < {SCORE_AS_OF}"),
    f"s2 AS (SELECT *, {SCORE_AS_OF} AS as_of FROM scores)",
) + summary_select("s2", extra=", as_of")


def _scorecard() -> str:
    parts = []
    for mid, pre in ((1, "rating"), (2, "reassign"), (3, "cancel"), (4, "plagiarism"), (5, "fine")):
        parts += [
            f"max(CASE WHEN metrics_id = {mid} THEN metrics_value END) AS {pre}_value",
            f"max(CASE WHEN metrics_id = {mid} THEN observation_count END) AS {pre}_count",
            f"max(CASE WHEN metrics_id = {mid} THEN std_error END) AS {pre}_std_error",
        ]
    return (
        _with(all_obs_cte(), scores_cte("all_obs"), f"ws AS (SELECT {score_columns()} FROM scores)")
        + "SELECT writer_id, "
        + ", ".join(parts)
        + ", max(date_observation) AS last_observation FROM ws GROUP BY writer_id"
    )


WRITER_SCORECARD = _scorecard()

FINE_RATE_WRITER_SCORES_BY_WRITER = _with(
    fine_cte(by_writer=True),
    "f AS (SELECT 5 AS metrics_id, * FROM fine_obs)",
    """scores AS (
  SELECT metrics_id, writer_id, avg(metrics_value) AS metrics_value, count(order_id) AS observation_count,
         stddev_samp(metrics_value) AS sd, max(date_observation) AS date_observation,
         sum(total_fine_usd) AS total_fine_usd
  FROM f WHERE writer_id IS NOT NULL GROUP BY metrics_id, writer_id)""",
) + f"SELECT {score_columns()}, CAST(total_fine_usd AS DECIMAL(38, 2)) AS total_fine_usd FROM scores"

WRITER_TOP_QUANTILE = _with(all_obs_cte(), scores_cte("all_obs")) + """SELECT metrics_id, writer_id, metrics_value,
       observation_count, sd / nullif(sqrt(observation_count), 0) AS std_error, date_observation,
       CASE WHEN metrics_value IS NOT NULL THEN
         cume_dist() OVER (PARTITION BY metrics_id, metrics_value IS NULL ORDER BY metrics_value) END AS top_quantile
FROM scores"""

# --- replay ----------------------------------------------------------------

REPLAY_BOUNDS = _with(all_obs_cte(), bounds_cte()) + (
    "SELECT metrics_id, t0 AS first_observation, t1 AS last_observation, n_cut AS cutoff_count FROM bounds"
)

REPLAY_CUTOFFS = _with(
    all_obs_cte(),
    bounds_cte(),
    f"""grid AS (
  SELECT metrics_id, k, make_timestamp(epoch_us(t0) + k * {HOUR_US}) AS as_of
  FROM (SELECT metrics_id, t0, unnest(generate_series(1, n_cut)) AS k FROM bounds WHERE n_cut >= 1))""",
    """dated AS (
  SELECT metrics_id, date_observation AS d, count(*) AS n FROM all_obs
  WHERE date_observation IS NOT NULL GROUP BY metrics_id, date_observation)""",
    """cum AS (SELECT metrics_id, d, sum(n) OVER (PARTITION BY metrics_id ORDER BY d) AS seen FROM dated)""",
) + """SELECT g.metrics_id, g.k, g.as_of, coalesce(c.seen, 0) AS observations_seen
FROM grid g ASOF LEFT JOIN cum c ON c.metrics_id = g.metrics_id AND g.as_of > c.d"""

OBSERVATION_BUCKETS = _with(all_obs_cte(), bounds_cte(), bucket_cte()) + (
    "SELECT metrics_id, order_id, writer_id, date_observation, metrics_value, k FROM bucketed"
)


def _scores_as_of(period: int = HOUR_US, tail: bool = False) -> str:
    return _with(all_obs_cte(), bounds_cte(period, tail), bucket_cte(period), replay_scores_cte(period)) + (
        f"SELECT {REPLAY_COLUMNS} FROM replayed"
    )


SCORES_AS_OF = _scores_as_of()
SCORES_AS_OF_TAIL = _scores_as_of(tail=True)
DAILY_SCORES_AS_OF = _scores_as_of(DAY_US)

SUMMARIES_AS_OF = _with(
    all_obs_cte(),
    bounds_cte(),
    bucket_cte(),
    replay_scores_cte(),
    "carried AS (SELECT *, lead(k) OVER (PARTITION BY metrics_id, writer_id ORDER BY k) AS next_k FROM replayed)",
    """grid AS (SELECT metrics_id, t0, unnest(generate_series(1, n_cut)) AS k FROM bounds WHERE n_cut >= 1)""",
    """pop AS (
  SELECT g.metrics_id, g.k, c.metrics_value, c.observation_count, c.sd
  FROM grid g JOIN carried c ON c.metrics_id = g.metrics_id AND c.k <= g.k AND (c.next_k IS NULL OR c.next_k > g.k))""",
    """stats AS (
  SELECT metrics_id, k, quantile_cont(metrics_value, 0.5) AS median, quantile_cont(metrics_value, 0.2) AS q20,
         quantile_cont(metrics_value, 0.8) AS q80,
         avg(CASE WHEN observation_count >= 50 THEN sd END) AS mean_std,
         stddev_samp(CASE WHEN observation_count >= 50 THEN metrics_value END) AS std_mean
  FROM pop GROUP BY metrics_id, k)""",
) + f"""SELECT g.metrics_id, g.k, make_timestamp(epoch_us(g.t0) + g.k * {HOUR_US}) AS as_of, s.median, s.q20, s.q80,
       s.mean_std, s.std_mean, s.std_mean / nullif(s.mean_std, 0) AS signal2noise_ratio
FROM grid g LEFT JOIN stats s ON s.metrics_id = g.metrics_id AND s.k = g.k"""

FINAL_SNAPSHOT_SUMMARY = _with(
    all_obs_cte(),
    bounds_cte(),
    f"""last_cut AS (
  SELECT metrics_id, make_timestamp(epoch_us(t0) + n_cut * {HOUR_US}) AS as_of FROM bounds WHERE n_cut >= 1)""",
    """seen AS (SELECT o.*, l.as_of FROM all_obs o JOIN last_cut l ON l.metrics_id = o.metrics_id
             WHERE o.date_observation < l.as_of)""",
    """scores AS (
  SELECT metrics_id, writer_id, any_value(as_of) AS as_of, avg(metrics_value) AS metrics_value,
         count(order_id) AS observation_count, stddev_samp(metrics_value) AS sd
  FROM seen WHERE writer_id IS NOT NULL GROUP BY metrics_id, writer_id)""",
    f"summ AS ({summary_select(extra=', as_of')})",
) + """SELECT metrics_id, metrics_name, as_of, median, q20, q80, ban_threshold, mean_std, std_mean, signal2noise_ratio
FROM summ"""

REPLAY_CHANGE_HISTORY = _with_recursive(
    all_obs_cte(),
    bounds_cte(),
    bucket_cte(),
    replay_scores_cte(),
    f"rs AS (SELECT {REPLAY_COLUMNS} FROM replayed)",
    change_walk_cte("rs", None),
) + """SELECT q.metrics_id, q.writer_id, q.k, q.as_of, q.metrics_value, q.observation_count, q.std_error,
       q.date_observation, q.top_quantile
FROM walk w JOIN walk_seq q ON q.metrics_id = w.metrics_id AND q.writer_id = w.writer_id AND q.i = w.i
WHERE w.keep"""

# --- stored history --------------------------------------------------------

LATEST_SCORES = _with(latest_cte()) + (
    "SELECT id, writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation FROM latest"
)

HISTORY_AT_TIME = _with(latest_cte(where=f"date_observation < {HISTORY_AS_OF}")) + (
    "SELECT id, writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation FROM latest"
)

HISTORY_WRITER_COUNTS = _with(latest_cte()) + """SELECT h.metrics_id, h.writers, h.rows, h.latest_observation, l.current_mean
FROM (SELECT metrics_id, count(DISTINCT writer_id) AS writers, count(*) AS rows, max(date_observation) AS latest_observation
      FROM score_history GROUP BY metrics_id) h
LEFT JOIN (SELECT metrics_id, avg(metrics_value) AS current_mean FROM latest GROUP BY metrics_id) l
  ON l.metrics_id = h.metrics_id"""


def _flags_cte(scores_source: str = "ws") -> str:
    return f"""flags AS (
  SELECT n.*, l.id IS NULL AS is_new,
         CASE WHEN l.id IS NOT NULL THEN n.observation_count IS DISTINCT FROM l.observation_count END AS count_changed,
         CASE WHEN l.id IS NOT NULL THEN NOT {_close('l.metrics_value', 'n.metrics_value')} END AS value_changed,
         CASE WHEN l.id IS NOT NULL THEN NOT {_close('l.std_error', 'n.std_error')} END AS std_error_changed,
         CASE WHEN l.id IS NOT NULL THEN NOT {_close('l.top_quantile', 'n.top_quantile')} END AS top_quantile_changed
  FROM {scores_source} n LEFT JOIN latest l ON l.metrics_id = n.metrics_id AND l.writer_id = n.writer_id),
flagged AS (
  SELECT *, (is_new OR count_changed OR value_changed OR std_error_changed OR top_quantile_changed) AS append FROM flags)"""


def _changes(start: str = START, metrics: tuple[int, ...] | None = None) -> tuple[str, ...]:
    where = f"metrics_id IN ({', '.join(map(str, metrics))})" if metrics else "TRUE"
    return (
        all_obs_cte(start),
        scores_cte("all_obs", where=where),
        f"ws AS (SELECT {score_columns()} FROM scores)",
        latest_cte(),
        _flags_cte(),
    )


SCORE_COLUMN_LIST = "metrics_id, writer_id, metrics_value, observation_count, std_error, date_observation, top_quantile"
HISTORY_COLUMN_LIST = "id, writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation"
NEW_IDS = "(SELECT coalesce(max(id), 0) FROM score_history) + row_number() OVER (ORDER BY metrics_id, writer_id)"

CHANGED_SCORES = _with(*_changes()) + f"SELECT {SCORE_COLUMN_LIST} FROM flagged WHERE append"

SCORE_CHANGE_FLAGS = _with(*_changes()) + (
    "SELECT metrics_id, writer_id, is_new, count_changed, value_changed, std_error_changed, top_quantile_changed, append "
    "FROM flagged"
)

NEW_WRITERS = _with(all_obs_cte(), scores_cte("all_obs")) + """SELECT s.metrics_id, s.writer_id, s.date_observation AS first_observation
FROM scores s WHERE NOT EXISTS (
  SELECT 1 FROM score_history h WHERE h.metrics_id = s.metrics_id AND h.writer_id = s.writer_id)"""

HISTORY_APPEND = _with(*_changes()) + f"""SELECT {HISTORY_COLUMN_LIST} FROM score_history
UNION ALL
SELECT {NEW_IDS} AS id, writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation
FROM flagged WHERE append"""

SUMMARY_UPSERT = _with(all_obs_cte(), scores_cte("all_obs"), f"new_summary AS ({summary_select()})") + """
SELECT * FROM metric_summaries WHERE metrics_id NOT IN (SELECT metrics_id FROM new_summary)
UNION ALL SELECT * FROM new_summary"""


def _refresh(metric: int) -> str:
    return _with(*_changes(REFRESH_START, (metric,))) + f"""SELECT {NEW_IDS} AS id, writer_id, metrics_id, metrics_value,
       top_quantile, observation_count, std_error, date_observation
FROM flagged WHERE append"""


CUSTOMER_RATING_REFRESH = _refresh(1)
REASSIGN_RATE_REFRESH = _refresh(2)
CANCEL_RATE_REFRESH = _refresh(3)
PLAGIARISM_RATE_REFRESH = _refresh(4)
FINE_RATE_REFRESH = _refresh(5)

REFRESH_ALL_METRICS = _with(*_changes()) + f"""SELECT {NEW_IDS} AS id, writer_id, metrics_id, metrics_value,
       top_quantile, observation_count, std_error, date_observation, {RUN_TIME} AS as_of
FROM flagged WHERE append"""


def _backfill(resume: bool = False, observations: str | None = None, top_quantile: float = 0.8) -> str:
    order = f"(as_of >= {RESUME_STOP}), metrics_id, k, writer_id" if resume else "metrics_id, k, writer_id"
    return _with_recursive(
        observations or all_obs_cte(),
        bounds_cte(),
        bucket_cte(),
        replay_scores_cte(),
        f"rs AS (SELECT * REPLACE (CAST({top_quantile} AS DOUBLE) AS top_quantile) FROM (SELECT {REPLAY_COLUMNS} FROM replayed))",
        latest_cte(),
        change_walk_cte("rs", "latest"),
    ) + f"""SELECT (SELECT coalesce(max(id), 0) FROM score_history) + row_number() OVER (ORDER BY {order}) AS id,
       writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation, as_of
FROM (SELECT q.* FROM walk w JOIN walk_seq q ON q.metrics_id = w.metrics_id AND q.writer_id = w.writer_id AND q.i = w.i
      WHERE w.keep AND w.i >= 1)"""


BACKFILL_ALL_METRICS = _backfill()
BACKFILL_RESUME = _backfill(resume=True)
CUSTOM_METRIC_BACKFILL = _backfill(
    observations="""all_obs AS (
  SELECT 10 AS metrics_id, order_id, receiver_id AS writer_id, date_upd AS date_observation,
         CASE WHEN value_id <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS metrics_value
  FROM ratings WHERE is_active = 1 AND value_id IS NOT NULL
    AND receiver_id IN (SELECT user_id FROM users WHERE user_type_id = 2))""",
    top_quantile=0.9,
)

HISTORY_RECONCILIATION = _with(
    all_obs_cte(),
    """expected AS (
  SELECT h.metrics_id, h.writer_id, h.date_observation, avg(o.metrics_value) AS expected_value,
         count(o.order_id) AS expected_count,
         stddev_samp(o.metrics_value) / nullif(sqrt(count(o.order_id)), 0) AS expected_std_error
  FROM (SELECT DISTINCT metrics_id, writer_id, date_observation FROM score_history) h
  JOIN all_obs o ON o.metrics_id = h.metrics_id AND o.writer_id = h.writer_id AND o.date_observation <= h.date_observation
  GROUP BY h.metrics_id, h.writer_id, h.date_observation)""",
) + f"""SELECT h.id, h.metrics_id, h.writer_id, h.date_observation, e.expected_value, e.expected_count, e.expected_std_error,
       coalesce(h.observation_count = e.expected_count AND {_close("h.metrics_value", "e.expected_value")}
         AND {_close("h.std_error", "e.expected_std_error")} AND {_close("h.top_quantile", "0.8")}, FALSE) AS agrees
FROM score_history h LEFT JOIN expected e
  ON e.metrics_id = h.metrics_id AND e.writer_id = h.writer_id AND e.date_observation = h.date_observation"""


def _load_report() -> str:
    tables = {
        "work_orders": 10, "ratings": 6, "users": 3, "user_roles": 2, "reassignments": 4, "reasons": 2,
        "revisions": 4, "similarity_reports": 3, "products": 3, "balance_transactions": 6,
        "score_history": 8, "metric_summaries": 9,
    }
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count, {n} AS column_count FROM {t}" for t, n in tables.items()
    )


LOAD_OPERATIONAL_TABLES = _load_report()


def _missing(table: str, column: str, target: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, "
        f"CAST({column} AS BIGINT) AS missing_value, count(*) AS row_count FROM {table} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) GROUP BY {column}"
    )


DANGLING_REFERENCES = " UNION ALL ".join([
    _missing("ratings", "receiver_id", "users", "user_id"),
    _missing("reassignments", "order_id", "work_orders", "order_id"),
    _missing("reassignments", "reason_id", "reasons", "id"),
    _missing("revisions", "order_id", "work_orders", "order_id"),
    _missing("revisions", "order_id", "products", "order_id"),
    _missing("similarity_reports", "revision_id", "revisions", "revision_id"),
    _missing("balance_transactions", "order_id", "work_orders", "order_id"),
])


def _order_features() -> str:
    columns = []
    for metric, prefix in ((1, "rating"), (2, "reassign"), (3, "cancel"), (4, "plagiarism"), (5, "fine")):
        mine = f"FILTER (WHERE o.metrics_id = {metric})"
        columns += [
            f"avg(o.metrics_value) {mine} AS {prefix}_value",
            f"CASE WHEN count(o.metrics_id) {mine} > 0 THEN count(o.order_id) {mine} END AS {prefix}_count",
            f"stddev_samp(o.metrics_value) {mine} / nullif(sqrt(count(o.order_id) {mine}), 0) AS {prefix}_std_error",
        ]
    return _with(all_obs_cte()) + f"""SELECT w.order_id, w.writer_id, w.order_date, {", ".join(columns)}
FROM work_orders w LEFT JOIN all_obs o ON o.writer_id = w.writer_id AND o.date_observation < w.order_date
  AND o.order_id IS DISTINCT FROM w.order_id
GROUP BY w.order_id, w.writer_id, w.order_date"""


ORDER_WRITER_FEATURES = _order_features()

CUSTOM_METRIC_SCORES = _with(
    f"""refund_obs AS (
  SELECT o.order_id, o.writer_id, o.order_date AS date_observation,
         CAST(CASE WHEN o.order_id IN (SELECT order_id FROM balance_transactions WHERE type = 7 AND state_id = 2)
                   THEN 1 ELSE 0 END AS DOUBLE) AS metrics_value, 6 AS metrics_id
  FROM work_orders o
  WHERE o.is_paid_order = 1 AND o.test_order = 0 AND o.site_id <> 31 AND o.state_id IN (3, 4, 5, 6)
    AND o.order_date > {START} AND o.writer_id IS NOT NULL)""",
    scores_cte("refund_obs"),
    """ws AS (
  SELECT metrics_id, writer_id, metrics_value, observation_count, sd / nullif(sqrt(observation_count), 0) AS std_error,
         date_observation,
         CASE WHEN metrics_value IS NOT NULL THEN
           cume_dist() OVER (PARTITION BY metrics_id, metrics_value IS NULL ORDER BY metrics_value) END AS top_quantile
  FROM scores)""",
    latest_cte(),
    _flags_cte(),
) + f"""SELECT {NEW_IDS} AS id, writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation
FROM flagged WHERE append"""

STREAM_CANCEL_RATE_SCORES = CANCEL_RATE_WRITER_SCORES
STREAM_CUSTOMER_RATING_OBSERVATIONS = OBS_CUSTOMER_RATING
STREAM_FINE_OBSERVATIONS = OBS_FINE_RATE
STREAM_CHANGE_HISTORY = _with(
    cancel_cte(),
    "c AS (SELECT 3 AS metrics_id, * FROM cancel_obs)",
    scores_cte("c"),
    f"ws AS (SELECT {score_columns()} FROM scores)",
    latest_cte(),
    _flags_cte(),
) + f"""SELECT {NEW_IDS} AS id, writer_id, metrics_id, metrics_value, top_quantile, observation_count, std_error, date_observation
FROM flagged WHERE append"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by the named query it states."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and isinstance(value, str) and value.lstrip().upper().startswith(("WITH", "SELECT"))
    }
