"""Reference SQL of the analysis jobs, for DuckDB over the raw tables; see
`reference_sql` for the shared parts and how the statements are used."""

from __future__ import annotations

from pagewatch.plans.reference_sql import (
    _DECODED,
    _ID,
    _ROLLUP,
    _TABLES,
    HOURLY_DOMAIN_COUNTS_ALL_SQL,
    HOURLY_REPORT_BACKFILL_SQL,
    LOWER,
    TOP_USERS_BACKFILL_SQL,
    UPPER,
    _INT32,
    _window,
    parse_api_args_sql,
)

PAGE_HISTORY_SQL = f"""WITH {_TABLES},
moments AS (SELECT DISTINCT id, domain, log_ts FROM page_changes),
states AS (
  SELECT m.id, m.domain, m.log_ts AS valid_from,
         arg_max(url, (c.log_ts, log_partition, log_offset)) FILTER (WHERE url IS NOT NULL) AS url,
         arg_max(title, (c.log_ts, log_partition, log_offset)) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(namespace, (c.log_ts, log_partition, log_offset)) FILTER (WHERE namespace IS NOT NULL) AS namespace
  FROM moments m JOIN page_changes c ON c.id = m.id AND c.domain = m.domain AND c.log_ts <= m.log_ts
  GROUP BY m.id, m.domain, m.log_ts
),
began AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY id, domain ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1
    OR (url, title, namespace) IS DISTINCT FROM (lag(url) OVER w, lag(title) OVER w, lag(namespace) OVER w)
)
SELECT id, domain, valid_from, lead(valid_from) OVER (PARTITION BY id, domain ORDER BY valid_from) AS valid_to,
       url, title, namespace
FROM began"""

CREATOR_SESSIONS_SQL = f"""WITH {_DECODED},
own AS (SELECT *, {_ID.format(c='page_id')} AS page FROM decoded WHERE user_id IS NOT NULL AND dt IS NOT NULL),
marked AS (
  SELECT *, coalesce(dt - lag(dt) OVER (PARTITION BY user_id ORDER BY dt) > INTERVAL 30 MINUTE, true) AS new FROM own
),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT user_id, min(dt) AS session_start, max(dt) AS session_end,
       count(DISTINCT (page, domain)) FILTER (WHERE page IS NOT NULL AND domain IS NOT NULL) AS pages,
       count(DISTINCT domain) AS domains, coalesce(bool_or(user_is_bot), false) AS flagged_bot
FROM numbered GROUP BY user_id, number"""

CREATOR_RETENTION_SQL = f"""WITH {_DECODED},
days AS (SELECT DISTINCT user_id, CAST(dt AS DATE) AS day FROM decoded WHERE user_id IS NOT NULL AND dt IS NOT NULL),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS creators FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, creators, count(*) AS active,
       count(*) / creators AS share
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, creators"""

DOMAIN_HOUR_SPIKES_SQL = f"""WITH counts AS ({HOURLY_DOMAIN_COUNTS_ALL_SQL}),
before AS (
  SELECT c.window_start, c.domain, c.created_pages, h.hours, coalesce(b.created_pages, 0) AS n
  FROM counts c CROSS JOIN range(1, 25) AS h(hours)
  LEFT JOIN counts b ON b.domain = c.domain AND b.window_start = c.window_start - h.hours * INTERVAL 1 HOUR
)
SELECT window_start, domain, created_pages, round(avg(n), 6) AS mean_before, round(stddev_pop(n), 6) AS deviation_before,
       round(CASE WHEN stddev_pop(n) > 0 THEN (created_pages - avg(n)) / stddev_pop(n) END, 6) AS score
FROM before GROUP BY window_start, domain, created_pages"""

TOPICS_ACROSS_DOMAINS_SQL = f"""WITH {_DECODED},
firsts AS (
  SELECT nfc_normalize(page_title) AS title, domain, min(dt) AS dt FROM decoded
  WHERE page_namespace = 0 AND dt IS NOT NULL AND domain IS NOT NULL AND page_title <> '' GROUP BY 1, 2
)
SELECT title, list(domain ORDER BY dt, domain) AS domains, min(dt) AS first_dt, max(dt) AS last_dt
FROM firsts GROUP BY title HAVING count(*) > 1"""

ARCHIVE_LOG_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS repeated_rows,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_log_ts, max("timestamp") AS last_log_ts
FROM create_log GROUP BY "partition" """

HOURLY_REPORT_REPAIR_SQL = f"""WITH counts AS ({HOURLY_DOMAIN_COUNTS_ALL_SQL}),
report AS ({HOURLY_REPORT_BACKFILL_SQL}),
stored AS (SELECT window_start, e.domain AS domain, e.created_pages AS n FROM (
  SELECT window_start, unnest(statistics) AS e FROM report))
SELECT window_start, domain, coalesce(n, 0) AS stored_pages, coalesce(created_pages, 0) AS true_pages,
       coalesce(created_pages, 0) - coalesce(n, 0) AS missing_pages
FROM counts FULL JOIN stored USING (window_start, domain) WHERE coalesce(n, 0) <> coalesce(created_pages, 0)"""

USER_REPORT_WITH_ANONYMOUS_SQL = f"""WITH {_window()}, named AS ({_ROLLUP}), r AS (
  SELECT * FROM named UNION ALL
  SELECT NULL, arg_max(user_text, (log_ts, log_partition, log_offset)) FILTER (WHERE user_text IS NOT NULL), 0,
         coalesce(list(page_title ORDER BY dt, log_ts, log_partition, log_offset) FILTER (WHERE page_title IS NOT NULL), [])
  FROM win WHERE user_id IS NULL HAVING count(*) > 0
)
SELECT CAST(row_number() OVER (ORDER BY number_of_pages DESC, user_id) AS INTEGER) AS rank,
       user_id, user_name, number_of_pages, page_titles FROM r"""

PAGE_TOTALS_CUBE_SQL = f"""WITH {_DECODED},
rows AS (
  SELECT CAST(dt AS DATE) AS day, domain AS name, coalesce(CAST({_INT32.format(c='page_namespace')} AS VARCHAR), 'none') AS ns,
         CASE WHEN user_id IS NULL THEN 'anonymous' WHEN user_is_bot THEN 'bot' ELSE 'registered' END AS kind,
         {_ID.format(c='page_id')} AS page, user_id
  FROM decoded WHERE dt IS NOT NULL AND domain IS NOT NULL AND {_ID.format(c='page_id')} IS NOT NULL
)
SELECT day, name AS domain, ns AS namespace, kind AS creator, count(DISTINCT page || ' ' || name) AS pages,
       count(DISTINCT user_id) AS creators
FROM rows GROUP BY CUBE (day, name, ns, kind) HAVING count(*) > 0"""

# The tables over the records logged outside the outage, against those over all records.
OUTAGE_BACKFILL_SQL = f"""WITH kept AS (
  SELECT * FROM create_log
  WHERE ("timestamp" >= '2026-03-04 00:00:00+00' AND "timestamp" < '2026-03-04 06:00:00+00') IS NOT TRUE
),
stored_users AS (WITH create_log AS (FROM kept), {_TABLES} FROM users),
stored_pages AS (WITH create_log AS (FROM kept), {_TABLES} FROM pages),
{_TABLES}
SELECT 'users' AS store, u.id, NULL AS domain, u."timestamp", CASE WHEN s.id IS NULL THEN 'added' ELSE 'corrected' END AS change
FROM users u LEFT JOIN stored_users s ON s.id = u.id AND s."timestamp" IS NOT DISTINCT FROM u."timestamp"
WHERE s.id IS NULL OR (s.name, s.page_id) IS DISTINCT FROM (u.name, u.page_id)
UNION ALL
SELECT 'pages', p.id, p.domain, NULL, CASE WHEN s.id IS NULL THEN 'added' ELSE 'corrected' END
FROM pages p LEFT JOIN stored_pages s ON s.id = p.id AND s.domain = p.domain
WHERE s.id IS NULL OR (s.url, s.title, s.namespace) IS DISTINCT FROM (p.url, p.title, p.namespace)"""

ERASE_CREATORS_SQL = f"""WITH asked AS (SELECT DISTINCT user_id FROM ({parse_api_args_sql()}) WHERE user_id IS NOT NULL),
reports AS ({TOP_USERS_BACKFILL_SQL}),
entries AS (SELECT e.user_id AS user_id FROM (SELECT unnest(users) AS e FROM reports)),
{_TABLES}
SELECT user_id, (SELECT count(*) FROM decoded d WHERE d.user_id = asked.user_id) AS log_records,
       (SELECT count(*) FROM users u WHERE u.id = asked.user_id) AS users_rows,
       (SELECT count(*) FROM entries e WHERE e.user_id = asked.user_id) AS report_entries
FROM asked"""


def _entries(kind: str, counts: str) -> str:
    return f"""SELECT '{kind}' AS report, window_start, window_start + INTERVAL {1 if kind == 'hourly' else 6} HOUR AS window_end,
  CAST(row_number() OVER (PARTITION BY window_start ORDER BY pages DESC NULLS LAST, domain) AS INTEGER) AS rank,
  domain, NULL AS user_id, NULL AS user_name, pages, NULL AS page_titles FROM ({counts})"""


# Names and titles of equal times may differ in order, so the tests compare the other columns.
FEED_TO_REPORTS_SQL = f"""WITH create_log AS (
  SELECT 0 AS "partition", line_no AS "offset", NULL::TIMESTAMPTZ AS "timestamp",
         encode(regexp_replace(line, '^data: ?', '')) AS value
  FROM feed_lines WHERE starts_with(line, 'data:')
), {_DECODED},
win AS (SELECT * FROM decoded WHERE dt > {LOWER} AND dt < {UPPER})
{_entries('hourly', "SELECT date_trunc('hour', dt) AS window_start, domain, count(*) AS pages FROM win "
                    "WHERE domain IS NOT NULL GROUP BY 1, 2")}
UNION ALL {_entries('bots', f"SELECT {LOWER} AS window_start, domain, sum(CAST(user_is_bot AS BIGINT))::BIGINT AS pages "
                            "FROM win WHERE domain IS NOT NULL GROUP BY domain")}
UNION ALL SELECT 'top_users', {LOWER}, {UPPER},
  CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, NULL, user_id, max(user_text), count(*),
  coalesce(list(page_title ORDER BY dt, "log_offset") FILTER (WHERE page_title IS NOT NULL), [])
FROM win WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY rank <= 20"""


def analysis_sql() -> dict[str, str]:
    """Every statement by the name of the job it describes."""
    return {
        "page_history": PAGE_HISTORY_SQL,
        "creator_sessions": CREATOR_SESSIONS_SQL,
        "creator_retention": CREATOR_RETENTION_SQL,
        "topics_across_domains": TOPICS_ACROSS_DOMAINS_SQL,
        "archive_log": ARCHIVE_LOG_SQL,
        "hourly_report_repair": HOURLY_REPORT_REPAIR_SQL,
        "user_report_with_anonymous": USER_REPORT_WITH_ANONYMOUS_SQL,
        "page_totals_cube": PAGE_TOTALS_CUBE_SQL,
        "outage_backfill": OUTAGE_BACKFILL_SQL,
        "erase_creators": ERASE_CREATORS_SQL,
    }
