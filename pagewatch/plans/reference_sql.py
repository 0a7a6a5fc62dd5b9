"""Reference SQL: what the jobs return, stated directly over the raw tables.

Each constant is a standalone query for DuckDB with the tables registered as
views under their names (create_log, feed_lines, api_calls). They are written
the obvious way (non-equi joins, per-run scans) with the same parameters the
jobs default to, and the tests compare every job with its statement here.
Session time zone is UTC.
"""

from __future__ import annotations

from pagewatch.functions.columns import _decimal_digit_map

# ------------------------------------------------------------------ shared CTEs

_RECORDS = """
records AS (
  SELECT DISTINCT ON ("partition", "offset")
         "partition" AS log_partition, "offset" AS log_offset, "timestamp" AS log_ts, value
  FROM create_log
),
txt AS (SELECT *, try(decode(value)) AS t FROM records),
valid AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM txt),
obj AS (
  SELECT *, coalesce(json_type(vt) = 'OBJECT', false) AS is_event,
         CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j
  FROM valid
)"""

_INT_TYPES = "('BIGINT', 'UBIGINT')"


def _field(path: str, kind: str) -> str:
    """A payload field with the decoder's type rules."""
    if kind == "string":
        return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"
    if kind == "digits":
        return (f"CASE WHEN json_type(j, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') "
                f"THEN json_extract_string(j, '{path}') END")
    if kind == "long":
        return (f"CASE WHEN json_type(j, '{path}') IN {_INT_TYPES} "
                f"THEN try_cast(json_extract_string(j, '{path}') AS BIGINT) END")
    if kind == "bool":
        return f"CASE WHEN json_type(j, '{path}') = 'BOOLEAN' THEN json_extract_string(j, '{path}') = 'true' END"
    if kind == "instant":
        s = f"json_extract_string(j, '{path}')"
        return (f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' AND regexp_full_match({s}, "
                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?Z') "
                f"THEN try_cast({s} AS TIMESTAMPTZ) END")
    raise ValueError(kind)


_DECODED_SELECT = f"""
  SELECT log_partition, log_offset, log_ts, is_event,
         {_field('$.meta.id', 'string')} AS event_id,
         {_field('$.meta.dt', 'instant')} AS dt,
         {_field('$.meta.domain', 'string')} AS domain,
         {_field('$.meta.uri', 'string')} AS uri,
         {_field('$.page_id', 'digits')} AS page_id,
         {_field('$.page_title', 'string')} AS page_title,
         {_field('$.page_namespace', 'long')} AS page_namespace,
         {_field('$.performer.user_id', 'long')} AS user_id,
         {_field('$.performer.user_text', 'string')} AS user_text,
         {_field('$.performer.user_is_bot', 'bool')} AS user_is_bot"""

_DECODED = f"""{_RECORDS},
decoded AS ({_DECODED_SELECT}
  FROM obj
)"""

_ID = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN try_cast({c} AS BIGINT) END"
_INT32 = "CASE WHEN {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INTEGER) END"

_TABLES = f"""{_DECODED},
activity AS (
  SELECT log_partition, log_offset, user_id AS id, user_text AS name,
         {_ID.format(c='page_id')} AS page_id, log_ts AS "timestamp"
  FROM decoded WHERE user_id IS NOT NULL
),
users AS (
  SELECT id, "timestamp",
         arg_max(name, ("timestamp", log_partition, log_offset)) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(page_id, ("timestamp", log_partition, log_offset)) FILTER (WHERE page_id IS NOT NULL) AS page_id
  FROM activity GROUP BY id, "timestamp"
),
page_changes AS (
  SELECT log_partition, log_offset, log_ts, {_ID.format(c='page_id')} AS id, uri AS url, page_title AS title,
         domain, {_INT32.format(c='page_namespace')} AS namespace
  FROM decoded
  WHERE {_ID.format(c='page_id')} IS NOT NULL AND domain IS NOT NULL
),
pages AS (
  SELECT id, domain,
         arg_max(url, (log_ts, log_partition, log_offset)) FILTER (WHERE url IS NOT NULL) AS url,
         arg_max(title, (log_ts, log_partition, log_offset)) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(namespace, (log_ts, log_partition, log_offset)) FILTER (WHERE namespace IS NOT NULL) AS namespace
  FROM page_changes GROUP BY id, domain
)"""

AS_OF = "TIMESTAMPTZ '2026-03-05 14:30:00+00'"
UPPER = "TIMESTAMPTZ '2026-03-05 14:00:00+00'"
LOWER = "TIMESTAMPTZ '2026-03-05 08:00:00+00'"
RANGE_START = "TIMESTAMPTZ '2026-03-04 00:00:00+00'"
RANGE_END = "TIMESTAMPTZ '2026-03-05 00:00:00+00'"


def _window(lower_op: str = ">") -> str:
    return f"""{_DECODED},
win AS (
  SELECT log_partition, log_offset, log_ts, dt, domain, page_id, page_title, user_id, user_text, user_is_bot
  FROM decoded WHERE log_ts <= {AS_OF} AND dt {lower_op} {LOWER} AND dt < {UPPER}
)"""


# ------------------------------------------------------------------ decoding

DECODE_EVENTS_SQL = f"""WITH {_DECODED}
SELECT * FROM decoded"""

CONFORM_TYPES_SQL = f"""WITH {_DECODED}
SELECT log_partition, log_offset, {_ID.format(c='page_id')} AS page_id,
       {_INT32.format(c='page_namespace')} AS namespace
FROM decoded"""

FORMAT_EPOCH_MILLIS_SQL = """
SELECT DISTINCT "partition" AS log_partition, "offset" AS log_offset,
       CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS epoch_millis,
       strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS text
FROM create_log"""

LOG_VALIDATION_SQL = f"""WITH {_DECODED}, checked AS (
  SELECT d.log_partition, d.log_offset, o.value,
         CASE WHEN NOT d.is_event THEN 'not_event'
              WHEN d.dt IS NULL THEN 'no_time'
              WHEN d.domain IS NULL THEN 'no_domain'
              WHEN {_ID.format(c='d.page_id')} IS NULL THEN 'bad_page_id'
              WHEN json_type(o.j, '$.page_namespace') IS NOT NULL AND json_type(o.j, '$.page_namespace') <> 'NULL'
                   AND {_INT32.format(c='d.page_namespace')} IS NULL THEN 'bad_namespace'
         END AS reason
  FROM decoded d JOIN obj o USING (log_partition, log_offset)
)
SELECT log_partition, log_offset, reason, value FROM checked WHERE reason IS NOT NULL"""

DEDUP_REDELIVERIES_SQL = f"""WITH {_DECODED}
SELECT event_id,
       arg_min(log_partition, (log_ts, log_partition, log_offset)) AS first_partition,
       arg_min(log_offset, (log_ts, log_partition, log_offset)) AS first_offset,
       min(log_ts) AS first_log_ts,
       count(*) AS copies
FROM decoded WHERE is_event AND event_id IS NOT NULL GROUP BY event_id"""

CREATOR_ALERTS_SQL = f"""WITH {_DECODED}, firsts AS (
  SELECT DISTINCT ON (event_id) user_id, log_ts, coalesce(user_is_bot, false) AS bot
  FROM decoded WHERE user_id IS NOT NULL AND event_id IS NOT NULL
  ORDER BY event_id, log_ts, log_partition, log_offset
), loads AS (
  SELECT t.user_id, t.log_ts, count(*) AS events, bool_or(f.bot) AS flagged_bot
  FROM (SELECT DISTINCT user_id, log_ts FROM firsts) t JOIN firsts f
    ON f.user_id = t.user_id AND f.log_ts <= t.log_ts AND f.log_ts > t.log_ts - INTERVAL 1 HOUR
  GROUP BY t.user_id, t.log_ts
), steps AS (SELECT *, lag(events) OVER (PARTITION BY user_id ORDER BY log_ts) AS events_before FROM loads)
SELECT user_id, log_ts AS alert_ts, events, flagged_bot FROM steps
WHERE events >= 5 AND coalesce(events_before, 0) < 5"""

APPROX_TOP_CREATORS_SQL = f"""WITH {_DECODED}, reg AS (SELECT * FROM decoded WHERE user_id IS NOT NULL)
SELECT user_id,
       arg_max(user_text, (log_ts, log_partition, log_offset)) FILTER (WHERE user_text IS NOT NULL) AS user_name,
       count(*) AS approx_pages
FROM reg GROUP BY user_id
HAVING count(*) >= 0.005 * (SELECT count(*) FROM reg)"""

USER_RENAMES_SQL = f"""WITH {_DECODED}, firsts AS (
  SELECT user_id, user_text, min((log_ts, log_partition, log_offset)) AS first_use
  FROM decoded WHERE user_id IS NOT NULL AND user_text IS NOT NULL GROUP BY user_id, user_text
)
SELECT user_id, list(user_text ORDER BY first_use) AS names, count(*) - 1 AS renames
FROM firsts GROUP BY user_id HAVING count(*) > 1"""

DOMAIN_GROWTH_DAILY_SQL = f"""WITH {_TABLES}, firsts AS (
  SELECT id, domain, min(log_ts) AS first_seen FROM page_changes GROUP BY id, domain
), per_day AS (
  SELECT domain, CAST(first_seen AS DATE) AS day, count(*) AS new_pages FROM firsts GROUP BY 1, 2
)
SELECT domain, day, new_pages, sum(new_pages) OVER (PARTITION BY domain ORDER BY day) AS pages_stored
FROM per_day"""

EVENT_LAG_COUNTS_SQL = f"""WITH {_DECODED}, lagged AS (
  SELECT date_trunc('hour', dt) AS window_start, (epoch_us(log_ts) - epoch_us(dt)) / 1000000.0 AS lag
  FROM decoded WHERE dt IS NOT NULL
)
SELECT window_start, count(*) AS events, count(*) FILTER (WHERE lag < 0) AS logged_early,
       count(*) FILTER (WHERE lag > 600) AS logged_late, max(lag) AS max_lag_seconds
FROM lagged GROUP BY window_start"""

def _event_table_sql() -> str:
    f = _field
    groups = ("CASE WHEN json_type(j, '$.performer.user_groups') = 'ARRAY' "
              "THEN CAST(json_extract(j, '$.performer.user_groups') AS VARCHAR[]) END")
    dt = f('$.meta.dt', 'instant')
    return f"""WITH {_RECORDS}
SELECT log_partition, log_offset, log_ts,
  {f('$."$schema"', 'string')} AS schema_uri,
  {f('$.meta.uri', 'string')} AS meta_uri, {f('$.meta.request_id', 'string')} AS meta_request_id,
  {f('$.meta.id', 'string')} AS meta_id, {dt} AS meta_dt, {f('$.meta.domain', 'string')} AS meta_domain,
  {f('$.meta.stream', 'string')} AS meta_stream, {f('$.meta.topic', 'string')} AS meta_topic,
  CAST({f('$.meta.partition', 'long')} AS INTEGER) AS meta_partition, {f('$.meta.offset', 'long')} AS meta_offset,
  {f('$.database', 'string')} AS database, {f('$.page_id', 'digits')} AS page_id,
  {f('$.page_title', 'string')} AS page_title, {f('$.page_namespace', 'long')} AS page_namespace,
  {f('$.rev_id', 'digits')} AS rev_id, {f('$.rev_timestamp', 'string')} AS rev_timestamp,
  {f('$.rev_sha1', 'string')} AS rev_sha1, {f('$.rev_minor_edit', 'bool')} AS rev_minor_edit,
  {f('$.rev_len', 'long')} AS rev_len, {f('$.rev_content_model', 'string')} AS rev_content_model,
  {f('$.rev_content_format', 'string')} AS rev_content_format,
  {f('$.performer.user_text', 'string')} AS performer_user_text, {groups} AS performer_user_groups,
  {f('$.performer.user_is_bot', 'bool')} AS performer_user_is_bot,
  {f('$.performer.user_id', 'long')} AS performer_user_id,
  {f('$.performer.user_registration_dt', 'instant')} AS performer_user_registration_dt,
  {f('$.performer.user_edit_count', 'long')} AS performer_user_edit_count,
  {f('$.page_is_redirect', 'bool')} AS page_is_redirect,
  {f('$.comment', 'string')} AS comment, {f('$.parsedcomment', 'string')} AS parsedcomment,
  CAST({dt} AS DATE) AS event_date
FROM obj WHERE is_event"""


EVENT_TABLE_WRITE_SQL = _event_table_sql()

# ------------------------------------------------------------------ feed text

SSE_PAYLOADS_SQL = """
SELECT line_no, regexp_replace(line, '^data: ?', '') AS value
FROM feed_lines WHERE starts_with(line, 'data:')"""

CAPTURE_FEED_TO_LOG_SQL = """
SELECT line_no, CAST(NULL AS BLOB) AS key, encode(regexp_replace(line, '^data: ?', '')) AS value
FROM feed_lines WHERE starts_with(line, 'data:')"""

FEED_PAGES_TABLE_SQL = f"""WITH valid AS (
  SELECT line_no, CASE WHEN json_valid(t) THEN t END AS vt
  FROM (SELECT line_no, regexp_replace(line, '^data: ?', '') AS t FROM feed_lines WHERE starts_with(line, 'data:'))
), obj AS (
  SELECT line_no, CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j FROM valid
), d AS (
  SELECT line_no, {_ID.format(c=_field('$.page_id', 'digits'))} AS id, {_field('$.meta.domain', 'string')} AS domain,
         {_field('$.meta.uri', 'string')} AS url, {_field('$.page_title', 'string')} AS title,
         {_INT32.format(c=_field('$.page_namespace', 'long'))} AS namespace
  FROM obj
)
SELECT id, domain,
       arg_max(url, line_no) FILTER (WHERE url IS NOT NULL) AS url,
       arg_max(title, line_no) FILTER (WHERE title IS NOT NULL) AS title,
       arg_max(namespace, line_no) FILTER (WHERE namespace IS NOT NULL) AS namespace
FROM d WHERE id IS NOT NULL AND domain IS NOT NULL GROUP BY id, domain"""

# ------------------------------------------------------------------ tables

USER_ACTIVITY_ROWS_SQL = f"""WITH {_TABLES}
SELECT log_partition, log_offset, id, name, page_id, "timestamp" FROM activity"""

PAGE_RECORDS_SQL = f"""WITH {_TABLES}
SELECT log_partition, log_offset, id, url, title, domain, namespace FROM page_changes"""

CURRENT_USERS_SQL = f"""WITH {_TABLES}
SELECT id, "timestamp", name, page_id FROM users"""

CURRENT_PAGES_SQL = f"""WITH {_TABLES}
SELECT id, domain, url, title, namespace FROM pages"""

COMPACT_PAGE_CHANGES_SQL = f"""WITH {_TABLES}
SELECT id, domain,
  arg_max(url, (log_ts, log_partition, log_offset)) FILTER (WHERE url IS NOT NULL) AS url,
  max({{'log_ts': log_ts, 'log_partition': log_partition, 'log_offset': log_offset}}) FILTER (WHERE url IS NOT NULL) AS url_ver,
  arg_max(title, (log_ts, log_partition, log_offset)) FILTER (WHERE title IS NOT NULL) AS title,
  max({{'log_ts': log_ts, 'log_partition': log_partition, 'log_offset': log_offset}}) FILTER (WHERE title IS NOT NULL) AS title_ver,
  arg_max(namespace, (log_ts, log_partition, log_offset)) FILTER (WHERE namespace IS NOT NULL) AS namespace,
  max({{'log_ts': log_ts, 'log_partition': log_partition, 'log_offset': log_offset}}) FILTER (WHERE namespace IS NOT NULL) AS namespace_ver
FROM page_changes GROUP BY id, domain"""

COMPACT_USER_CHANGES_SQL = f"""WITH {_TABLES}
SELECT id, "timestamp",
  arg_max(name, ("timestamp", log_partition, log_offset)) FILTER (WHERE name IS NOT NULL) AS name,
  max({{'log_ts': "timestamp", 'log_partition': log_partition, 'log_offset': log_offset}})
    FILTER (WHERE name IS NOT NULL) AS name_ver,
  arg_max(page_id, ("timestamp", log_partition, log_offset)) FILTER (WHERE page_id IS NOT NULL) AS page_id,
  max({{'log_ts': "timestamp", 'log_partition': log_partition, 'log_offset': log_offset}})
    FILTER (WHERE page_id IS NOT NULL) AS page_id_ver
FROM activity GROUP BY id, "timestamp"
"""

QUARANTINE_BY_REASON_DAILY_SQL = LOG_VALIDATION_SQL.replace(
    "SELECT log_partition, log_offset, reason, value FROM checked WHERE reason IS NOT NULL",
    "SELECT CAST(r.log_ts AS DATE) AS log_day, c.reason, count(*) AS records FROM checked c "
    "JOIN records r USING (log_partition, log_offset) WHERE c.reason IS NOT NULL GROUP BY 1, 2")

# ------------------------------------------------------------------ lookups

DISTINCT_DOMAINS_SQL = f"""WITH {_TABLES}
SELECT DISTINCT domain FROM pages"""

DOMAIN_PAGE_COUNTS_ALL_SQL = f"""WITH {_TABLES}
SELECT domain, count(*) AS number_of_pages FROM pages GROUP BY domain"""

USER_PAGE_LISTS_ALL_SQL = f"""WITH {_TABLES}
SELECT id, coalesce(list(page_id ORDER BY "timestamp" DESC) FILTER (WHERE page_id IS NOT NULL), []) AS page_ids
FROM users GROUP BY id"""

PAGES_BY_USER_SQL = USER_PAGE_LISTS_ALL_SQL

PAGE_BY_ID_SQL = f"""WITH {_TABLES}
SELECT id, arg_max(url, domain) AS url, arg_max(title, domain) AS title, arg_max(namespace, domain) AS namespace
FROM pages GROUP BY id"""

ACTIVITY_BETWEEN_SQL = f"""WITH {_TABLES}
SELECT id, "timestamp", name, page_id FROM users
WHERE "timestamp" BETWEEN {RANGE_START} AND {RANGE_END}"""

ACTIVE_USERS_SQL = f"""WITH {_TABLES}, r AS (
  SELECT id, arg_max(name, "timestamp") FILTER (WHERE name IS NOT NULL) AS name, count(*) AS number_of_pages
  FROM users WHERE "timestamp" BETWEEN {RANGE_START} AND {RANGE_END} GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY number_of_pages DESC, id) AS INTEGER) AS rank, id, name, number_of_pages
FROM r"""

ACTIVE_USER_PAGES_SQL = f"""WITH {_TABLES}, g AS (
  SELECT id, name, page_id, count(*) AS number_of_pages
  FROM users WHERE "timestamp" BETWEEN {RANGE_START} AND {RANGE_END} GROUP BY id, name, page_id
)
SELECT CAST(row_number() OVER (ORDER BY number_of_pages DESC, id NULLS FIRST, name NULLS FIRST,
                                   page_id NULLS FIRST) AS INTEGER) AS seq, id, name, number_of_pages
FROM g"""

# ------------------------------------------------------------------ reports

TRAILING_WINDOW_SQL = f"""WITH {_window()}
SELECT * FROM win"""

TRAILING_WINDOW_CLOSED_LEFT_SQL = f"""WITH {_window('>=')}
SELECT * FROM win"""

HOURLY_DOMAIN_COUNTS_SQL = f"""WITH {_window()}
SELECT date_trunc('hour', dt) AS window_start, domain, count(*) AS created_pages
FROM win WHERE domain IS NOT NULL GROUP BY 1, 2"""

BOT_COUNTS_BY_DOMAIN_SQL = f"""WITH {_window()}
SELECT domain, CAST(sum(CAST(user_is_bot AS BIGINT)) AS BIGINT) AS created_by_bots
FROM win WHERE domain IS NOT NULL GROUP BY domain"""

_ROLLUP = """
  SELECT user_id,
         arg_max(user_text, (log_ts, log_partition, log_offset)) FILTER (WHERE user_text IS NOT NULL) AS user_name,
         count(*) AS number_of_pages,
         coalesce(list(page_title ORDER BY dt, log_ts, log_partition, log_offset)
                  FILTER (WHERE page_title IS NOT NULL), []) AS page_titles
  FROM win WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_PAGE_ROLLUP_SQL = f"""WITH {_window()}{_ROLLUP}"""

TOP_USERS_SQL = f"""WITH {_window()}, r AS ({_ROLLUP})
SELECT CAST(row_number() OVER (ORDER BY number_of_pages DESC, user_id) AS INTEGER) AS rank,
       user_id, user_name, number_of_pages, page_titles
FROM r ORDER BY number_of_pages DESC, user_id LIMIT 20"""

HOURLY_DOMAIN_COUNTS_ALL_SQL = f"""WITH {_DECODED}
SELECT date_trunc('hour', dt) AS window_start, domain, count(*) AS created_pages
FROM decoded WHERE dt IS NOT NULL AND domain IS NOT NULL GROUP BY 1, 2"""

_HOURLY_ROWS = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(hour(window_start) AS VARCHAR) AS time_start, CAST(hour(window_start) + 1 AS VARCHAR) AS time_end,
       list({'domain': domain, 'created_pages': created_pages} ORDER BY created_pages DESC, domain) AS statistics
FROM counts GROUP BY window_start"""

HOURLY_REPORT_RUN_SQL = f"""WITH {_window()}, counts AS (
  SELECT date_trunc('hour', dt) AS window_start, domain, count(*) AS created_pages
  FROM win WHERE domain IS NOT NULL GROUP BY 1, 2
){_HOURLY_ROWS}"""

BOT_REPORT_RUN_SQL = f"""WITH {_window()}, counts AS (
  SELECT domain, CAST(sum(CAST(user_is_bot AS BIGINT)) AS BIGINT) AS created_by_bots
  FROM win WHERE domain IS NOT NULL GROUP BY domain
)
SELECT {LOWER} AS window_start, {UPPER} AS window_end, '8' AS time_start, '14' AS time_end,
       coalesce((SELECT list({{'domain': domain, 'created_by_bots': created_by_bots}}
                             ORDER BY created_by_bots DESC NULLS LAST, domain) FROM counts), []) AS statistics"""

TOP_USERS_REPORT_RUN_SQL = f"""WITH {_window()}, r AS ({_ROLLUP}), top AS (
  SELECT * FROM r ORDER BY number_of_pages DESC, user_id LIMIT 20
)
SELECT {LOWER} AS window_start, {UPPER} AS window_end, '8' AS time_start, '14' AS time_end,
       coalesce((SELECT list({{'user_id': user_id, 'user_name': user_name, 'number_of_pages': number_of_pages,
                               'page_titles': page_titles}} ORDER BY number_of_pages DESC, user_id) FROM top), [])
       AS users"""

_RUN_EVENTS = """
runs AS (
  SELECT range AS as_of FROM range(TIMESTAMPTZ '{first}', TIMESTAMPTZ '{last}' + INTERVAL 1 SECOND, INTERVAL 1 HOUR)
),
run_events AS (
  SELECT r.as_of, d.* FROM runs r JOIN decoded d
    ON d.log_ts <= r.as_of AND d.dt > r.as_of - INTERVAL 6 HOUR AND d.dt < r.as_of
)"""

_WEEK = {"first": "2026-03-02 01:00:00+00", "last": "2026-03-09 00:00:00+00"}

HOURLY_REPORT_BACKFILL_SQL = f"""WITH {_DECODED}, {_RUN_EVENTS.format(**_WEEK)},
counts_by_run AS (
  SELECT as_of, date_trunc('hour', dt) AS window_start, domain, count(*) AS created_pages
  FROM run_events WHERE domain IS NOT NULL GROUP BY 1, 2, 3
),
last_run AS (SELECT window_start, max(as_of) AS as_of FROM counts_by_run GROUP BY window_start),
counts AS (SELECT c.* FROM counts_by_run c JOIN last_run USING (window_start, as_of)){_HOURLY_ROWS}"""

BOT_REPORT_BACKFILL_SQL = f"""WITH {_DECODED}, {_RUN_EVENTS.format(**_WEEK)},
counts AS (
  SELECT as_of, domain, CAST(sum(CAST(user_is_bot AS BIGINT)) AS BIGINT) AS created_by_bots
  FROM run_events WHERE domain IS NOT NULL GROUP BY 1, 2
)
SELECT r.as_of - INTERVAL 6 HOUR AS window_start, r.as_of AS window_end,
       CAST(hour(r.as_of - INTERVAL 6 HOUR) AS VARCHAR) AS time_start, CAST(hour(r.as_of) AS VARCHAR) AS time_end,
       coalesce(list({{'domain': c.domain, 'created_by_bots': c.created_by_bots}}
                     ORDER BY c.created_by_bots DESC NULLS LAST, c.domain) FILTER (WHERE c.domain IS NOT NULL), [])
       AS statistics
FROM runs r LEFT JOIN counts c USING (as_of) GROUP BY r.as_of"""

TOP_USERS_BACKFILL_SQL = f"""WITH {_DECODED}, {_RUN_EVENTS.format(**_WEEK)},
per_user AS (
  SELECT as_of, user_id,
         arg_max(user_text, (log_ts, log_partition, log_offset)) FILTER (WHERE user_text IS NOT NULL) AS user_name,
         count(*) AS number_of_pages,
         coalesce(list(page_title ORDER BY dt, log_ts, log_partition, log_offset)
                  FILTER (WHERE page_title IS NOT NULL), []) AS page_titles
  FROM run_events WHERE user_id IS NOT NULL GROUP BY as_of, user_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY number_of_pages DESC, user_id) AS rank FROM per_user
)
SELECT r.as_of - INTERVAL 6 HOUR AS window_start, r.as_of AS window_end,
       CAST(hour(r.as_of - INTERVAL 6 HOUR) AS VARCHAR) AS time_start, CAST(hour(r.as_of) AS VARCHAR) AS time_end,
       coalesce(list({{'user_id': k.user_id, 'user_name': k.user_name, 'number_of_pages': k.number_of_pages,
                       'page_titles': k.page_titles}} ORDER BY k.rank) FILTER (WHERE k.user_id IS NOT NULL), [])
       AS users
FROM runs r LEFT JOIN (SELECT * FROM ranked WHERE rank <= 20) k USING (as_of) GROUP BY r.as_of"""

REPORT_RERUN_IDEMPOTENT_SQL = f"""WITH {_DECODED},
runs AS (SELECT * FROM (VALUES (TIMESTAMPTZ '2026-03-05 14:30:00+00', 1), (TIMESTAMPTZ '2026-03-05 14:30:00+00', 2),
                                (TIMESTAMPTZ '2026-03-05 15:30:00+00', 3)) v(as_of, seq)),
run_events AS (
  SELECT r.seq, d.* FROM runs r JOIN decoded d
    ON d.log_ts <= r.as_of AND d.dt > date_trunc('hour', r.as_of) - INTERVAL 6 HOUR
       AND d.dt < date_trunc('hour', r.as_of)
),
counts_by_run AS (
  SELECT seq, date_trunc('hour', dt) AS window_start, domain, count(*) AS created_pages
  FROM run_events WHERE domain IS NOT NULL GROUP BY 1, 2, 3
),
last_run AS (SELECT window_start, max(seq) AS seq FROM counts_by_run GROUP BY window_start),
counts AS (SELECT c.* FROM counts_by_run c JOIN last_run USING (window_start, seq)){_HOURLY_ROWS}"""

# ------------------------------------------------------------------ API calls


def _digits_sql(c: str) -> str:
    """An id argument with any-script decimal digits, as a 64-bit integer."""
    src, dst = _decimal_digit_map()
    src_lit = src.replace("'", "''")
    return (f"CASE WHEN regexp_full_match({c}, '\\p{{Nd}}+') "
            f"THEN try_cast(translate({c}, '{src_lit}', '{dst}') AS BIGINT) END")


_STRICT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"


def _instant_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_STRICT}) THEN try_cast({c} AS TIMESTAMPTZ) END"


def _args_cte() -> str:
    return f"""calls AS (SELECT DISTINCT ON (call_id) * FROM api_calls),
args AS (
  SELECT *,
         {_digits_sql('page_id_param')} AS page_id,
         {_digits_sql('user_id_param')} AS user_id,
         CASE WHEN domain_param <> '' THEN domain_param END AS domain,
         CASE WHEN coalesce(start_param, '') <> '' THEN {_instant_sql('start_param')}
              ELSE date_trunc('day', called_at) END AS range_start,
         CASE WHEN coalesce(end_param, '') <> '' THEN {_instant_sql('end_param')} ELSE called_at END AS range_end,
         NOT coalesce(
           (page_id_param IS NOT NULL AND {_digits_sql('page_id_param')} IS NULL)
           OR (user_id_param IS NOT NULL AND {_digits_sql('user_id_param')} IS NULL)
           OR (coalesce(start_param, '') <> '' AND {_instant_sql('start_param')} IS NULL)
           OR (coalesce(end_param, '') <> '' AND {_instant_sql('end_param')} IS NULL)
           OR domain_param = '', false) AS args_valid
  FROM calls
)"""


def parse_api_args_sql() -> str:
    return f"""WITH {_args_cte()}
SELECT call_id, page_id, user_id, domain, range_start, range_end, args_valid FROM args"""


def api_page_lookups_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()},
c AS (SELECT * FROM args WHERE route IN ('/api/v1/pages', '/api/v1/pages/') AND page_id_param IS NOT NULL),
per_domain AS (
  SELECT c.call_id, p.domain,
    arg_max(p.url, (p.log_ts, p.log_partition, p.log_offset)) FILTER (WHERE p.url IS NOT NULL) AS url,
    arg_max(p.title, (p.log_ts, p.log_partition, p.log_offset)) FILTER (WHERE p.title IS NOT NULL) AS title,
    arg_max(p.namespace, (p.log_ts, p.log_partition, p.log_offset)) FILTER (WHERE p.namespace IS NOT NULL)
      AS namespace
  FROM c JOIN page_changes p ON p.id = c.page_id AND p.log_ts <= c.called_at
  GROUP BY c.call_id, p.domain
),
best AS (
  SELECT call_id, arg_max(url, domain) AS url, arg_max(title, domain) AS title,
         arg_max(namespace, domain) AS namespace, true AS found
  FROM per_domain GROUP BY call_id
)
SELECT c.call_id,
       CASE WHEN c.page_id IS NULL THEN 422 WHEN b.found IS NULL THEN 404 ELSE 200 END AS status,
       CASE WHEN b.found THEN c.page_id END AS id, b.url, b.title, b.namespace
FROM c LEFT JOIN best b USING (call_id)"""


def api_user_page_lists_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()},
c AS (SELECT * FROM args WHERE route IN ('/api/v1/pages', '/api/v1/pages/') AND page_id_param IS NULL
                               AND user_id_param IS NOT NULL),
l AS (
  SELECT c.call_id,
         coalesce(list(u.page_id ORDER BY u."timestamp" DESC) FILTER (WHERE u.page_id IS NOT NULL), []) AS ids
  FROM c JOIN users u ON u.id = c.user_id AND u."timestamp" <= c.called_at GROUP BY c.call_id
)
SELECT c.call_id, CASE WHEN c.user_id IS NULL THEN 422 WHEN l.ids IS NULL THEN 404 ELSE 200 END AS status,
       l.ids AS page_ids
FROM c LEFT JOIN l USING (call_id)"""


def api_domain_page_counts_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()},
c AS (SELECT * FROM args WHERE route = '/api/v1/pages/domains/number'),
first_seen AS (SELECT id, domain, min(log_ts) AS first_seen FROM page_changes GROUP BY id, domain),
n AS (
  SELECT c.call_id, count(f.id) AS n FROM c LEFT JOIN first_seen f
    ON f.domain = c.domain_param AND f.first_seen <= c.called_at GROUP BY c.call_id
)
SELECT c.call_id,
       CASE WHEN coalesce(c.domain_param, '') = '' THEN 422 WHEN n.n = 0 THEN 404 ELSE 200 END AS status,
       c.domain_param AS domain,
       CASE WHEN coalesce(c.domain_param, '') <> '' THEN n.n END AS number_of_pages
FROM c JOIN n USING (call_id)"""


def api_domain_list_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()},
c AS (SELECT * FROM args WHERE route = '/api/v1/pages/domains'),
d AS (SELECT domain, min(log_ts) AS first_seen FROM page_changes GROUP BY domain)
SELECT c.call_id, d.domain FROM c JOIN d ON d.first_seen <= c.called_at"""


def _users_calls() -> str:
    return """u_calls AS (
  SELECT *, NOT ((coalesce(start_param, '') <> '' AND range_start IS NULL)
                 OR (coalesce(end_param, '') <> '' AND range_end IS NULL)) AS range_ok
  FROM args WHERE route = '/api/v1/users'
)"""


def api_active_users_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()}, {_users_calls()},
found AS (
  SELECT c.call_id, u.id, arg_max(u.name, u."timestamp") FILTER (WHERE u.name IS NOT NULL) AS name,
         count(*) AS number_of_pages
  FROM u_calls c JOIN users u
    ON c.range_ok AND u."timestamp" >= c.range_start AND u."timestamp" <= c.range_end
       AND u."timestamp" <= c.called_at
  GROUP BY c.call_id, u.id
)
SELECT call_id, 200 AS status, id, name, number_of_pages FROM found
UNION ALL
SELECT c.call_id, CASE WHEN c.range_ok THEN 200 ELSE 422 END, NULL, NULL, NULL
FROM u_calls c WHERE c.call_id NOT IN (SELECT call_id FROM found)"""


def api_active_user_pages_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()}, {_users_calls()},
g AS (
  SELECT c.call_id, u.id, u.name, u.page_id, count(*) AS number_of_pages
  FROM u_calls c JOIN users u
    ON c.range_ok AND u."timestamp" >= c.range_start AND u."timestamp" <= c.range_end
       AND u."timestamp" <= c.called_at
  GROUP BY c.call_id, u.id, u.name, u.page_id
)
SELECT call_id, CAST(row_number() OVER (PARTITION BY call_id ORDER BY number_of_pages DESC, id NULLS FIRST,
                                   name NULLS FIRST, page_id NULLS FIRST) AS INTEGER) AS seq,
       200 AS status, id, name, number_of_pages FROM g
UNION ALL
SELECT call_id, 1, 422, NULL, NULL, NULL FROM u_calls WHERE NOT range_ok"""


_SPAN = """span AS (
  SELECT min(date_trunc('hour', log_ts) + CASE WHEN log_ts = date_trunc('hour', log_ts) THEN INTERVAL 0 HOUR
                                               ELSE INTERVAL 1 HOUR END) AS first_run,
         max(date_trunc('hour', log_ts) + CASE WHEN log_ts = date_trunc('hour', log_ts) THEN INTERVAL 0 HOUR
                                               ELSE INTERVAL 1 HOUR END) AS last_run
  FROM records
),
runs AS (SELECT unnest(generate_series(first_run, last_run, INTERVAL 1 HOUR)) AS as_of FROM span),
run_events AS (
  SELECT r.as_of, d.* FROM runs r JOIN decoded d
    ON d.log_ts <= r.as_of AND d.dt > r.as_of - INTERVAL 6 HOUR AND d.dt < r.as_of
)"""


def api_bot_report_fetch_sql() -> str:
    return f"""WITH {_DECODED}, {_args_cte()}, {_SPAN},
counts AS (
  SELECT as_of, domain, CAST(sum(CAST(user_is_bot AS BIGINT)) AS BIGINT) AS created_by_bots
  FROM run_events WHERE domain IS NOT NULL GROUP BY 1, 2
),
stored AS (
  SELECT r.as_of - INTERVAL 6 HOUR AS window_start, r.as_of AS window_end,
         CAST(hour(r.as_of - INTERVAL 6 HOUR) AS VARCHAR) AS time_start, CAST(hour(r.as_of) AS VARCHAR) AS time_end,
         coalesce(list({{'domain': c.domain, 'created_by_bots': c.created_by_bots}}
                       ORDER BY c.created_by_bots DESC NULLS LAST, c.domain) FILTER (WHERE c.domain IS NOT NULL), [])
         AS statistics
  FROM runs r LEFT JOIN counts c USING (as_of) GROUP BY r.as_of
)
SELECT a.call_id, s.window_start, s.window_end, s.time_start, s.time_end, s.statistics
FROM args a LEFT JOIN stored s ON s.window_start = date_trunc('hour', a.called_at) - INTERVAL 6 HOUR
WHERE a.route = '/api/v1/stats/pages_by_domains'"""


def api_top_users_fetch_sql() -> str:
    return f"""WITH {_DECODED}, {_args_cte()}, {_SPAN},
per_user AS (
  SELECT as_of, user_id,
         arg_max(user_text, (log_ts, log_partition, log_offset)) FILTER (WHERE user_text IS NOT NULL) AS user_name,
         count(*) AS number_of_pages,
         coalesce(list(page_title ORDER BY dt, log_ts, log_partition, log_offset)
                  FILTER (WHERE page_title IS NOT NULL), []) AS page_titles
  FROM run_events WHERE user_id IS NOT NULL GROUP BY as_of, user_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY number_of_pages DESC, user_id) AS rank FROM per_user
),
stored AS (
  SELECT r.as_of - INTERVAL 6 HOUR AS window_start, r.as_of AS window_end,
         CAST(hour(r.as_of - INTERVAL 6 HOUR) AS VARCHAR) AS time_start, CAST(hour(r.as_of) AS VARCHAR) AS time_end,
         coalesce(list({{'user_id': k.user_id, 'user_name': k.user_name, 'number_of_pages': k.number_of_pages,
                         'page_titles': k.page_titles}} ORDER BY k.rank) FILTER (WHERE k.user_id IS NOT NULL), [])
         AS users
  FROM runs r LEFT JOIN (SELECT * FROM ranked WHERE rank <= 20) k USING (as_of) GROUP BY r.as_of
)
SELECT a.call_id, s.window_start, s.window_end, s.time_start, s.time_end, s.users
FROM args a LEFT JOIN stored s ON s.window_start = date_trunc('hour', a.called_at) - INTERVAL 6 HOUR
WHERE a.route = '/api/v1/stats/users_by_pages'"""


def api_hourly_reports_fetch_sql() -> str:
    return f"""WITH {_DECODED}, {_args_cte()}, {_SPAN},
counts_by_run AS (
  SELECT as_of, date_trunc('hour', dt) AS window_start, domain, count(*) AS created_pages
  FROM run_events WHERE domain IS NOT NULL GROUP BY 1, 2, 3
),
c AS (SELECT call_id, date_trunc('hour', called_at) AS h FROM args WHERE route = '/api/v1/stats/pages_by_bots'),
pick AS (
  SELECT c.call_id, k.window_start, max(k.as_of) AS as_of
  FROM c JOIN counts_by_run k ON k.window_start >= c.h - INTERVAL 6 HOUR AND k.window_start < c.h
                               AND k.as_of <= c.h
  GROUP BY c.call_id, k.window_start
)
SELECT p.call_id, p.window_start, p.window_start + INTERVAL 1 HOUR AS window_end,
       CAST(hour(p.window_start) AS VARCHAR) AS time_start, CAST(hour(p.window_start) + 1 AS VARCHAR) AS time_end,
       list({{'domain': k.domain, 'created_pages': k.created_pages}} ORDER BY k.created_pages DESC, k.domain)
         AS statistics
FROM pick p JOIN counts_by_run k USING (window_start, as_of)
GROUP BY p.call_id, p.window_start"""


def api_call_validation_sql() -> str:
    return f"""WITH {_TABLES}, {_args_cte()}, {_users_calls()},
first_seen AS (SELECT id, domain, min(log_ts) AS first_seen FROM page_changes GROUP BY id, domain),
page_status AS (
  SELECT a.call_id,
         CASE WHEN a.page_id IS NULL THEN 422
              WHEN EXISTS (SELECT 1 FROM page_changes p WHERE p.id = a.page_id AND p.log_ts <= a.called_at) THEN 200
              ELSE 404 END AS status
  FROM args a WHERE a.route IN ('/api/v1/pages', '/api/v1/pages/') AND a.page_id_param IS NOT NULL
),
list_status AS (
  SELECT a.call_id,
         CASE WHEN a.user_id IS NULL THEN 422
              WHEN EXISTS (SELECT 1 FROM users u WHERE u.id = a.user_id AND u."timestamp" <= a.called_at) THEN 200
              ELSE 404 END AS status
  FROM args a WHERE a.route IN ('/api/v1/pages', '/api/v1/pages/') AND a.page_id_param IS NULL
                    AND a.user_id_param IS NOT NULL
),
count_status AS (
  SELECT a.call_id,
         CASE WHEN coalesce(a.domain_param, '') = '' THEN 422
              WHEN EXISTS (SELECT 1 FROM first_seen f WHERE f.domain = a.domain_param
                                                        AND f.first_seen <= a.called_at) THEN 200
              ELSE 404 END AS status
  FROM args a WHERE a.route = '/api/v1/pages/domains/number'
),
user_status AS (SELECT call_id, CASE WHEN range_ok THEN 200 ELSE 422 END AS status FROM u_calls),
answered AS (
  SELECT * FROM page_status UNION ALL SELECT * FROM list_status
  UNION ALL SELECT * FROM count_status UNION ALL SELECT * FROM user_status
)
SELECT a.call_id, a.route,
       CAST(CASE WHEN a.route IN ('/api/v1/pages', '/api/v1/pages/') AND a.page_id_param IS NULL
                      AND a.user_id_param IS NULL THEN 422
                 WHEN a.route IN ('/api/v1/pages/domains', '/api/v1/stats/pages_by_domains',
                                  '/api/v1/stats/pages_by_bots', '/api/v1/stats/users_by_pages') THEN 200
                 WHEN a.route NOT IN ('/api/v1/pages', '/api/v1/pages/', '/api/v1/pages/domains/number',
                                      '/api/v1/users') THEN 404
                 ELSE s.status END AS INTEGER) AS status
FROM args a LEFT JOIN answered s USING (call_id)"""


def reference_sql() -> dict[str, str]:
    """Every statement by the name of the job it describes."""
    return {
        "decode_events": DECODE_EVENTS_SQL,
        "event_table_write": EVENT_TABLE_WRITE_SQL,
        "conform_types": CONFORM_TYPES_SQL,
        "format_epoch_millis": FORMAT_EPOCH_MILLIS_SQL,
        "log_validation": LOG_VALIDATION_SQL,
        "dedup_redeliveries": DEDUP_REDELIVERIES_SQL,
        "approx_top_creators": APPROX_TOP_CREATORS_SQL,
        "user_renames": USER_RENAMES_SQL,
        "domain_growth_daily": DOMAIN_GROWTH_DAILY_SQL,
        "sse_payloads": SSE_PAYLOADS_SQL,
        "capture_feed_to_log": CAPTURE_FEED_TO_LOG_SQL,
        "feed_pages_table": FEED_PAGES_TABLE_SQL,
        "user_activity_rows": USER_ACTIVITY_ROWS_SQL,
        "page_records": PAGE_RECORDS_SQL,
        "current_users": CURRENT_USERS_SQL,
        "current_pages": CURRENT_PAGES_SQL,
        "compact_page_changes": COMPACT_PAGE_CHANGES_SQL,
        "compact_user_changes": COMPACT_USER_CHANGES_SQL,
        "quarantine_by_reason_daily": QUARANTINE_BY_REASON_DAILY_SQL,
        "distinct_domains": DISTINCT_DOMAINS_SQL,
        "domain_page_counts_all": DOMAIN_PAGE_COUNTS_ALL_SQL,
        "user_page_lists_all": USER_PAGE_LISTS_ALL_SQL,
        "pages_by_user": PAGES_BY_USER_SQL,
        "page_by_id": PAGE_BY_ID_SQL,
        "activity_between": ACTIVITY_BETWEEN_SQL,
        "active_users": ACTIVE_USERS_SQL,
        "active_user_pages": ACTIVE_USER_PAGES_SQL,
        "trailing_window": TRAILING_WINDOW_SQL,
        "trailing_window_closed_left": TRAILING_WINDOW_CLOSED_LEFT_SQL,
        "hourly_domain_counts": HOURLY_DOMAIN_COUNTS_SQL,
        "bot_counts_by_domain": BOT_COUNTS_BY_DOMAIN_SQL,
        "user_page_rollup": USER_PAGE_ROLLUP_SQL,
        "top_users": TOP_USERS_SQL,
        "hourly_domain_counts_all": HOURLY_DOMAIN_COUNTS_ALL_SQL,
        "hourly_report_run": HOURLY_REPORT_RUN_SQL,
        "hourly_report_run_from_event_table": HOURLY_REPORT_RUN_SQL,
        "bot_report_run": BOT_REPORT_RUN_SQL,
        "top_users_report_run": TOP_USERS_REPORT_RUN_SQL,
        "report_rerun_idempotent": REPORT_RERUN_IDEMPOTENT_SQL,
        "hourly_report_backfill": HOURLY_REPORT_BACKFILL_SQL,
        "bot_report_backfill": BOT_REPORT_BACKFILL_SQL,
        "top_users_backfill": TOP_USERS_BACKFILL_SQL,
        "parse_api_args": parse_api_args_sql(),
        "api_page_lookups": api_page_lookups_sql(),
        "api_user_page_lists": api_user_page_lists_sql(),
        "api_domain_page_counts": api_domain_page_counts_sql(),
        "api_domain_list": api_domain_list_sql(),
        "api_active_users": api_active_users_sql(),
        "api_active_user_pages": api_active_user_pages_sql(),
        "api_bot_report_fetch": api_bot_report_fetch_sql(),
        "api_top_users_fetch": api_top_users_fetch_sql(),
        "api_hourly_reports_fetch": api_hourly_reports_fetch_sql(),
        "api_call_validation": api_call_validation_sql(),
    }
