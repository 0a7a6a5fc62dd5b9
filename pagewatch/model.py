"""Schemas of the log, the decoded events, the keyed tables and the reports.

Every schema is declared, never inferred: the log carries JSON text whose
shape is fixed by the page-creation event format, and the stored tables are
read back with the same declarations so that schema drift fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a Kafka source read (and of an archived copy of one).
LOG_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("capture_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

API_CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("page_id_param", T.StringType()),
    T.StructField("user_id_param", T.StringType()),
    T.StructField("domain_param", T.StringType()),
    T.StructField("start_param", T.StringType()),
    T.StructField("end_param", T.StringType()),
])

# The page-creation event, as published by the feed. Timestamps are read as
# text and parsed strictly afterwards, so a malformed date cannot be coerced
# into a plausible instant.
META_SCHEMA = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

PERFORMER_SCHEMA = T.StructType([
    T.StructField("user_text", T.StringType()),
    T.StructField("user_groups", T.ArrayType(T.StringType())),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_registration_dt", T.StringType()),
    T.StructField("user_edit_count", T.LongType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("$schema", T.StringType()),
    T.StructField("meta", META_SCHEMA),
    T.StructField("database", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_namespace", T.LongType()),
    T.StructField("rev_id", T.StringType()),
    T.StructField("rev_timestamp", T.StringType()),
    T.StructField("rev_sha1", T.StringType()),
    T.StructField("rev_minor_edit", T.BooleanType()),
    T.StructField("rev_len", T.LongType()),
    T.StructField("rev_content_model", T.StringType()),
    T.StructField("rev_content_format", T.StringType()),
    T.StructField("performer", PERFORMER_SCHEMA),
    T.StructField("page_is_redirect", T.BooleanType()),
    T.StructField("comment", T.StringType()),
    T.StructField("parsedcomment", T.StringType()),
])

# The subset of the event that the reports, tables and lookups use. Parsing
# against this narrower schema skips the long comment fields entirely.
USED_EVENT_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("uri", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("domain", T.StringType()),
    ])),
    T.StructField("page_id", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_namespace", T.LongType()),
    T.StructField("performer", T.StructType([
        T.StructField("user_text", T.StringType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("user_id", T.LongType()),
    ])),
])

# Flat columns of decoded events, in order.
DECODED_COLUMNS = [
    "log_partition", "log_offset", "log_ts", "is_event", "event_id", "dt",
    "domain", "uri", "page_id", "page_title", "page_namespace", "user_id",
    "user_text", "user_is_bot",
]

WINDOW_COLUMNS = [
    "log_partition", "log_offset", "log_ts", "dt", "domain", "page_id",
    "page_title", "user_id", "user_text", "user_is_bot",
]

VERSION_TYPE = T.StructType([
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
])

USERS_COLUMNS = ["id", "timestamp", "name", "page_id"]
PAGES_COLUMNS = ["id", "domain", "url", "title", "namespace"]

HOURLY_ENTRY = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("created_pages", T.LongType()),
])
BOT_ENTRY = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("created_by_bots", T.LongType()),
])
USER_ENTRY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("number_of_pages", T.LongType()),
    T.StructField("page_titles", T.ArrayType(T.StringType())),
])

REPORT_KEY_COLUMNS = ["window_start", "window_end", "time_start", "time_end"]
