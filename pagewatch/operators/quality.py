"""Data-quality operators over the log: quarantine of unusable records,
redelivery detection, heavy hitters, re-encoding and the feed text payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.functions import MICROS_PER_SECOND, ascii_long, floor_micros, format_utc_seconds, int32, \
    latest_non_null, version
from pagewatch.functions import utc_date as _utc_date
from pagewatch.operators.events import decode_events, payload_text

SSE_DATA_PREFIX = "data:"


def sse_payloads(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payload text of every `data:` line: the rest of the line after the
    prefix and at most one space. Inner whitespace is kept exactly, and cut-off
    JSON is passed on to fail at decoding. `keep` names line columns passed
    through (such as the capture id)."""
    return lines.where(F.col("line").startswith(SSE_DATA_PREFIX)).select(
        "line_no", *(keep or []), F.regexp_replace(F.col("line"), r"^data: ?", "").alias("value"))


def payload_records(payloads: DataFrame) -> DataFrame:
    """Payloads as keyless log records: key null, value the UTF-8 bytes."""
    return payloads.select(*[c for c in payloads.columns if c != "value"], F.lit(None).cast("binary").alias("key"),
                           F.encode(F.col("value"), "UTF-8").alias("value"))


def payloads_as_log(payloads: DataFrame, partition: Column | None = None) -> DataFrame:
    """Payload text as keyless log records; line order becomes log order."""
    return payloads.select(
        (partition if partition is not None else F.lit(0)).cast("int").alias("partition"),
        F.col("line_no").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def log_validation(log: DataFrame) -> DataFrame:
    """One row per record that cannot feed the reports and tables, with the
    first failing check: not_event, no_time, no_domain, bad_page_id,
    bad_namespace. Records passing every check are not listed; `value` keeps
    the raw bytes for the quarantine folder."""
    rows = log.select("partition", "offset", "timestamp", "value").dropDuplicates(["partition", "offset"])
    checked = decode_events(rows, dedup=False, carry=["value"])
    # only a namespace that did not convert is looked up in the raw text
    # again, so nearly every record is parsed once
    sent_namespace = F.get_json_object(payload_text("value"), "$.page_namespace").isNotNull()
    reason = (
        F.when(~F.col("is_event"), "not_event")
        .when(F.col("dt").isNull(), "no_time")
        .when(F.col("domain").isNull(), "no_domain")
        .when(ascii_long("page_id").isNull(), "bad_page_id")
        .when(int32("page_namespace").isNull() & sent_namespace, "bad_namespace")
    )
    return checked.select("log_partition", "log_offset", "log_ts", reason.alias("reason"), "value") \
        .where(F.col("reason").isNotNull())


def quarantine_by_reason_daily(log: DataFrame) -> DataFrame:
    """Quarantined records per reason and UTC log day, to follow the feed's
    quality over time."""
    return log_validation(log).groupBy(_utc_date("log_ts").alias("log_day"), "reason") \
        .agg(F.count(F.lit(1)).alias("records"))


def dedup_redeliveries(events: DataFrame) -> DataFrame:
    """One row per event id: the first record carrying it by
    (log_ts, partition, offset) and the number of positions that carry it."""
    first = F.min(version())
    return events.where(F.col("is_event") & F.col("event_id").isNotNull()).groupBy("event_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select("event_id", F.col("_first.log_partition").alias("first_partition"),
             F.col("_first.log_offset").alias("first_offset"), F.col("_first.log_ts").alias("first_log_ts"),
             "copies")


def heavy_creators(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Registered users holding at least `share` of all created pages.

    Counts are exact: a per-user count combines map-side, so the shuffle
    carries one row per task and user even for the heaviest account, and the
    total is a scalar subquery rather than a driver round trip.
    """
    registered = events.where(F.col("user_id").isNotNull())
    total = registered.select(F.count(F.lit(1))).scalar()
    per_user = registered.groupBy("user_id").agg(
        latest_non_null("user_text", version()).alias("user_name"),
        F.count(F.lit(1)).alias("approx_pages"))
    return per_user.where(F.col("approx_pages") >= F.lit(share) * total)


def iso_instant(ts: Column | str) -> Column:
    """`YYYY-MM-DDTHH:MM:SS[.ffffff]Z` in UTC, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    whole = format_utc_seconds(t)
    frac = F.unix_micros(t) - floor_micros(t, MICROS_PER_SECOND)
    text = F.concat(F.regexp_replace(whole, " ", "T"),
                    F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(""),
                    F.lit("Z"))
    return F.when(t.isNotNull(), text)


def encode_events(events: DataFrame) -> DataFrame:
    """Decoded events back to keyless UTF-8 JSON records in the nested shape
    of the event schema; non-ASCII text is written unescaped and nulls are
    written as JSON null."""
    body = F.struct(
        F.struct(F.col("event_id").alias("id"), iso_instant("dt").alias("dt"), F.col("domain").alias("domain"),
                 F.col("uri").alias("uri")).alias("meta"),
        F.col("page_id").alias("page_id"),
        F.col("page_title").alias("page_title"),
        F.col("page_namespace").alias("page_namespace"),
        F.struct(F.col("user_id").alias("user_id"), F.col("user_text").alias("user_text"),
                 F.col("user_is_bot").alias("user_is_bot")).alias("performer"),
    )
    return events.where("is_event").select(
        "log_partition", "log_offset", F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def event_date(ts: Column | str) -> Column:
    return _utc_date(ts)
