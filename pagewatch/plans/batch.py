"""Batch jobs over a data folder holding the log, the feed capture and the
API access log. Each job takes (spark, data_dir) plus its parameters and
returns a lazy DataFrame. Jobs that store their output (report store, event
table, quarantine, change logs) write it under the session's shared
checkpoint folder unless given a location, and return what was stored, read
back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions import ascii_long, epoch_millis, format_utc_seconds, int32, window_bounds
from pagewatch.model import DECODED_COLUMNS
from pagewatch.operators import lookups, profiles, quality, reports, tables
from pagewatch.operators.events import (
    decode_events,
    flatten_events,
    hourly_event_counts,
    page_records,
    trailing_window,
    user_activity_rows,
)
from pagewatch.plans import common
from pagewatch.plans.common import BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN, DEFAULT_AS_OF, DEFAULT_RANGE
from pagewatch.session import run_folder
from pagewatch.sources import sinks

Instant = str | _dt.datetime


# ------------------------------------------------------------------ decoding

def decode_events_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every log record once, decoded to flat event columns. The table is
    stored with `raw_text`, the raw text of values that are not events; the
    result leaves that column out."""
    root = root or run_folder(spark, "decoded-log")
    decoded = decode_events(common.log(spark, data_dir), keep_raw=True)
    sinks.write_table(decoded, root)
    return spark.read.schema(decoded.schema).parquet(root).select(*DECODED_COLUMNS)


def conform_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids as 64-bit and namespaces as 32-bit integers, per record."""
    ev = common.events(spark, data_dir, ["page_id", "page_namespace"])
    return ev.select("log_partition", "log_offset", ascii_long("page_id").alias("page_id"),
                     int32("page_namespace").alias("namespace"))


def format_epoch_millis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log times as epoch milliseconds and as UTC `YYYY-MM-DD HH:MM:SS`."""
    records = common.log(spark, data_dir).select("partition", "offset", "timestamp") \
        .dropDuplicates(["partition", "offset"])
    return records.select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                          epoch_millis("timestamp").alias("epoch_millis"),
                          format_utc_seconds("timestamp").alias("text"))


def event_table_write_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode the whole log once into the flat event table, partitioned by
    event date, and quarantine records that are not usable events.

    Reports and lookups can read this table instead of the raw log: a
    trailing window then touches one or two date partitions.
    """
    root = root or run_folder(spark, "event-table")
    log = common.log(spark, data_dir)
    flat = flatten_events(log)
    sinks.write_table(flat, f"{root}/events", partition_by=["event_date"])
    sinks.write_table(quality.log_validation(log).drop("log_ts"), f"{root}/quarantine", partition_by=["reason"])
    stored = spark.read.parquet(f"{root}/events")
    return stored.select(*[c for c in flat.columns])


def log_validation_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine records that cannot feed reports or tables, with a reason,
    written to their own folder; good records stay for the reports."""
    root = root or run_folder(spark, "quarantine")
    bad = quality.log_validation(common.log(spark, data_dir)).drop("log_ts")
    sinks.write_table(bad, root)
    return spark.read.schema(bad.schema).parquet(root).select("log_partition", "log_offset", "reason", "value")


def quarantine_by_reason_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per reason and log day."""
    return quality.quarantine_by_reason_daily(common.log(spark, data_dir))


def dedup_redeliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_redeliveries(common.events(spark, data_dir, ["is_event", "event_id"]))


def encode_events_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Re-encode events as keyless JSON records and append them to a log
    folder, returning the records as stored."""
    root = root or run_folder(spark, "encoded-log")
    records = quality.encode_events(common.events(spark, data_dir))
    sinks.append_log(records, root)
    return spark.read.schema(records.schema).parquet(root)


def approx_top_creators_job(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    return quality.heavy_creators(common.events(spark, data_dir, ["user_id", "user_text"]), share) \
        .select("user_id", "user_name", "approx_pages")


def event_lag_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events reach the log, per event-time hour."""
    return profiles.event_lag_by_hour(common.events(spark, data_dir, ["dt"]))


def domain_growth_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and total stored pages per domain and day."""
    return profiles.domain_growth_daily(common.page_changes(spark, data_dir))


def user_renames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen under more than one name, names in order of first use."""
    return profiles.user_renames(common.events(spark, data_dir, ["user_id", "user_text"]))


# ------------------------------------------------------------------ feed text

def sse_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sse_payloads(common.feed(spark, data_dir))


def capture_feed_to_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Captured feed text to keyless log records, appended to a log folder in
    line order per capture."""
    root = root or run_folder(spark, "feed-log")
    records = quality.payload_records(quality.sse_payloads(common.feed(spark, data_dir), keep=["capture_id"]))
    sinks.append_log(records.repartitionByRange("capture_id", "line_no"), root, order=["capture_id", "line_no"])
    return spark.read.schema(records.schema).parquet(root).select("line_no", "key", "value")


def feed_pages_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages table straight from captured feed text, latest by line."""
    payloads = quality.sse_payloads(common.feed(spark, data_dir))
    events = decode_events(quality.payloads_as_log(payloads), dedup=False)
    return tables.current_pages(page_records(events))


# ------------------------------------------------------------------ tables

def user_activity_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_rows(common.events(spark, data_dir, common.USER_FIELDS)) \
        .select("log_partition", "log_offset", "id", "name", "page_id", "timestamp")


def page_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_records(common.events(spark, data_dir, common.PAGE_FIELDS)) \
        .select("log_partition", "log_offset", "id", "url", "title", "domain", "namespace")


def current_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.users_table(spark, data_dir)


def current_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.pages_table(spark, data_dir)


def compact_page_changes_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compact the page change log and swap the compacted rows in."""
    from pagewatch.streaming.store import ChangeLogStore

    store = ChangeLogStore(spark, root or run_folder(spark, "pages-store"), "pages")
    store.append(common.page_changes(spark, data_dir))
    return store.compact()


def compact_user_changes_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compact the users change log: per (id, timestamp) and column, the
    latest non-null value and its version, swapped in atomically."""
    from pagewatch.operators.events import user_activity_rows
    from pagewatch.streaming.store import ChangeLogStore

    store = ChangeLogStore(spark, root or run_folder(spark, "users-store"), "users")
    store.append(user_activity_rows(common.events(spark, data_dir, common.USER_FIELDS, dedup=False)))
    return store.compact()


# ------------------------------------------------------------------ lookups

def distinct_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.distinct_domains(common.pages_table(spark, data_dir))


def domain_page_counts_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.domain_page_counts(common.pages_table(spark, data_dir))


def user_page_lists_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.user_page_lists(common.users_table(spark, data_dir))


def pages_by_user_job(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """The page list of one user, or of every user when none is given."""
    users = common.users_table(spark, data_dir)
    if user_id is None:
        return lookups.user_page_lists(users)
    return lookups.pages_by_user(users, user_id)


def page_by_id_job(spark: SparkSession, data_dir: str, page_id: int | None = None,
                   domain: str | None = None) -> DataFrame:
    """The page of one id (greatest domain wins), or the answer for every id
    when none is given."""
    pages = common.pages_table(spark, data_dir)
    if page_id is None:
        best = pages.groupBy("id").agg(F.max_by(F.struct("url", "title", "namespace"), F.col("domain")).alias("p"))
        return best.select("id", "p.url", "p.title", "p.namespace")
    return lookups.page_by_id(pages, page_id, domain)


def activity_between_job(spark: SparkSession, data_dir: str, start: Instant = DEFAULT_RANGE[0],
                         end: Instant = DEFAULT_RANGE[1]) -> DataFrame:
    return lookups.activity_between(common.users_table(spark, data_dir), start, end)


def active_users_job(spark: SparkSession, data_dir: str, start: Instant = DEFAULT_RANGE[0],
                     end: Instant = DEFAULT_RANGE[1]) -> DataFrame:
    return lookups.active_users(common.users_table(spark, data_dir), start, end)


def active_user_pages_job(spark: SparkSession, data_dir: str, start: Instant = DEFAULT_RANGE[0],
                          end: Instant = DEFAULT_RANGE[1]) -> DataFrame:
    return lookups.active_user_pages(common.users_table(spark, data_dir), start, end)


# ------------------------------------------------------------------ reports

def _window(spark: SparkSession, data_dir: str, as_of: Instant, closed: str = "neither",
            event_table: str | None = None) -> DataFrame:
    """The trailing window, from the raw log or, when given, from the decoded
    event table (which prunes to the window's date partitions)."""
    if event_table:
        from pagewatch.sources.event_table import read_event_table

        events = read_event_table(spark, event_table, common.WINDOW_FIELDS)
    else:
        events = common.events(spark, data_dir, common.WINDOW_FIELDS)
    return trailing_window(events, as_of, closed=closed)


def trailing_window_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    return _window(spark, data_dir, as_of)


def trailing_window_closed_left_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    return _window(spark, data_dir, as_of, closed="left")


def hourly_domain_counts_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    return reports.hourly_domain_counts(_window(spark, data_dir, as_of))


def bot_counts_by_domain_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    return reports.bot_counts_by_domain(_window(spark, data_dir, as_of))


def user_page_rollup_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    return reports.user_page_rollup(_window(spark, data_dir, as_of))


def top_users_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return reports.top_users(common.stage(_window(spark, data_dir, as_of), "window"), k)


def hourly_domain_counts_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_event_counts(common.events(spark, data_dir, ["dt", "domain"]))


def run_report_job(spark: SparkSession, data_dir: str, as_of: Instant, store: str,
                   event_table: str | None = None) -> dict[str, DataFrame]:
    """The hourly batch job: decode the log once, keep the trailing window,
    compute the three reports and store each under `store`, replacing rows
    with the same window_start.

    The window is persisted for the three reports, so the log is read and
    parsed once per run rather than once per report. With `event_table` the
    run reads the decoded table instead of the log and touches only the
    window's date partitions.
    """
    window = _window(spark, data_dir, as_of, event_table=event_table).persist()
    try:
        out = {kind: build(window, as_of) for kind, build in REPORT_BUILDERS.items()}
        for kind, df in out.items():
            sinks.write_report(df, f"{store}/{kind}")
    finally:
        window.unpersist()
    return out


REPORT_BUILDERS = {
    "hourly": lambda window, as_of: reports.hourly_report(window),
    "bots": reports.bot_report,
    "top_users": reports.top_users_report,
}


def _stored_report(spark: SparkSession, store: str, kind: str, as_of: Instant) -> DataFrame:
    """The rows of one run's window as stored, read by their window keys."""
    stored = sinks.read_report(spark, f"{store}/{kind}", kind, keep_key=True)
    lower, upper = window_bounds(as_of)
    return sinks.reports_between(stored, lower, upper if kind == "hourly" else lower + _dt.timedelta(hours=1))


def hourly_report_run_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """The hourly job (all three reports from one decoded window); returns
    the hourly rows it stored."""
    store = store or run_folder(spark, "reports")
    run_report_job(spark, data_dir, as_of, store)
    return _stored_report(spark, store, "hourly", as_of)


def hourly_report_run_from_event_table_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF,
                                           root: str | None = None) -> DataFrame:
    """The hourly job as it runs on a large log: decode the log once into the
    event table, then run the report job from the table, which reads only the
    window's date partitions. Returns the hourly rows it stored."""
    root = root or run_folder(spark, "event-table-reports")
    event_table_write_job(spark, data_dir, root=f"{root}/decoded")
    run_report_job(spark, data_dir, as_of, f"{root}/store", event_table=f"{root}/decoded/events")
    return _stored_report(spark, f"{root}/store", "hourly", as_of)


def _single_report_run(spark: SparkSession, data_dir: str, as_of: Instant, kind: str,
                       store: str | None, **options: bool) -> DataFrame:
    store = store or run_folder(spark, "reports")
    window = _window(spark, data_dir, as_of)
    if kind == "top_users":  # reads its window twice
        window = common.stage(window, "window")
    sinks.write_report(REPORT_BUILDERS[kind](window, as_of, **options), f"{store}/{kind}")
    return _stored_report(spark, store, kind, as_of)


def bot_report_run_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """The bot report of one run, stored under its window_start."""
    return _single_report_run(spark, data_dir, as_of, "bots", store)


def top_users_report_run_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF,
                             store: str | None = None, include_anonymous: bool = False) -> DataFrame:
    """The top-users report of one run, stored under its window_start."""
    return _single_report_run(spark, data_dir, as_of, "top_users", store, include_anonymous=include_anonymous)


def report_rerun_idempotent_job(spark: SparkSession, data_dir: str,
                                runs: tuple[Instant, ...] = ("2026-03-05 14:30:00", "2026-03-05 14:30:00",
                                                             "2026-03-05 15:30:00"),
                                store: str | None = None) -> DataFrame:
    """Run the report job repeatedly into one store and return the stored
    hourly table: one row per window_start, each from the last run that
    produced it."""
    store = store or run_folder(spark, "reports")
    for as_of in runs:
        run_report_job(spark, data_dir, as_of, store)
    return sinks.read_report(spark, f"{store}/hourly", "hourly")


def hourly_report_backfill_job(spark: SparkSession, data_dir: str, first_run: Instant = BACKFILL_FIRST_RUN,
                               last_run: Instant = BACKFILL_LAST_RUN, store: str | None = None) -> DataFrame:
    """The stored hourly table after a run at every full hour, computed as one
    job and written keyed by window_start."""
    store = store or run_folder(spark, "reports")
    table = reports.hourly_report_backfill(common.events(spark, data_dir, ["dt", "domain"]), first_run, last_run)
    sinks.write_report(table, f"{store}/hourly")
    return sinks.read_report(spark, f"{store}/hourly", "hourly")


def bot_report_backfill_job(spark: SparkSession, data_dir: str, first_run: Instant = BACKFILL_FIRST_RUN,
                            last_run: Instant = BACKFILL_LAST_RUN, store: str | None = None) -> DataFrame:
    store = store or run_folder(spark, "reports")
    table = reports.bot_report_backfill(common.events(spark, data_dir, ["dt", "domain", "user_is_bot"]), first_run, last_run)
    sinks.write_report(table, f"{store}/bots")
    return sinks.read_report(spark, f"{store}/bots", "bots")


def top_users_backfill_job(spark: SparkSession, data_dir: str, first_run: Instant = BACKFILL_FIRST_RUN,
                           last_run: Instant = BACKFILL_LAST_RUN, store: str | None = None) -> DataFrame:
    store = store or run_folder(spark, "reports")
    events = common.stage(common.events(spark, data_dir, common.TOP_USERS_FIELDS), "events")
    table = reports.top_users_backfill(events, first_run, last_run)
    sinks.write_report(table, f"{store}/top_users")
    return sinks.read_report(spark, f"{store}/top_users", "top_users")


def export_reports_json_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF,
                            out: str | None = None) -> DataFrame:
    """The three reports of one run as JSON response bodies, written as text
    files; hourly entries become one-key `{domain: created_pages}` maps."""
    from pagewatch.functions import entries_as_maps

    window = common.stage(_window(spark, data_dir, as_of), "window")
    hourly = reports.hourly_report(window)
    bots = reports.bot_report(window, as_of)
    top = reports.top_users_report(window, as_of)
    bodies = hourly.select(
        F.lit("hourly").alias("report"), "window_start",
        sinks.json_body(F.col("time_start"), F.col("time_end"),
                        entries_as_maps(F.col("statistics"), "domain", "created_pages").alias("statistics"))
        .alias("body"),
    ).unionByName(bots.select(
        F.lit("bots").alias("report"), "window_start",
        sinks.json_body(F.col("time_start"), F.col("time_end"), F.col("statistics")).alias("body"),
    )).unionByName(top.select(
        F.lit("top_users").alias("report"), "window_start",
        sinks.json_body(F.col("time_start"), F.col("time_end"), F.col("users")).alias("body"),
    ))
    out = out or run_folder(spark, "json-bodies")
    bodies.select("report", "body").write.mode("overwrite").partitionBy("report").text(out)
    return bodies
