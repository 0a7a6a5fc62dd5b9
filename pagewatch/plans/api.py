"""Jobs that answer every logged call of the question endpoints, as the
tables and the report store stood when each call arrived."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions import MICROS_PER_HOUR, ceil_to
from pagewatch.operators import api, reports
from pagewatch.plans import common
from pagewatch.session import run_folder
from pagewatch.sources import sinks


def _args(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.parse_api_args(common.calls(spark, data_dir))


def _page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.page_changes(spark, data_dir)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.users_table(spark, data_dir)


def _stored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table, stored for answers that read it more than once."""
    return common.stage(_users(spark, data_dir), "users")


def log_run_span(log: DataFrame) -> tuple[_dt.datetime, _dt.datetime] | None:
    """First and last full hour of the log's time span: the hours at which
    the hourly report job is taken to have run (None for an empty log). Only the
    raw log times are read, and two scalars reach the driver."""
    hours = F.unix_micros(ceil_to("timestamp", MICROS_PER_HOUR)) / F.lit(MICROS_PER_HOUR)
    row = log.agg(F.min(hours).cast("long").alias("a"), F.max(hours).cast("long").alias("b")).first()
    if row["a"] is None:
        return None
    utc = _dt.timezone.utc
    return (_dt.datetime.fromtimestamp(row["a"] * 3600, tz=utc), _dt.datetime.fromtimestamp(row["b"] * 3600, tz=utc))


def parse_api_args_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _args(spark, data_dir).select("call_id", "page_id", "user_id", "domain", "range_start", "range_end",
                                         "args_valid")


def api_page_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.page_lookups(_args(spark, data_dir), _page_changes(spark, data_dir))


def api_user_page_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.user_page_lists(_args(spark, data_dir), _stored_users(spark, data_dir))


def api_domain_page_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.domain_page_counts(_args(spark, data_dir), _page_changes(spark, data_dir))


def api_domain_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.domain_lists(_args(spark, data_dir), _page_changes(spark, data_dir))


def api_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.active_users(_args(spark, data_dir), _stored_users(spark, data_dir))


def api_active_user_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.active_user_pages(_args(spark, data_dir), _stored_users(spark, data_dir))


def _report_store(spark: SparkSession, data_dir: str, kind: str, store: str | None) -> DataFrame:
    """Backfill the report of every hourly run over the log's span into the
    store, then read it back with its window key for keyed lookups."""
    span = log_run_span(common.log(spark, data_dir))
    if span is None:
        # nothing was logged, so no run stored anything
        schema = sinks.read_report_schema(kind, keep_key=True)
        return spark.createDataFrame([], schema)
    first, last = span
    store = store or run_folder(spark, "reports")
    if kind == "bots":
        events = common.events(spark, data_dir, ["dt", "domain", "user_is_bot"])
        table = reports.bot_report_backfill(events, first, last)
    else:
        events = common.stage(common.events(spark, data_dir, common.TOP_USERS_FIELDS), "events")
        table = reports.top_users_backfill(events, first, last)
    sinks.write_report(table, f"{store}/{kind}")
    return sinks.read_report(spark, f"{store}/{kind}", kind, keep_key=True)


REPORT_COLUMNS = ["window_start", "window_end", "time_start", "time_end"]


def api_bot_report_fetch_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    stored = _report_store(spark, data_dir, "bots", store)
    return api.stored_report_fetch(_args(spark, data_dir), stored, api.BOT_STATS_ROUTE,
                                   REPORT_COLUMNS + ["statistics"])


def api_top_users_fetch_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    stored = _report_store(spark, data_dir, "top_users", store)
    return api.stored_report_fetch(_args(spark, data_dir), stored, api.TOP_USERS_ROUTE, REPORT_COLUMNS + ["users"])


def api_hourly_reports_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = common.events(spark, data_dir, ["dt", "domain"])
    span = log_run_span(common.log(spark, data_dir))
    if span is None:
        # nothing was logged: no run stored an hourly row
        span = ("1970-01-01 01:00:00", "1970-01-01 00:00:00")
    by_run = reports.hourly_reports_by_run(events, *span)
    return api.hourly_reports_fetch(_args(spark, data_dir), by_run)


def api_call_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.call_statuses(_args(spark, data_dir), _page_changes(spark, data_dir), _users(spark, data_dir))
