"""Inputs shared by the jobs: the tables under a data folder, decoded once per
plan, and the example parameters the jobs default to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewatch.operators.events import decode_events, page_records, user_activity_rows
from pagewatch.operators.tables import current_pages, current_users
from pagewatch.session import apply_defaults, run_folder
from pagewatch.sources.log import read_api_calls, read_feed, read_log, table_path

# The hour the report jobs are run for unless told otherwise: 14:30 UTC on
# 2026-03-05, so the trailing window covers 08:00 to 14:00.
DEFAULT_AS_OF = "2026-03-05 14:30:00"
# The range the activity questions ask about unless told otherwise.
DEFAULT_RANGE = ("2026-03-04 00:00:00", "2026-03-05 00:00:00")
# The week the hourly report job is backfilled over: runs at every full hour.
BACKFILL_FIRST_RUN = "2026-03-02 01:00:00"
BACKFILL_LAST_RUN = "2026-03-09 00:00:00"

LOG_TABLE = "create_log"
FEED_TABLE = "feed_lines"
CALLS_TABLE = "api_calls"


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_log(spark, table_path(data_dir, LOG_TABLE))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_feed(spark, table_path(data_dir, FEED_TABLE))


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_api_calls(spark, table_path(data_dir, CALLS_TABLE))


# Decoded fields each family of jobs reads; archive copies are removed over
# these columns only, so the shuffle that removes them stays narrow.
USER_FIELDS = ["user_id", "user_text", "page_id"]
PAGE_FIELDS = ["page_id", "uri", "page_title", "domain", "page_namespace"]
TOP_USERS_FIELDS = ["dt", "page_title", "user_id", "user_text"]
WINDOW_FIELDS = ["dt", "domain", "page_id", "page_title", "user_id", "user_text", "user_is_bot"]


def events(spark: SparkSession, data_dir: str, fields: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Decoded events, each log position once; all payload columns unless
    `fields` names the ones needed. `dedup=False` keeps archive copies, for
    consumers whose result does not change under repeated rows (latest or
    earliest value per key), which saves the shuffle that removes them."""
    return decode_events(log(spark, data_dir), fields=fields, dedup=dedup)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a narrow intermediate table to the shared folder and go on from
    the files, for plans that read it more than once: the log behind it is
    parsed once."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    # the upsert rule is idempotent under repeated rows: no copy removal needed
    return current_users(user_activity_rows(events(spark, data_dir, USER_FIELDS, dedup=False)))


def pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_pages(page_records(events(spark, data_dir, PAGE_FIELDS, dedup=False)))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page change rows for consumers that take latest or earliest values
    (as-of lookups, first appearance); archive copies cannot change those."""
    return page_records(events(spark, data_dir, PAGE_FIELDS, dedup=False))
