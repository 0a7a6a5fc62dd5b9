"""Jobs that look at the log as a whole: page versions, sessions, returns, bursts,
spreading topics, totals, payload fields, accounts that act like bots, the log's
archive, the repair of stored reports and tables, the removal of creators' data, and
reports from a relayed feed. Each takes (spark, data_dir) and returns a DataFrame; jobs that store
something write it under the session's shared folder unless given a location."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.functions import instant
from pagewatch.operators import api, bots, history, payloads, quality, reports
from pagewatch.operators.events import (
    conform_types,
    decode_events,
    hourly_event_counts,
    page_records,
    trailing_window,
    user_activity_rows,
)
from pagewatch.operators.ranking import global_rank
from pagewatch.operators.tables import current_users
from pagewatch.plans import common
from pagewatch.plans.batch import REPORT_BUILDERS
from pagewatch.plans.common import BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN, DEFAULT_AS_OF
from pagewatch.session import run_folder
from pagewatch.sources import archive, sinks
from pagewatch.sources.log import read_log
from pagewatch.streaming.store import ChangeLogStore

Instant = str | _dt.datetime
# The outage that is repaired unless told otherwise: its start, and its end, which is outside.
DEFAULT_OUTAGE = ("2026-03-04 00:00:00", "2026-03-04 06:00:00")


def page_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each page with the period it was valid, to read the pages
    table as of any time."""
    return history.page_history(common.page_changes(spark, data_dir))


def creator_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered creator's working sessions, to spot mass creation."""
    fields = ["dt", "user_id", "page_id", "page_namespace", "domain", "user_is_bot"]
    return history.creator_sessions(conform_types(common.events(spark, data_dir, fields, dedup=False)))


def creator_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many creators come back, by the day of their first activity."""
    return history.creator_retention(common.events(spark, data_dir, ["dt", "user_id"], dedup=False))


def domain_hour_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of every domain scored against the 24 hours before it."""
    return history.domain_hour_spikes(hourly_event_counts(common.events(spark, data_dir, ["dt", "domain"])))


def topics_across_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles created under one title in several domains, in order of spread."""
    fields = ["dt", "domain", "page_title", "page_namespace"]
    return history.topics_across_domains(common.events(spark, data_dir, fields, dedup=False))


def page_totals_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and creators by any choice of day, domain, namespace and kind of creator."""
    fields = ["dt", "domain", "page_id", "page_namespace", "user_id", "user_is_bot"]
    return history.page_totals_cube(conform_types(common.events(spark, data_dir, fields, dedup=False)))


def payload_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and type that the feed really sends, and which of them are declared."""
    return payloads.payload_fields(common.log(spark, data_dir))


def undeclared_bot_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts without a bot flag, scored by how much their habits are those of
    flagged ones."""
    fields = ["dt", "domain", "page_namespace", "user_id", "user_is_bot"]
    habits = common.stage(bots.account_habits(common.events(spark, data_dir, fields)), "habits")
    return bots.bot_scores(habits).where("not flagged").select("user_id", "score", "pages", "hours", "domains", "peak")


def outage_backfill_job(spark: SparkSession, data_dir: str, outage: tuple[Instant, Instant] = DEFAULT_OUTAGE,
                        root: str | None = None) -> DataFrame:
    """Find the rows of the users and pages tables that an outage of the ingest left
    missing or outdated, repair both tables, and return what was found.

    The tables are the stores `root`/users and `root`/pages. Without a `root` they are
    made from the records logged outside the outage. Only the outage's records are
    decoded for the repair: the stores know how old their values are.
    """
    log = common.log(spark, data_dir)
    lost = F.coalesce((F.col("timestamp") >= instant(outage[0])) & (F.col("timestamp") < instant(outage[1])), F.lit(False))
    fields = sorted({*common.USER_FIELDS, *common.PAGE_FIELDS})
    rows = {"users": user_activity_rows, "pages": page_records}
    stores = {kind: ChangeLogStore(spark, f"{root or run_folder(spark, 'tables')}/{kind}", kind) for kind in rows}
    if root is None:
        kept = common.stage(decode_events(log.where(~lost), dedup=False, fields=fields), "events")
        for kind, store in stores.items():
            store.append(rows[kind](kept))
    missed = common.stage(decode_events(log.where(lost), dedup=False, fields=fields), "missed")
    found = []
    for kind, store in stores.items():
        lacking = common.stage(store.lacking(rows[kind](missed)), f"lacking-{kind}")
        store.append(lacking.drop("change"), resolved=True, writer="backfill")
        found.append(lacking.select(F.lit(kind).alias("store"), *store.kind.key, "change"))
    return found[0].unionByName(found[1], allowMissingColumns=True).select("store", "id", "domain", "timestamp", "change")


def erase_creators_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Remove the personal data of the creators named in API calls, who stand for
    those who ask for it, and return how much was removed for each.

    Written under `root`: the cleaned log (create_log.parquet), the cleaned users
    table (users) and the reports of top creators without them (reports/top_users).
    """
    root = root or run_folder(spark, "erased")
    asked = common.stage(api.parse_api_args(common.calls(spark, data_dir)).where("user_id is not null")
                         .select("user_id").distinct(), "asked")
    events = common.stage(common.events(spark, data_dir, [*common.TOP_USERS_FIELDS, "page_id"]), "events")

    sinks.write_table(payloads.erase_performers(common.log(spark, data_dir), asked), f"{root}/create_log.parquet")

    users = common.stage(current_users(user_activity_rows(events)), "users")
    sinks.write_table(users.join(asked, users["id"] == asked["user_id"], "left_anti"), f"{root}/users")

    store = f"{root}/reports/top_users"
    sinks.write_report(reports.top_users_backfill(events, BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN), store)
    stored = sinks.read_report(spark, store, "top_users")
    entries = common.stage(stored.select("window_start", F.explode("users.user_id").alias("user_id"))
                           .join(asked, "user_id", "left_semi"), "entries")
    # written out first, as the windows concerned are replaced where they are read
    sinks.write_report(common.stage(reports.without_users(stored, entries), "cleaned"), store)

    counts = [rows.groupBy("user_id").agg(F.count("*").alias(name)) for name, rows in [
        ("log_records", events), ("users_rows", users.withColumnRenamed("id", "user_id")), ("report_entries", entries)]]
    return reduce(lambda left, right: left.join(right, "user_id", "left"), counts, asked) \
        .na.fill(0, ["log_records", "users_rows", "report_entries"])


def archive_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add the log to a clean archive (`root`/records), list the offset ranges that
    the archive lacks (`root`/missing), and return a summary of each partition."""
    root = root or run_folder(spark, "archive")
    log = common.log(spark, data_dir)
    archive.append_to_archive(log, f"{root}/records")
    sinks.write_table(archive.missing_ranges(archive.read_archive(spark, f"{root}/records")), f"{root}/missing")
    return archive.partition_summary(log)


def hourly_report_repair_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Compare the stored hourly report with the counts of the whole log, correct the
    hours that differ, and return the differences as they were before. Without a
    `store` the report of every hourly run of the week is stored first.

    Only the partitions of the hours found are replaced.
    """
    events = common.stage(common.events(spark, data_dir, ["dt", "domain"]), "events")
    counts = common.stage(hourly_event_counts(events), "hourly-counts")
    if store is None:
        store = run_folder(spark, "reports")
        sinks.write_report(reports.hourly_report_backfill(events, BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN),
                           f"{store}/hourly")
    stored = sinks.read_report(spark, f"{store}/hourly", "hourly")
    # written out first: once the store is corrected, comparing again finds nothing
    found = common.stage(reports.count_differences(stored, counts), "differences")
    hours = found.select("window_start").distinct()
    sinks.write_report(reports.hourly_rows(counts.join(hours, "window_start", "left_semi")), f"{store}/hourly")
    return found


def user_report_with_anonymous_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """The user report of the trailing window with anonymous creators as one more
    group, which comes last."""
    window = trailing_window(common.events(spark, data_dir, common.WINDOW_FIELDS), as_of)
    rollup = reports.user_page_rollup(window, include_anonymous=True)
    return global_rank(rollup, [F.desc("number_of_pages"), F.asc_nulls_last("user_id")], "rank") \
        .select("rank", "user_id", "user_name", "number_of_pages", "page_titles")


def feed_to_reports_job(spark: SparkSession, data_dir: str, as_of: Instant = DEFAULT_AS_OF, root: str | None = None,
                        fmt: str = "parquet", **options: str) -> DataFrame:
    """Relay the captured feed to a topic, compute the three six-hour reports from that
    topic alone, store them, and return their entries.

    The topic is a folder of log records under `root`. With `fmt='kafka'` it is a topic
    of a broker, and `options` (`kafka.bootstrap.servers`, `topic`) say which.
    """
    root = root or run_folder(spark, "feed-reports")
    records = quality.payloads_as_log(quality.sse_payloads(common.feed(spark, data_dir)))
    sinks.append_log(records.repartitionByRange("offset"), f"{root}/topic", order=["offset"], fmt=fmt, **options)
    source = {"subscribe": options["topic"], **options} if fmt == "kafka" else {}
    source.pop("topic", None)
    events = decode_events(read_log(spark, f"{root}/topic", fmt, **source), fields=common.WINDOW_FIELDS)
    window = common.stage(trailing_window(events, as_of, any_log_time=True), "window")
    for kind, build in REPORT_BUILDERS.items():
        sinks.write_report(build(window, as_of), f"{root}/reports/{kind}")
    return reduce(DataFrame.unionByName, [
        reports.report_entries(sinks.read_report(spark, f"{root}/reports/{kind}", kind), kind) for kind in REPORT_BUILDERS])
