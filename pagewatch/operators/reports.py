"""The three trailing-window reports, their flat forms, and backfills that
compute the report of every hourly run in one job.

A single run takes the events of its trailing window (see
`events.trailing_window`). Counts are plain aggregates, planned as a partial
aggregate before the shuffle and a final one after it. Report lists are
sorted inside each collected array (count descending, nulls last, then key),
so the order does not depend on any earlier shuffle.

Backfills do not loop over runs. An event belongs to at most six hourly runs,
so each event (after a pre-aggregation that collapses events sharing hour,
domain or user and earliest run) is expanded to its runs and all runs are
aggregated together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewatch.functions import (
    MICROS_PER_HOUR,
    add_hours,
    bot_flag,
    floor_hour,
    hour_labels,
    hourly_labels,
    instant,
    latest_non_null,
    micros,
    ranked_entries,
    version,
    window_bounds,
)
from pagewatch.model import BOT_ENTRY, HOURLY_ENTRY, USER_ENTRY

TOP_K = 20


# ------------------------------------------------------------------ single run

def hourly_domain_counts(window_events: DataFrame) -> DataFrame:
    """Events per hour and domain; rows with a null domain are dropped and
    hours or domains without events have no row."""
    return window_events.where(F.col("domain").isNotNull()) \
        .groupBy(floor_hour("dt").alias("window_start"), "domain") \
        .agg(F.count(F.lit(1)).alias("created_pages"))


def hourly_rows(counts: DataFrame, *group: str) -> DataFrame:
    entries = F.collect_list(F.struct("domain", "created_pages"))
    nested = counts.groupBy(*group, "window_start").agg(entries.alias("_entries"))
    start, end = hourly_labels("window_start")
    return nested.select(
        *group, "window_start", add_hours("window_start", 1).alias("window_end"),
        start.alias("time_start"), end.alias("time_end"),
        ranked_entries(F.col("_entries"), "created_pages", ["domain"], ["domain", "created_pages"])
        .alias("statistics"),
    )


def count_differences(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Hours and domains whose stored count differs from the true one; a count that
    one side lacks is 0 there. `stored` holds report rows, `counts` flat counts."""
    entries = stored.select("window_start", F.inline("statistics")).withColumnRenamed("created_pages", "_stored")
    stored_pages, true_pages = (F.coalesce(c, F.lit(0)) for c in ("_stored", "created_pages"))
    return entries.join(counts, ["window_start", "domain"], "full").where(stored_pages != true_pages).select(
        "window_start", "domain", stored_pages.alias("stored_pages"), true_pages.alias("true_pages"),
        (true_pages - stored_pages).alias("missing_pages"))


def hourly_report(window_events: DataFrame) -> DataFrame:
    """One row per clock hour with events: the list of (domain,
    created_pages), most pages first, then domain."""
    return hourly_rows(hourly_domain_counts(window_events))


def bot_counts_by_domain(window_events: DataFrame) -> DataFrame:
    """Bot-created pages per domain: the sum of the bot flags, 0 when no flag
    is true, null when every flag is null."""
    return window_events.where(F.col("domain").isNotNull()).groupBy("domain") \
        .agg(F.sum(bot_flag("user_is_bot")).alias("created_by_bots"))


def _window_labels(as_of: str | _dt.datetime, hours: int) -> list[Column]:
    lower, upper = window_bounds(as_of, hours)
    start, end = hour_labels(instant(lower), instant(upper))
    return [instant(lower).alias("window_start"), instant(upper).alias("window_end"),
            start.alias("time_start"), end.alias("time_end")]


def bot_report(window_events: DataFrame, as_of: str | _dt.datetime, hours: int = 6) -> DataFrame:
    """Exactly one row for the window, also when it holds no events: the list
    of (domain, created_by_bots), most first with nulls last, then domain."""
    counts = bot_counts_by_domain(window_events)
    nested = counts.agg(F.collect_list(F.struct("domain", "created_by_bots")).alias("_entries"))
    return nested.select(
        *_window_labels(as_of, hours),
        ranked_entries(F.col("_entries"), "created_by_bots", ["domain"], ["domain", "created_by_bots"])
        .alias("statistics"),
    )


def _titles_in_order(title: Column, ver: Column) -> Column:
    """Aggregate: non-null titles with repeats, by event time then log version."""
    keyed = F.sort_array(F.collect_list(F.when(title.isNotNull(), F.struct(F.col("dt").alias("_dt"), ver.alias("_v"),
                                                                           title.alias("_t")))))
    return F.transform(keyed, lambda e: e["_t"])


def _creators(events: DataFrame, include_anonymous: bool) -> DataFrame:
    return events if include_anonymous else events.where(F.col("user_id").isNotNull())


def user_page_rollup(window_events: DataFrame, include_anonymous: bool = False) -> DataFrame:
    """Per registered user: latest non-null name, number of events and all
    non-null titles ordered by event time then log position. With
    `include_anonymous` all events without a user id form one more group, which
    shows its titles but counts 0 pages."""
    ver = version()
    return _creators(window_events, include_anonymous).groupBy("user_id").agg(
        latest_non_null("user_text", ver).alias("user_name"),
        F.count("user_id").alias("number_of_pages"),
        _titles_in_order(F.col("page_title"), ver).alias("page_titles"),
    )


def top_users(window_events: DataFrame, k: int = TOP_K, include_anonymous: bool = False) -> DataFrame:
    """The k registered users with most events, ties to the lower user id,
    with rank 1..k.

    Ranking uses counts alone (a partial/final count and a top-k sort); the
    titles and names are then gathered only for the k winners, whose ids are
    broadcast (at most k rows). Anonymous creators, if included, come last.
    """
    creators = _creators(window_events, include_anonymous)
    counts = creators.groupBy("user_id").agg(F.count("user_id").alias("number_of_pages"))
    winners = counts.orderBy(F.desc("number_of_pages"), F.asc("user_id")).limit(k) \
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("number_of_pages"), F.asc("user_id"))))
    ver = version()
    same = F.col("user_id").eqNullSafe(F.col("_winner"))
    details = creators.join(F.broadcast(winners.select(F.col("user_id").alias("_winner"))), same, "left_semi") \
        .groupBy(F.col("user_id").alias("_winner")).agg(latest_non_null("user_text", ver).alias("user_name"),
                                _titles_in_order(F.col("page_title"), ver).alias("page_titles"))
    return winners.join(details, same, "left") \
        .select(F.col("rank").cast("int"), "user_id", "user_name", "number_of_pages", "page_titles")


def _users_list() -> Column:
    """Aggregate: ranked user rows as the report list, in rank order."""
    keyed = F.sort_array(F.collect_list(F.struct(
        "rank", "user_id", "user_name", "number_of_pages",
        F.coalesce("page_titles", F.array().cast("array<string>")).alias("page_titles"))))
    return F.transform(keyed, lambda e: F.struct(*[e[f.name].alias(f.name) for f in USER_ENTRY.fields]))


def top_users_report(window_events: DataFrame, as_of: str | _dt.datetime, k: int = TOP_K,
                     hours: int = 6, include_anonymous: bool = False) -> DataFrame:
    """Exactly one row: the top-k users of the window in rank order."""
    nested = top_users(window_events, k, include_anonymous).agg(_users_list().alias("users"))
    return nested.select(*_window_labels(as_of, hours), "users")


def hourly_rows_before(stored: DataFrame, as_of: str | _dt.datetime, hours: int = 6) -> DataFrame:
    """The stored hourly rows of the `hours` hours before as_of's hour:
    selected by window_start range, not an arbitrary number of rows."""
    lower, upper = window_bounds(as_of, hours)
    return stored.where((F.col("window_start") >= instant(lower)) & (F.col("window_start") < instant(upper)))


def report_entries(stored: DataFrame, kind: str) -> DataFrame:
    """One row for each entry of the stored lists of a report (hourly, bots or
    top_users), ranked by its place."""
    entry = {"hourly": ("statistics", "created_pages"), "bots": ("statistics", "created_by_bots"),
             "top_users": ("users", "number_of_pages")}
    items, pages = entry[kind]
    rows = stored.select("window_start", "window_end", F.posexplode(items).alias("_at", "_e"))
    users = kind == "top_users"
    only = lambda wanted, name, kind_of: (F.col(f"_e.{name}") if wanted else F.lit(None).cast(kind_of)).alias(name)
    return rows.select(F.lit(kind).alias("report"), "window_start", "window_end", (F.col("_at") + 1).alias("rank"),
                       only(not users, "domain", "string"), only(users, "user_id", "long"),
                       only(users, "user_name", "string"), F.col(f"_e.{pages}").alias("pages"),
                       only(users, "page_titles", "array<string>"))


# ------------------------------------------------------------------ backfill

def run_hours(spark: SparkSession, first_run: str | _dt.datetime, last_run: str | _dt.datetime) -> DataFrame:
    """One row per full hour from first_run to last_run (as_of of each run)."""
    lo, hi = window_bounds(first_run, 0)[1], window_bounds(last_run, 0)[1]
    first_h = int(lo.timestamp()) // 3600
    last_h = int(hi.timestamp()) // 3600
    return spark.range(first_h, last_h + 1).select(
        F.timestamp_micros(F.col("id") * F.lit(MICROS_PER_HOUR)).alias("as_of"))


def _run_span(events: DataFrame, hours: int, closed: str) -> DataFrame:
    """Adds the first and last hourly run (as hour indexes) whose trailing
    window holds the event and that runs after the event was logged."""
    m = micros("dt")
    h = (m - F.pmod(m, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)
    on_mark = F.pmod(m, F.lit(MICROS_PER_HOUR)) == 0
    lm = micros("log_ts")
    log_ceil = (lm + F.pmod(F.lit(MICROS_PER_HOUR) - F.pmod(lm, F.lit(MICROS_PER_HOUR)), F.lit(MICROS_PER_HOUR))) \
        / F.lit(MICROS_PER_HOUR)
    last = h + F.lit(hours) - F.when(on_mark & F.lit(closed != "left"), 1).otherwise(0)
    return events.withColumn("_dt_hour", h.cast("long")) \
        .withColumn("_first_run", F.greatest(h + 1, log_ceil).cast("long")) \
        .withColumn("_last_run", last.cast("long"))


def _expand_runs(df: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime) -> DataFrame:
    lo = int(window_bounds(first_run, 0)[1].timestamp()) // 3600
    hi = int(window_bounds(last_run, 0)[1].timestamp()) // 3600
    start = F.greatest(F.col("_first_run"), F.lit(lo))
    stop = F.least(F.col("_last_run"), F.lit(hi))
    return df.where(start <= stop).withColumn("_run", F.explode(F.sequence(start, stop)))


def _run_as_of(run: Column) -> Column:
    return F.timestamp_micros(run * F.lit(MICROS_PER_HOUR))


def hourly_counts_by_run(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                         hours: int = 6, closed: str = "neither") -> DataFrame:
    """(as_of, window_start, domain, created_pages) for every hourly run from
    first_run to last_run: the flat hourly report each run would compute."""
    kept = events.where(F.col("dt").isNotNull() & F.col("domain").isNotNull())
    spans = _run_span(kept, hours, closed)
    partial = spans.groupBy("_dt_hour", "_first_run", "_last_run", "domain") \
        .agg(F.count(F.lit(1)).alias("_n"))
    runs = _expand_runs(partial, first_run, last_run)
    return runs.groupBy("_run", "_dt_hour", "domain").agg(F.sum("_n").alias("created_pages")) \
        .select(_run_as_of(F.col("_run")).alias("as_of"),
                _run_as_of(F.col("_dt_hour")).alias("window_start"), "domain", "created_pages")


def hourly_reports_by_run(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                          hours: int = 6) -> DataFrame:
    """Every run's hourly report rows, keyed by (as_of, window_start)."""
    return hourly_rows(hourly_counts_by_run(events, first_run, last_run, hours), "as_of")


def hourly_report_backfill(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                           hours: int = 6) -> DataFrame:
    """The stored hourly report after runs at every full hour in order, each
    replacing the rows it produces: per hour, the row of the last run that
    produced one."""
    by_run = hourly_reports_by_run(events, first_run, last_run, hours)
    latest = by_run.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "time_start", "time_end", "statistics"), F.col("as_of")).alias("r"))
    return latest.select("window_start", "r.window_end", "r.time_start", "r.time_end", "r.statistics")


def bot_counts_by_run(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                      hours: int = 6) -> DataFrame:
    kept = events.where(F.col("dt").isNotNull() & F.col("domain").isNotNull())
    spans = _run_span(kept, hours, "neither")
    partial = spans.groupBy("_first_run", "_last_run", "domain") \
        .agg(F.sum(bot_flag("user_is_bot")).alias("_bots"))
    runs = _expand_runs(partial, first_run, last_run)
    return runs.groupBy("_run", "domain").agg(F.sum("_bots").alias("created_by_bots")) \
        .select(_run_as_of(F.col("_run")).alias("as_of"), "domain", "created_by_bots")


def _labelled_runs(spark: SparkSession, first_run, last_run, hours: int) -> DataFrame:
    runs = run_hours(spark, first_run, last_run)
    lower = add_hours("as_of", -hours)
    start, end = hour_labels(lower, F.col("as_of"))
    return runs.select("as_of", lower.alias("window_start"), F.col("as_of").alias("window_end"),
                       start.alias("time_start"), end.alias("time_end"))


def bot_report_backfill(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                        hours: int = 6) -> DataFrame:
    """The bot report of every hourly run, one row per run, empty lists for
    runs without events."""
    counts = bot_counts_by_run(events, first_run, last_run, hours)
    lists = counts.groupBy("as_of").agg(F.collect_list(F.struct("domain", "created_by_bots")).alias("_entries"))
    runs = _labelled_runs(events.sparkSession, first_run, last_run, hours)
    entries = F.coalesce(F.col("_entries"), F.array().cast(f"array<{BOT_ENTRY.simpleString()}>"))
    return runs.join(lists, "as_of", "left").select(
        "window_start", "window_end", "time_start", "time_end",
        ranked_entries(entries, "created_by_bots", ["domain"], ["domain", "created_by_bots"]).alias("statistics"))


def top_users_by_run(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                     k: int = TOP_K, hours: int = 6) -> DataFrame:
    """(as_of, rank, user_id, user_name, number_of_pages, page_titles) for
    every hourly run.

    Counts per (run, user) come from pre-aggregated events; the per-run top k
    is a window limited to k rows per run, which Spark applies before the
    shuffle. Names and titles are then gathered only for the winning
    (run, user) pairs, at most k per run.
    """
    kept = events.where(F.col("dt").isNotNull() & F.col("user_id").isNotNull())
    spans = _run_span(kept, hours, "neither")
    partial = spans.groupBy("_first_run", "_last_run", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = _expand_runs(partial, first_run, last_run) \
        .groupBy("_run", "user_id").agg(F.sum("_n").alias("number_of_pages"))
    order = Window.partitionBy("_run").orderBy(F.desc("number_of_pages"), F.asc("user_id"))
    winners = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ver = version()
    winner_ids = winners.select("user_id").distinct()
    candidate = _expand_runs(spans.join(winner_ids, "user_id", "left_semi"), first_run, last_run) \
        .join(winners.select("_run", "user_id"), ["_run", "user_id"], "left_semi")
    details = candidate.groupBy("_run", "user_id").agg(
        latest_non_null("user_text", ver).alias("user_name"),
        _titles_in_order(F.col("page_title"), ver).alias("page_titles"))
    return winners.join(details, ["_run", "user_id"], "left").select(
        _run_as_of(F.col("_run")).alias("as_of"), F.col("rank").cast("int"), "user_id", "user_name",
        "number_of_pages", "page_titles")


def top_users_backfill(events: DataFrame, first_run: str | _dt.datetime, last_run: str | _dt.datetime,
                       k: int = TOP_K, hours: int = 6) -> DataFrame:
    """The top-users report of every hourly run, one row per run."""
    ranked = top_users_by_run(events, first_run, last_run, k, hours)
    lists = ranked.groupBy("as_of").agg(_users_list().alias("users"))
    runs = _labelled_runs(events.sparkSession, first_run, last_run, hours)
    empty = F.array().cast(f"array<{USER_ENTRY.simpleString()}>")
    return runs.join(lists, "as_of", "left").select(
        "window_start", "window_end", "time_start", "time_end", F.coalesce("users", empty).alias("users"))


def without_users(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """The stored top-users reports that hold any of `entries` (window_start, user_id),
    without them. The other entries keep their order, and nobody moves up."""
    gone = entries.groupBy("window_start").agg(F.collect_set("user_id").alias("gone"))  # at most a report's length
    return stored.join(gone, "window_start") \
        .withColumn("users", F.filter("users", lambda u: ~F.array_contains("gone", u["user_id"]))).drop("gone")


__all__ = [
    "HOURLY_ENTRY", "TOP_K", "bot_counts_by_domain", "bot_counts_by_run", "bot_report", "bot_report_backfill",
    "count_differences", "hourly_rows", "report_entries",
    "hourly_counts_by_run", "hourly_domain_counts", "hourly_report", "hourly_report_backfill",
    "hourly_reports_by_run", "hourly_rows_before", "run_hours", "top_users", "top_users_backfill", "top_users_by_run",
    "top_users_report", "user_page_rollup", "without_users",
]
