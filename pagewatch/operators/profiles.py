"""Profiles of the log that inform how the jobs are run: how late events
arrive (which sets the streaming watermark) and which accounts were renamed
(which explains why reports show the latest name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.functions import floor_hour, utc_date, version
from pagewatch.operators.tables import page_first_seen

LATE_AFTER_SECONDS = 600


def event_lag_by_hour(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event-time hour: events, events logged before their event time,
    events logged more than `late_after_seconds` after it, the largest lag
    and an approximate 99th-percentile lag (a bounded-memory sketch, so an
    hour of any size fits one task's aggregation buffer)."""
    lag = (F.unix_micros("log_ts") - F.unix_micros("dt")) / F.lit(1_000_000)
    return events.where(F.col("dt").isNotNull()).groupBy(floor_hour("dt").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag < 0).alias("logged_early"),
        F.count_if(lag > late_after_seconds).alias("logged_late"),
        F.max(lag).alias("max_lag_seconds"),
        F.percentile_approx(lag, 0.99, 10000).alias("p99_lag_seconds"),
    )


def user_renames(events: DataFrame) -> DataFrame:
    """Registered users seen under more than one name: the names in the order
    they first appear in the log, and the number of renames."""
    first_use = events.where(F.col("user_id").isNotNull() & F.col("user_text").isNotNull()) \
        .groupBy("user_id", "user_text").agg(F.min(version()).alias("_first"))
    names = first_use.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_first", "user_text")))
                                             .alias("_names"))
    return names.where(F.size("_names") > 1).select(
        "user_id", F.transform("_names", lambda e: e["user_text"]).alias("names"),
        (F.size("_names") - 1).alias("renames"))


def domain_growth_daily(page_changes: DataFrame) -> DataFrame:
    """Per domain and UTC day with new pages: the pages first stored that day
    and the pages stored by its end. The running total is a window over one
    domain's days, so its size grows with the span of days, not with the
    data."""
    firsts = page_first_seen(page_changes)
    per_day = firsts.groupBy("domain", utc_date("first_seen").alias("day")) \
        .agg(F.count(F.lit(1)).alias("new_pages"))
    running = Window.partitionBy("domain").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("pages_stored", F.sum("new_pages").over(running))
