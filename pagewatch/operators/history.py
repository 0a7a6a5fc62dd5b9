"""What the log says over time: page versions, creators' sessions and returns,
bursts of page creation, topics that spread over domains, and totals by any
choice of dimensions."""

from __future__ import annotations

from collections.abc import Iterator
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.functions import MICROS_PER_MINUTE, hour_index, latest_non_null, micros, utc_date, version
from pagewatch.operators.tables import PAGE_VALUES, PAGES_KEY


def page_history(changes: DataFrame) -> DataFrame:
    """Every state of each page (id, domain) with the period [valid_from, valid_to)
    it was valid; the last one is open. A state is the page's row of the pages table
    over the changes logged so far: a null never replaces a value.

    Changes of one log time are folded together before the shuffle by page, so
    repeated rows and archive copies cost nothing there.
    """
    ver = version()
    moments = changes.groupBy(*PAGES_KEY, "log_ts").agg(*[latest_non_null(c, ver).alias(c) for c in PAGE_VALUES])
    along = Window.partitionBy(*PAGES_KEY).orderBy("log_ts")
    carried = moments.select(*PAGES_KEY, F.col("log_ts").alias("valid_from"), F.struct(
        *[F.last(c, ignorenulls=True).over(along).alias(c) for c in PAGE_VALUES]).alias("state"))
    along = Window.partitionBy(*PAGES_KEY).orderBy("valid_from")
    began = carried.withColumn("before", F.lag("state").over(along)).where(~F.col("state").eqNullSafe(F.col("before")))
    return began.select(*PAGES_KEY, "valid_from", F.lead("valid_from").over(along).alias("valid_to"), "state.*")


def creator_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Working sessions of each registered creator: events that follow each other by
    at most `gap_minutes`. `events` carry page_id_long.

    Sessions are cut within each hour first, so one very busy account is spread over
    as many tasks as it has hours; only the ends of those pieces meet per account.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    used = events.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull())
    rows = used.groupBy("user_id", "dt", F.when(F.col("domain").isNotNull(), F.col("page_id_long")).alias("page"), "domain") \
        .agg(F.coalesce(F.max("user_is_bot"), F.lit(False)).alias("bot"))
    inside = Window.partitionBy("user_id", "hour").orderBy("t")
    far = lambda start, end, along: F.coalesce(F.col(start) - F.lag(end).over(along) > gap, F.lit(True)).cast("int")
    pieces = rows.withColumn("t", micros("dt")).withColumn("hour", hour_index("dt")) \
        .withColumn("new", far("t", "t", inside)).withColumn("piece", F.sum("new").over(inside)).drop("new")
    ends = pieces.groupBy("user_id", "hour", "piece").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    along = Window.partitionBy("user_id").orderBy("first")
    sessions = ends.withColumn("new", far("first", "last", along)) \
        .withColumn("start", F.last(F.when(F.col("new") == 1, F.col("first")), ignorenulls=True).over(along)) \
        .select("user_id", "hour", "piece", "start")
    # each page and domain of a session once, before they are counted
    distinct = pieces.join(sessions, ["user_id", "hour", "piece"]).groupBy("user_id", "start", "page", "domain") \
        .agg(F.max("t").alias("t"), F.max("bot").alias("bot"))
    return distinct.groupBy("user_id", "start").agg(
        F.max("t").alias("end"), F.count("page").alias("pages"), F.count_distinct("domain").alias("domains"),
        F.max("bot").alias("flagged_bot")
    ).select("user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
             "pages", "domains", "flagged_bot")


def domain_hour_spikes(counts: DataFrame, hours: int = 24) -> DataFrame:
    """Hourly counts of a domain with mean and deviation of its `hours` hours before,
    and how many deviations the hour lies above the mean. Hours without a row count
    as 0 but are never made: sums over the rows there are give both figures."""
    before = Window.partitionBy("domain").orderBy("hour").rangeBetween(-hours, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double")
    n = F.col("created_pages")
    summed = counts.withColumn("hour", hour_index("window_start")) \
        .withColumn("s", total(n)).withColumn("q", total(n * n))
    # in whole numbers up to the root, so equal counts have a deviation of exactly 0
    deviation = F.sqrt(hours * F.col("q") - F.col("s") * F.col("s")) / hours
    return summed.select("window_start", "domain", "created_pages", (F.col("s") / hours).alias("mean_before"),
                         deviation.alias("deviation_before")) \
        .withColumn("score", F.when(F.col("deviation_before") > 0,
                                    (n - F.col("mean_before")) / F.col("deviation_before")))


def creator_retention(events: DataFrame) -> DataFrame:
    """Per UTC day of first activity: how many creators were active again each later
    day. A creator's days are few, whatever the number of its events."""
    days = events.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull()) \
        .groupBy("user_id").agg(F.collect_set(utc_date("dt")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")) \
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("active"))
    # everyone is active on the first day, so that row holds the size of the cohort
    creators = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_after", creators.alias("creators"), "active",
                         (F.col("active") / creators).alias("share"))


def topics_across_domains(events: DataFrame) -> DataFrame:
    """Titles of articles found in two or more domains, which ordered by the first
    time there. Titles are compared in composed form (NFC). Only titles that are not
    plain ASCII are composed, each once for each domain, in Python."""
    firsts = events.where((F.col("page_namespace") == 0) & F.col("dt").isNotNull() & F.col("domain").isNotNull()
                          & (F.col("page_title") != "")) \
        .groupBy(F.col("page_title").alias("title"), "domain").agg(F.min("dt").alias("dt"))

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(title=b["title"].map(lambda t: unicodedata.normalize("NFC", t)))

    plain = F.octet_length("title") == F.length("title")
    composed = firsts.where(~plain).mapInPandas(compose, firsts.schema)
    spread = firsts.where(plain).unionByName(composed).groupBy("title", "domain").agg(F.min("dt").alias("dt")) \
        .groupBy("title").agg(F.sort_array(F.collect_list(F.struct("dt", "domain"))).alias("found")) \
        .where(F.size("found") > 1)
    return spread.select("title", F.col("found.domain").alias("domains"), F.col("found")[0]["dt"].alias("first_dt"),
                         F.element_at("found", -1)["dt"].alias("last_dt"))


def page_totals_cube(events: DataFrame) -> DataFrame:
    """Distinct pages and creators for each choice of day, domain, namespace and kind
    of creator; a dimension that is not chosen is null and stands for all its values.
    `events` carry page_id_long and namespace."""
    creator = F.when(F.col("user_id").isNull(), "anonymous").when(F.col("user_is_bot"), "bot").otherwise("registered")
    # each page and creator once for all four dimensions, before rows are made for the 16 choices
    rows = events.where(F.col("dt").isNotNull() & F.col("domain").isNotNull() & F.col("page_id_long").isNotNull()).select(
        utc_date("dt").alias("day"), "domain", F.coalesce(F.col("namespace").cast("string"), F.lit("none")).alias("namespace"),
        creator.alias("creator"), F.struct("page_id_long", "domain").alias("page"), "user_id").distinct()
    return rows.cube("day", "domain", "namespace", "creator") \
        .agg(F.count_distinct("page").alias("pages"), F.count_distinct("user_id").alias("creators"))


__all__ = ["creator_retention", "creator_sessions", "domain_hour_spikes", "page_history",
           "page_totals_cube", "topics_across_domains"]
