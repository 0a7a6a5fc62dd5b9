"""The two keyed lookup tables, resolved from append-only change rows.

A store keyed by primary key with upserts, where a null never overwrites a
stored value, equals one aggregate over its change rows: per key and per
column, the value of the latest row (by log version) where that column is not
null. The aggregate is order-independent and idempotent, so redelivered or
replayed change rows cannot change the result, and batch and streaming writers
can share one change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.functions import latest_non_null, version, version_of_latest

USERS_KEY = ["id", "timestamp"]
PAGES_KEY = ["id", "domain"]
PAGE_VALUES = ["url", "title", "namespace"]
USER_VALUES = ["name", "page_id"]


def current_users(changes: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The users activity table: one row per (id, timestamp) by default, with
    the latest non-null name and page id chosen separately by
    (timestamp, log_partition, log_offset)."""
    key = key or USERS_KEY
    ver = version("timestamp", "log_partition", "log_offset")
    return changes.groupBy(*key).agg(*[latest_non_null(c, ver).alias(c) for c in USER_VALUES]) \
        .select("id", "timestamp", "name", "page_id")


def current_pages(changes: DataFrame) -> DataFrame:
    """The pages table: one row per (id, domain), each of url, title and
    namespace the latest non-null value by (log_ts, log_partition, log_offset)."""
    ver = version()
    return changes.groupBy(*PAGES_KEY).agg(*[latest_non_null(c, ver).alias(c) for c in PAGE_VALUES]) \
        .select("id", "domain", "url", "title", "namespace")


def compact_page_changes(changes: DataFrame) -> DataFrame:
    """Compacted page change rows: per (id, domain) and per column, the
    latest non-null value and that value's version.

    Resolving compacted rows together with later change rows gives the same
    table as resolving every row, because each column keeps its own version.
    """
    ver = version()
    aggs = []
    for c in PAGE_VALUES:
        aggs += [latest_non_null(c, ver).alias(c), version_of_latest(c, ver).alias(f"{c}_ver")]
    return changes.groupBy(*PAGES_KEY).agg(*aggs) \
        .select("id", "domain", "url", "url_ver", "title", "title_ver", "namespace", "namespace_ver")


def resolve_compacted_pages(compacted: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """The pages table from compacted rows plus any newer change rows."""
    ver = version()
    parts = [compacted.select("id", "domain", *[F.col(c) for c in PAGE_VALUES],
                              *[F.col(f"{c}_ver") for c in PAGE_VALUES])]
    if changes is not None:
        parts.append(changes.select("id", "domain", *PAGE_VALUES, *[ver.alias(f"{c}_ver") for c in PAGE_VALUES]))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*PAGES_KEY).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(f"{c}_ver"))).alias(c) for c in PAGE_VALUES]
    ).select("id", "domain", "url", "title", "namespace")


def page_first_seen(changes: DataFrame) -> DataFrame:
    """Per (id, domain), the log time of its first change row: from that
    time on the page exists in the table."""
    return changes.groupBy(*PAGES_KEY).agg(F.min("log_ts").alias("first_seen"))
