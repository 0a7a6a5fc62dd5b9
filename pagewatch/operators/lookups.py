"""Ad hoc questions over the keyed tables: a page by id, the pages of a user,
the domains, page counts per domain and the users active in a time range.

Each answer is one lazy plan over the tables, so filters on key columns reach
the scan and nothing is gathered on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewatch.functions import instant
from pagewatch.operators.ranking import global_rank


def _page_list(users: DataFrame) -> Column:
    """Aggregate: non-null page ids, newest log time first, repeats kept."""
    keyed = F.sort_array(F.collect_list(F.when(F.col("page_id").isNotNull(),
                                               F.struct("timestamp", "page_id"))), asc=False)
    return F.transform(keyed, lambda e: e["page_id"])


def user_page_lists(users: DataFrame) -> DataFrame:
    """For every user of the users table: page ids, newest log time first."""
    return users.groupBy("id").agg(_page_list(users).alias("page_ids"))


def pages_by_user(users: DataFrame, user_id: int) -> DataFrame:
    """At most one row: the given user's page ids, newest first."""
    return user_page_lists(users.where(F.col("id") == F.lit(user_id).cast("long")))


def page_by_id(pages: DataFrame, page_id: int, domain: str | None = None) -> DataFrame:
    """At most one row: the page with that id whose domain is greatest, or
    the page of exactly that domain when one is given."""
    rows = pages.where(F.col("id") == F.lit(page_id).cast("long"))
    if domain is not None:
        rows = rows.where(F.col("domain") == F.lit(domain))
    best = rows.groupBy("id").agg(F.max_by(F.struct("url", "title", "namespace"), F.col("domain")).alias("p"))
    return best.select("id", "p.url", "p.title", "p.namespace")


def distinct_domains(pages: DataFrame) -> DataFrame:
    """Every domain with at least one stored page."""
    return pages.select("domain").where(F.col("domain").isNotNull()).distinct()


def domain_page_counts(pages: DataFrame) -> DataFrame:
    """Number of stored pages per domain, every namespace included."""
    return pages.where(F.col("domain").isNotNull()).groupBy("domain") \
        .agg(F.count(F.lit(1)).alias("number_of_pages"))


def page_count_for_domain(pages: DataFrame, domain: str) -> DataFrame:
    """The page count of one domain, matched exactly; no row when unknown."""
    return domain_page_counts(pages.where(F.col("domain") == F.lit(domain)))


def activity_between(users: DataFrame, start: str | _dt.datetime, end: str | _dt.datetime) -> DataFrame:
    """Users rows whose log time lies in [start, end], both ends closed."""
    return users.where((F.col("timestamp") >= instant(start)) & (F.col("timestamp") <= instant(end)))


def active_users(users: DataFrame, start: str | _dt.datetime, end: str | _dt.datetime) -> DataFrame:
    """One row per user with rows in the range: the name of the latest row
    with a name, the number of rows, and the rank by count descending then
    id."""
    per_user = activity_between(users, start, end).groupBy("id").agg(
        F.max_by(F.col("name"), F.when(F.col("name").isNotNull(), F.col("timestamp"))).alias("name"),
        F.count(F.lit(1)).alias("number_of_pages"))
    ranked = global_rank(per_user, [F.desc("number_of_pages"), F.asc("id")], "rank")
    return ranked.select("rank", "id", "name", "number_of_pages")


def active_user_pages(users: DataFrame, start: str | _dt.datetime, end: str | _dt.datetime) -> DataFrame:
    """The count per (id, name, page_id) in the range, with the page then
    dropped, so a user appears once per page and name; seq orders the groups
    by count descending, then id, name and page id with nulls first."""
    groups = activity_between(users, start, end).groupBy("id", "name", "page_id") \
        .agg(F.count(F.lit(1)).alias("number_of_pages"))
    order = [F.desc("number_of_pages"), F.asc_nulls_first("id"), F.asc_nulls_first("name"),
             F.asc_nulls_first("page_id")]
    return global_rank(groups, order, "seq").select("seq", "id", "name", "number_of_pages")
