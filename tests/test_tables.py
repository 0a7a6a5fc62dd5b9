"""Keyed tables: last write wins per column, nulls never overwrite, and the
result does not depend on order, partitioning or repeated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pagewatch.operators.tables import compact_page_changes, current_pages, current_users, resolve_compacted_pages
from pagewatch.streaming.store import ChangeLogStore

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def page_changes(spark, rows):
    data = [(i, d, u, t, n, T0 + dt.timedelta(seconds=s), p, o) for i, d, u, t, n, s, p, o in rows]
    return spark.createDataFrame(
        data, "id long, domain string, url string, title string, namespace int, log_ts timestamp, "
              "log_partition int, log_offset long")


ROWS = [
    (2, "a", "u1", "Київ", 0, 1, 0, 1),
    (2, "a", "u2", None, None, 5, 0, 5),      # a later null title keeps the earlier one
    (3, "a", "x", "B1", 0, 3, 0, 3),
    (3, "b", "y", "B2", 0, 3, 0, 4),          # same id in another domain is another page
    (4, "c", None, "old", 1, 7, 1, 2),
    (4, "c", "late", "new", None, 7, 2, 1),   # same log time: the higher partition wins
]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_null_preserving_upsert(spark):
    got = {(r["id"], r["domain"]): r for r in current_pages(page_changes(spark, ROWS)).collect()}
    assert (got[(2, "a")]["url"], got[(2, "a")]["title"], got[(2, "a")]["namespace"]) == ("u2", "Київ", 0)
    assert got[(3, "b")]["title"] == "B2"
    assert (got[(4, "c")]["url"], got[(4, "c")]["title"], got[(4, "c")]["namespace"]) == ("late", "new", 1)


def test_order_partitioning_and_repeats_do_not_matter(spark):
    base = as_set(current_pages(page_changes(spark, ROWS)))
    shuffled = page_changes(spark, list(reversed(ROWS)) + ROWS[:3]).repartition(3, "title")
    assert as_set(current_pages(shuffled)) == base


def test_compaction_then_later_changes_equals_all(spark):
    early, late = page_changes(spark, ROWS[:3]), page_changes(spark, ROWS[3:] + [(2, "a", None, "T3", 4, 9, 0, 9)])
    everything = current_pages(early.unionByName(late))
    assert as_set(resolve_compacted_pages(compact_page_changes(early), late)) == as_set(everything)


def test_users_key_collapses_same_log_time(spark):
    rows = [(10, T0, "ann", 1, 0, 1), (10, T0, None, 2, 0, 2), (10, T0 + dt.timedelta(seconds=1), "ann2", None, 0, 3)]
    df = spark.createDataFrame(rows, "id long, timestamp timestamp, name string, page_id long, "
                                     "log_partition int, log_offset long")
    got = sorted(tuple(r) for r in current_users(df).collect())
    assert [(r[2], r[3]) for r in got] == [("ann", 2), ("ann2", None)]


def test_change_log_store_replay_and_compaction(spark, tmp_path):
    store = ChangeLogStore(spark, str(tmp_path / "pages"), "pages")
    changes = page_changes(spark, ROWS).withColumnRenamed("log_ts", "log_ts")
    store.append(changes.where("log_offset < 4"), batch_id=0)
    store.append(changes.where("log_offset >= 4"), batch_id=1)
    store.append(changes.where("log_offset >= 4"), batch_id=1)   # a replayed batch replaces itself
    want = as_set(current_pages(changes))
    assert as_set(store.read()) == want
    compacted = store.compact()
    assert compacted.count() == len(want)
    later = page_changes(spark, [(2, "a", None, "T3", None, 9, 0, 9)])
    store.append(later, batch_id=2)
    assert as_set(store.read()) == as_set(current_pages(changes.unionByName(later)))
    assert store.committed_version() == 1
    assert as_set(store.read().where(F.col("id") == 2).select("title")) == {("T3",)}
