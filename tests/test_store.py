"""Batch jobs and streams share a keyed table without losing rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pagewatch.functions import ascii_long, parse_event_instant, parse_id
from pagewatch.operators.events import decode_events
from pagewatch.model import LOG_SCHEMA
from pagewatch.streaming.ingest import await_all, await_either
from pagewatch.streaming.store import ChangeLogStore

T0 = dt.datetime(2026, 3, 2)


def changes(spark, *ids):
    return spark.createDataFrame([(i, "d.example", "u", f"page {i}", 0, T0, 0, i) for i in ids],
                                 "id long, domain string, url string, title string, namespace int, "
                                 "log_ts timestamp, log_partition int, log_offset long")


def ids(store):
    return sorted(r.id for r in store.read().collect())


def test_writers_do_not_replace_each_other(spark, tmp_path):
    store = ChangeLogStore(spark, str(tmp_path), "pages")
    store.append(changes(spark, 1), batch_id=0, writer="first")
    store.append(changes(spark, 2))                               # a batch job between two micro-batches
    store.append(changes(spark, 3), batch_id=1, writer="first")
    assert ids(store) == [1, 2, 3]
    store.compact()
    store.append(changes(spark, 4), batch_id=0, writer="second")  # a new checkpoint starts again at 0
    store.append(changes(spark, 5), batch_id=2, writer="first")
    assert ids(store) == [1, 2, 3, 4, 5]
    store.compact()
    assert ids(store) == [1, 2, 3, 4, 5] and store.committed_version() == 2


def test_only_one_complete_object_is_an_event(spark):
    # made-up values: complete, followed by more, and not standard JSON
    values = ['{"page_id": 1}', '{"page_id": 1} \n', '{"page_id": 1} more', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}',
              "{'page_id': 1}", "[1]", "null", '{"page_id": 1']
    rows = [(0, i, T0, None, bytearray(v.encode()), "t", 0) for i, v in enumerate(values)]
    out = decode_events(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("log_offset").collect()
    assert [r.is_event for r in out] == [True, True] + [False] * 7


def test_a_final_line_break_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2026-03-02T00:00:00Z\n")], "n string, t string") \
        .select(ascii_long("n"), parse_id("n"), parse_event_instant("t")).first()
    assert list(row) == [None, None, None]


def _rate(spark, tmp_path, name, fail=False):
    def write(batch, batch_id):
        if fail:
            raise ValueError("made to fail")

    return spark.readStream.format("rate").load().writeStream.foreachBatch(write) \
        .option("checkpointLocation", str(tmp_path / name)).start()


def test_one_stopped_or_failed_query_ends_the_other(spark, tmp_path):
    a, b = _rate(spark, tmp_path, "a"), _rate(spark, tmp_path, "b")
    a.stop()
    await_either([a, b])
    assert not b.isActive
    good, bad = _rate(spark, tmp_path, "c"), _rate(spark, tmp_path, "d", fail=True)
    with pytest.raises(Exception, match="made to fail"):
        await_all([good, bad])
    assert not good.isActive
