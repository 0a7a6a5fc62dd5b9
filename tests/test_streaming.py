"""Streaming jobs against their batch counterparts.

The smallest log is replayed as files, one per slice of log time, with a
stop and restart on the same checkpoint after each slice and one slice fed
twice, as a redelivery."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pagewatch.operators.events import decode_events, hourly_event_counts, page_records, user_activity_rows
from pagewatch.operators.quality import dedup_redeliveries, payload_records, sse_payloads
from pagewatch.operators.tables import current_pages, current_users
from pagewatch.sources.log import read_feed, read_feed_stream, read_log
from pagewatch.streaming import dedup, feed, ingest, windows
from pagewatch.streaming.store import ChangeLogStore

SLICES = 3


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return read_log(spark, f"{small_dir}/create_log.parquet")


def slices(log):
    bounds = log.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    span = bounds[1] - bounds[0] + 1
    tagged = log.withColumn("_s", ((F.unix_micros("timestamp") - bounds[0]) * SLICES / F.lit(span)).cast("int"))
    return [tagged.where(F.col("_s") == s).drop("_s").coalesce(1) for s in range(SLICES)]


def test_ingest_survives_restarts_and_redelivery(spark, log, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "ingest")
    parts = slices(log)
    for part in parts + [parts[1]]:
        part.write.mode("append").parquet(source)
        queries = ingest.ingest(ingest.decoded_log_stream(spark, source, maxFilesPerTrigger="1"), root,
                                available_now=True)
        ingest.await_all(queries)
    paths = ingest.ingest_paths(root)
    events = decode_events(log)
    assert rows_of(ChangeLogStore(spark, paths["users"], "users").read()) == \
        rows_of(current_users(user_activity_rows(events)))
    assert rows_of(ChangeLogStore(spark, paths["pages"], "pages").read()) == \
        rows_of(current_pages(page_records(events)))


def closing_record(spark, log, hours):
    """One record past every window (made up for the test)."""
    last = decode_events(log).agg(F.max("dt"), F.max("log_ts")).first()
    tick = (last[0].replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return spark.createDataFrame(
        [(-1, 0, last[1] + dt.timedelta(seconds=1), None, json.dumps({"meta": {"dt": tick}}).encode(), "t", 0)],
        log.schema)


def test_hourly_windows_close_and_count_every_event_once(spark, log, tmp_path):
    source = str(tmp_path / "source")
    for part in slices(log):
        part.write.mode("append").parquet(source)
    closing_record(spark, log, 4).coalesce(1).write.mode("append").parquet(source)
    stream = windows.hourly_domain_counts_stream(ingest.decoded_log_stream(spark, source, maxFilesPerTrigger="1"))
    windows.append_to_folder(stream, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True) \
        .awaitTermination()
    got = {(r["window_start"], r["domain"]): r["created_pages"]
           for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    full = {(r["window_start"], r["domain"]): r["created_pages"]
            for r in hourly_event_counts(decode_events(log)).collect()}
    assert set(got) <= set(full)
    assert all(got[k] <= full[k] for k in got)
    # slices of a day and a two-hour watermark: only late events may be missing
    assert sum(got.values()) >= 0.95 * sum(full.values())


def test_stream_dedup_keeps_first_in_log_order(spark, log, tmp_path):
    source = str(tmp_path / "source")
    log.coalesce(1).write.parquet(source)
    query, dd = dedup.dedup_stream(ingest.decoded_log_stream(spark, source), str(tmp_path / "state"),
                                   str(tmp_path / "ck"), available_now=True)
    query.awaitTermination()
    got = {(r["event_id"], r["log_partition"], r["log_offset"]) for r in dd.read_output().collect()}
    firsts = dedup_redeliveries(decode_events(log)).where(F.col("event_id").isNotNull())
    want = {(r["event_id"], r["first_partition"], r["first_offset"]) for r in firsts.collect()}
    # one batch: nothing is behind the watermark, so the result is exact
    # (events without an event time are not passed)
    dated = {r["event_id"] for r in decode_events(log).where("dt is not null and event_id is not null").collect()}
    assert got == {w for w in want if w[0] in dated}


def test_feed_relay_equals_batch_capture(spark, small_dir, tmp_path):
    lines = read_feed(spark, f"{small_dir}/feed_lines.parquet")
    source = str(tmp_path / "feed")
    halves = lines.withColumn("_h", (F.col("line_no") % 2).cast("int"))
    for h in (0, 1):
        halves.where(F.col("_h") == h).drop("_h").coalesce(1).write.mode("append").parquet(source)
        feed.relay_feed(read_feed_stream(spark, source, maxFilesPerTrigger="1"), str(tmp_path / "log"),
                        str(tmp_path / "ck"), available_now=True).awaitTermination()
    got = rows_of(spark.read.parquet(str(tmp_path / "log")).select("line_no", "key", "value"))
    want = rows_of(payload_records(sse_payloads(lines)))
    assert got == want
