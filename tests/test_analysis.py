"""The analysis jobs against their reference SQL, and the laws of what they store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import compare
from pagewatch.operators import history
from pagewatch.operators.events import conform_types, decode_events
from pagewatch.plans import analysis, batch
from pagewatch.plans.analysis_sql import DOMAIN_HOUR_SPIKES_SQL, FEED_TO_REPORTS_SQL, analysis_sql
from pagewatch.sources import archive, sinks
from rows import event, log_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(analysis_sql()))
def test_jobs_equal_their_reference(spark, name, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(analysis, f"{name}_job")
    assert compare.diff(job(spark, data), compare.duck(data), analysis_sql()[name]) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spikes_equal_their_reference(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = analysis.domain_hour_spikes_job(spark, data)
    for c in ("mean_before", "deviation_before", "score"):
        got = got.withColumn(c, F.round(c, 6))
    assert compare.diff(got, compare.duck(data), DOMAIN_HOUR_SPIKES_SQL) is None


def test_feed_reports_equal_their_reference(spark, small_dir):
    got = analysis.feed_to_reports_job(spark, small_dir)
    assert {r.report for r in got.select("report").distinct().collect()} == {"hourly", "bots", "top_users"}
    got = got.drop("user_name").withColumn("page_titles", F.sort_array("page_titles"))
    sql = f"SELECT * REPLACE (list_sort(page_titles) AS page_titles) FROM ({FEED_TO_REPORTS_SQL})"
    assert compare.diff(got, compare.duck(small_dir), sql) is None


def test_open_periods_are_the_pages_table(spark, odd_dir):
    rows = analysis.page_history_job(spark, odd_dir).where("valid_to is null").drop("valid_from", "valid_to")
    pages = batch.current_pages_job(spark, odd_dir).select(rows.columns)
    assert rows.exceptAll(pages).isEmpty() and pages.exceptAll(rows).isEmpty()


def test_page_states_follow_changes(spark):
    """Made-up versions of one page: a null keeps the value, an equal record begins
    nothing, a return to an earlier title does, and one moment leaves its last state."""
    titles = [("A", "10:00:00"), (None, "10:01:00"), ("B", "10:02:00"), ("C", "10:03:00"), ("B", "10:03:00"), ("A", "10:04:00"),
              ("", "10:05:00")]
    log = log_frame(spark, [(0, i, f"2026-03-02 {t}", event(page_id=1, domain="d", title=x, uri="u"))
                            for i, (x, t) in enumerate(titles)])
    from pagewatch.operators.events import page_records

    got = history.page_history(page_records(decode_events(log))).orderBy("valid_from").collect()
    assert [(r.title, r.valid_from.minute) for r in got] == [("A", 0), ("B", 2), ("A", 4), ("", 5)]
    assert [r.valid_to and r.valid_to.minute for r in got] == [2, 4, 5, None]


def test_sessions_cross_hours_and_end_after_the_gap(spark):
    times = ["09:50:00", "10:20:00", "10:50:00", "11:20:01", "23:59:00"]  # made up: 30, 30 and just over 30 minutes
    records = [(0, i, "2026-03-03 00:00:00", event(dt_=f"2026-03-02T{t}Z", user_id=1, domain="d", page_id=i % 2, bot=i == 2))
               for i, t in enumerate(times)]
    records.append((0, 9, "2026-03-03 00:00:00", event(dt_="2026-03-03T00:10:00Z", user_id=1)))
    got = history.creator_sessions(conform_types(decode_events(log_frame(spark, records)))).orderBy("session_start").collect()
    assert [(r.pages, r.domains, r.flagged_bot) for r in got] == [(2, 1, True), (1, 1, False), (1, 1, False)]
    assert got[2].session_end.day == 3


def test_repair_leaves_nothing_to_repair(spark, small_dir, tmp_path):
    store = str(tmp_path / "reports")
    before = {r.window_start: r for r in batch.hourly_report_backfill_job(spark, small_dir, store=store).collect()}
    found = analysis.hourly_report_repair_job(spark, small_dir, store=store).collect()
    assert found and all(r.missing_pages > 0 for r in found)
    after = {r.window_start: r for r in sinks.read_report(spark, f"{store}/hourly", "hourly").collect()}
    hours = {r.window_start for r in found}
    assert all(after[h] == row for h, row in before.items() if h not in hours)
    assert analysis.hourly_report_repair_job(spark, small_dir, store=store).count() == 0


def test_archive_takes_each_record_once_and_lists_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "SEGMENT", 10)
    rows = [(p, o, "2026-03-02 10:00:00", b"junk") for p, o in
            [(0, 5), (0, 5), (0, 6), (0, 9), (0, 10), (0, 35), (1, 7), (2, 0), (2, 19), (2, 20)]]
    log, path = log_frame(spark, rows), str(tmp_path / "archive")
    for part in (log.where("offset < 10"), log, log):
        archive.append_to_archive(part, path)
    kept = archive.read_archive(spark, path)
    assert kept.count() == 9 and kept.exceptAll(log.distinct()).isEmpty()
    gaps = sorted(tuple(r) for r in archive.missing_ranges(kept).collect())
    assert gaps == [(0, 7, 8), (0, 11, 34), (2, 1, 18)]
    summary = {r.partition: r for r in archive.partition_summary(log).collect()}
    assert summary[0].missing_offsets == 26 and summary[0].repeated_rows == 1 and summary[1].missing_offsets == 0


def test_anonymous_creators_are_an_option_of_the_stored_report(spark, odd_dir):
    users = lambda **o: batch.top_users_report_run_job(spark, odd_dir, **o).first().users
    assert None not in {u.user_id for u in users()}
    assert [u.user_id for u in users(include_anonymous=True)][:len(users())] == [u.user_id for u in users()]
