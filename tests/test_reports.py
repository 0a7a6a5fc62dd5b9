"""Reports over a small log that crosses midnight, with events on the window
bounds, shared page ids, renamed users, anonymous creators and null flags."""

from __future__ import annotations

import pytest
from rows import event, log_frame

from pagewatch.operators import reports
from pagewatch.operators.events import decode_events, trailing_window

AS_OF = "2024-01-02 02:30:00"

# (offset, event time, log time, domain, page, title, user, name, bot), made up for the test
EDGE = [
    (1, "2024-01-01T20:00:00Z", "2024-01-01 20:00:01", "a", 1, "Lower", 10, "ann", False),
    (2, "2024-01-01T20:00:01Z", "2024-01-01 20:00:02", "a", 2, "Київ", 10, "ann", False),
    (3, "2024-01-01T23:10:00Z", "2024-01-01 23:10:01", "a", 3, "B1", 20, "bot", True),
    (4, "2024-01-01T23:10:00Z", "2024-01-01 23:10:01", "b", 3, "B2", 20, "bot", True),
    (5, "2024-01-02T00:05:00Z", "2024-01-02 00:05:01", "a", 2, None, 10, "ann2", False),
    (6, "2024-01-02T00:06:00Z", "2024-01-02 00:06:01", "c", 4, "Anon", None, "192.0.2.1", None),
    (7, "2024-01-02T01:00:00Z", "2024-01-02 01:00:01", None, 5, "NoDomain", 30, "cy", False),
    (8, "2024-01-02T02:00:00Z", "2024-01-02 02:00:01", "d", 6, "Upper", 30, "cy", False),
    (9, "2024-01-02T01:30:00Z", "2024-01-02 02:10:00", "d", 7, "Late", 30, "cy", False),
    (10, None, "2024-01-02 02:11:00", "a", 8, "NoTime", 40, "di", False),
]


@pytest.fixture(scope="module")
def events(spark):
    records = [(0, o, lt, event(dt_=d, domain=dom, page_id=p, title=t, user_id=u, user_text=n, bot=b))
               for o, d, lt, dom, p, t, u, n, b in EDGE]
    return decode_events(log_frame(spark, records))


def test_window_bounds(events):
    assert sorted(r["log_offset"] for r in trailing_window(events, AS_OF).collect()) == [2, 3, 4, 5, 6, 7, 9]
    left = trailing_window(events, AS_OF, closed="left")
    assert sorted(r["log_offset"] for r in left.collect()) == [1, 2, 3, 4, 5, 6, 7, 9]


def test_hourly_report(events):
    rows = {r["time_start"]: (r["time_end"], [tuple(e) for e in r["statistics"]])
            for r in reports.hourly_report(trailing_window(events, AS_OF)).collect()}
    assert rows == {"20": ("21", [("a", 1)]), "23": ("24", [("a", 1), ("b", 1)]),
                    "0": ("1", [("a", 1), ("c", 1)]), "1": ("2", [("d", 1)])}


def test_bot_report(events):
    row = reports.bot_report(trailing_window(events, AS_OF), AS_OF).first()
    assert (row["time_start"], row["time_end"]) == ("20", "2")
    assert [tuple(e) for e in row["statistics"]] == [("a", 1), ("b", 1), ("d", 0), ("c", None)]


def test_empty_window_still_gives_one_row(events):
    row = reports.bot_report(trailing_window(events, "2030-01-01 00:00:00"), "2030-01-01 00:00:00").collect()
    assert len(row) == 1 and row[0]["statistics"] == []
    top = reports.top_users_report(trailing_window(events, "2030-01-01 00:00:00"), "2030-01-01 00:00:00").collect()
    assert len(top) == 1 and top[0]["users"] == []


def test_top_users_report(events):
    users = reports.top_users_report(trailing_window(events, AS_OF), AS_OF).first()["users"]
    assert [(u["user_id"], u["user_name"], u["number_of_pages"], u["page_titles"]) for u in users] == [
        (10, "ann2", 2, ["Київ"]), (20, "bot", 2, ["B1", "B2"]), (30, "cy", 2, ["NoDomain", "Late"])]


def test_backfill_equals_single_runs(events):
    first, last = "2024-01-01 20:00:00", "2024-01-02 04:00:00"
    bots = {r["window_end"].hour: [tuple(e) for e in r["statistics"]]
            for r in reports.bot_report_backfill(events, first, last).collect()}
    for hour in (22, 2, 3):
        as_of = f"2024-01-0{1 if hour >= 20 else 2} {hour:02d}:00:00"
        single = reports.bot_report(trailing_window(events, as_of), as_of).first()
        assert bots[hour] == [tuple(e) for e in single["statistics"]]
    top = {r["window_end"].hour: r["users"] for r in reports.top_users_backfill(events, first, last).collect()}
    single = reports.top_users_report(trailing_window(events, "2024-01-02 02:00:00"), "2024-01-02 02:00:00")
    assert top[2] == single.first()["users"]


def test_stored_rows_are_read_by_window_key(spark, events, tmp_path):
    from pagewatch.sources import sinks

    store = str(tmp_path / "hourly")
    sinks.write_report(reports.hourly_report(trailing_window(events, AS_OF)), store)
    sinks.write_report(reports.hourly_report(trailing_window(events, AS_OF)), store)
    stored = sinks.read_report(spark, store, "hourly")
    assert stored.count() == 4
    assert reports.hourly_rows_before(stored, "2024-01-02 01:10:00", hours=2).count() == 2
    keyed = sinks.read_report(spark, store, "hourly", keep_key=True)
    assert sinks.report_for_window(keyed, "2024-01-01 23:00:00").first()["time_end"] == "24"


def test_trailing_window_against_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(9)
    base = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    marks = [base + dt.timedelta(hours=h) for h in range(4, 18)]
    records = []
    for i in range(400):
        t = rng.choice(marks) + dt.timedelta(microseconds=rng.choice([0, 0, 1, -1, 999_999, rng.randrange(3_600_000_000)]))
        logged = t + dt.timedelta(seconds=rng.randrange(-900, 7200))
        records.append((0, i, logged.strftime("%Y-%m-%d %H:%M:%S.%f"),
                        event(dt_=t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), domain="a", page_id=i)))
    ev = decode_events(log_frame(spark, records))
    as_of = "2026-03-05 14:30:00"
    lower, upper = base + dt.timedelta(hours=8), base + dt.timedelta(hours=14)
    cutoff = base + dt.timedelta(hours=14, minutes=30)
    # collected timestamps are naive local times; compare them as instants
    rows = {r["log_offset"]: (r["log_ts"].timestamp(), r["dt"].timestamp()) for r in ev.collect()}
    lo, hi, cut = lower.timestamp(), upper.timestamp(), cutoff.timestamp()
    for closed in ("neither", "left"):
        got = {r["log_offset"] for r in trailing_window(ev, as_of, closed=closed).collect()}
        want = {o for o, (logged, t) in rows.items()
                if logged <= cut and (lo <= t if closed == "left" else lo < t) and t < hi}
        assert got == want
