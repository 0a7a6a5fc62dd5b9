"""Alerts of the stream against a scan of every account's events in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pagewatch.streaming import ingest
from pagewatch.streaming.alerts import CreatorAlerts, alert_stream
from rows import event, log_frame

START = dt.datetime(2024, 5, 1, 22)


def made_records(seed):
    """Invented events of a few accounts: bursts, pauses, copies, equal log times, gaps in the fields."""
    r, at, out = random.Random(seed), START, []
    for i in range(220):
        at += dt.timedelta(minutes=r.choice([0, 0, 0, 1, 5, 12, 30, 90]))
        user = r.choice([1, 1, 1, 2, 2, 3, None])
        out.append((at, f"e{i}" if r.random() < 0.95 else None, user, r.choice([True, False, None, None])))
        if r.random() < 0.2:
            out.append((at, *r.choice(out[-6:])[1:]))
    # After a pause, five events at one log time: once after a quiet time, once after a busy one.
    for hours, ids in ((30, "abcde"), (33, "fghij"), (36, "k"), (39, "lmnop")):
        out += [(at + dt.timedelta(hours=hours), i, 9, None) for i in ids]
    return out + [(at + dt.timedelta(hours=40), None, None, None)]


def expected(records):
    seen, users, alerts = set(), {}, set()
    for at, event_id, user, bot in records:
        if event_id and user and event_id not in seen:
            seen.add(event_id)
            users.setdefault(user, []).append((at, bool(bot)))
    for user, events in users.items():
        before = 0
        for at in sorted({t for t, _ in events}):
            load = [bot for t, bot in events if at - dt.timedelta(hours=1) < t <= at]
            if len(load) >= 5 > before:
                alerts.add((user, at, len(load), any(load)))
            before = len(load)
    return alerts


def as_log(spark, records, first=0):
    return log_frame(spark, [(0, first + i, at.isoformat(), event(event_id=e, user_id=u, bot=b))
                             for i, (at, e, u, b) in enumerate(records)])


def found(alerts):
    rows = [(r.user_id, r.alert_ts.replace(tzinfo=None), r.events, r.flagged_bot) for r in alerts.read_alerts().collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed,cuts", [(1, [70, 71, 150]), (2, [])])
def test_alerts_over_restarts_equal_a_scan(spark, tmp_path, seed, cuts):
    records, source = made_records(seed), str(tmp_path / "source")
    for start, end in zip([0, *cuts], [*cuts, len(records)]):
        as_log(spark, records[start:end], start).coalesce(1).write.mode("append").parquet(source)
        query, alerts = alert_stream(ingest.decoded_log_stream(spark, source), str(tmp_path / "alerts"),
                                     str(tmp_path / "ck"), available_now=True, name=None)
        query.awaitTermination()
    want = expected(records)
    assert found(alerts) == want and len([a for a in want if a[0] == 9]) == 2


def test_replayed_batch_changes_nothing(spark, tmp_path):
    records, alerts = made_records(3), CreatorAlerts(spark, str(tmp_path))
    for batch_id, (start, end) in enumerate([(0, 100), (100, len(records))]):
        batch = ingest.decode_events(as_log(spark, records[start:end], start), dedup=False)
        alerts.process(batch, batch_id)
        alerts.process(batch, batch_id)
    assert found(alerts) == expected(records)
