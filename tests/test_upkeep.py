"""Payload fields, the removal of creators' data, repair after an outage, and scores
of unflagged accounts: laws and brute-force answers."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from pagewatch.operators import bots, payloads
from pagewatch.operators.events import decode_events
from pagewatch.operators.tables import current_pages
from pagewatch.plans import analysis, batch, common
from pagewatch.plans.analysis_sql import OUTAGE_BACKFILL_SQL
from pagewatch.sources.log import read_log
from pagewatch.streaming.store import ChangeLogStore
from rows import event, log_frame

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _walk(value, path, found):
    for name, item in value.items() if isinstance(value, dict) else [("[]", v) for v in value]:
        below = path + name if name == "[]" or not path else f"{path}.{name}"
        found.add((below, KINDS[type(item)]))
        if isinstance(item, dict | list):
            _walk(item, below, found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_fields_equal_a_plain_count(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    times = defaultdict(list)
    for r in decode_events(common.log(spark, data), carry=["value"], fields=["is_event"]).where("is_event").collect():
        found = set()
        _walk(json.loads(bytes(r.value).decode()), "", found)
        for key in found:
            times[key].append(r.log_ts)
    got = {(r.path, r.json_type): (r.records, r.first_log_ts, r.last_log_ts)
           for r in analysis.payload_schema_drift_job(spark, data).collect()}
    assert got == {key: (len(t), min(t), max(t)) for key, t in times.items()}


def test_odd_payloads_are_described(spark):
    """Made-up values: deep nesting, a repeated name, a huge number, half a surrogate pair."""
    values = [b'{"a": ' + b"[" * 400 + b"]" * 400 + b"}", b'{"b": 1, "b": null, "c.d": {"": 1}}', b'{"n": ' + b"9" * 900 + b"}",
              b'{"\\ud800": true, "performer": {"user_groups": ["x", 1, "y"]}}', b"[1]", b"", None]
    log = log_frame(spark, [(0, i, "2026-03-02 10:00:00", v) for i, v in enumerate(values + values[1:2])])
    got = {(r.path, r.json_type): (r.records, r.declared) for r in payloads.payload_fields(log).collect()}
    assert got["a" + "[]" * 399, "array"] == (1, False) and got["b", "null"] == (2, False) and ("b", "number") not in got
    assert got["c.d.", "number"] == (2, False) and got["n", "number"] == (1, False) and got["?", "boolean"] == (1, False)
    assert got["performer.user_groups[]", "string"] == (1, True) and got["performer.user_groups[]", "number"] == (1, True)
    assert payloads.payload_fields(log.limit(0)).count() == 0


def test_only_the_performer_leaves_the_text():
    """A made-up event with a number, spaces and a name that must stay as they are."""
    text = ' {"n": 1.50e0, "performer" : {"user_text": "A } \\" ,", "user_is_bot" :true, "user_id": 7} , "t": "performer A"}\n'
    assert payloads.without_performer(text) == ' {"n": 1.50e0, "performer" : {"user_is_bot": true} , "t": "performer A"}\n'
    assert payloads.without_performer('{"performer": {"user_id": 7}}') == '{"performer": {}}'
    assert payloads.without_performer('{"performer": null, "performer": {"user_is_bot": null}}') \
        == '{"performer": {}, "performer": {"user_is_bot": null}}'


def test_nothing_is_left_to_erase(spark, odd_dir, tmp_path):
    root = str(tmp_path / "erased")
    found = analysis.erase_creators_job(spark, odd_dir, root=root).collect()
    assert sum(r.log_records for r in found) > 0
    asked = [r.user_id for r in found]
    common.calls(spark, odd_dir).write.parquet(f"{root}/api_calls.parquet")
    again = analysis.erase_creators_job(spark, root, root=str(tmp_path / "again")).collect()
    assert sorted(r.user_id for r in again) == sorted(asked)
    assert all(r.log_records == r.users_rows == r.report_entries == 0 for r in again)
    assert spark.read.parquet(f"{root}/users").where(F.col("id").isin(asked)).isEmpty()
    before, after = common.log(spark, odd_dir), read_log(spark, f"{root}/create_log.parquet")
    assert before.count() == after.count()
    for job in (batch.current_pages_job, batch.hourly_domain_counts_all_job, batch.bot_report_backfill_job):
        assert compare.spark_rows(job(spark, odd_dir)) == compare.spark_rows(job(spark, root))


def test_repaired_tables_equal_the_true_ones(spark, odd_dir, tmp_path):
    log, root = common.log(spark, odd_dir), str(tmp_path / "tables")
    from pagewatch.operators.events import page_records, user_activity_rows

    lost = "timestamp >= '2026-03-04 00:00:00' and timestamp < '2026-03-04 06:00:00'"
    kept = decode_events(log.where(f"not ({lost})"))
    pages, users = ChangeLogStore(spark, f"{root}/pages", "pages"), ChangeLogStore(spark, f"{root}/users", "users")
    pages.append(page_records(kept))
    users.append(user_activity_rows(kept))
    found = analysis.outage_backfill_job(spark, odd_dir, root=root)
    assert compare.diff(found, compare.duck(odd_dir), OUTAGE_BACKFILL_SQL) is None
    true = current_pages(page_records(decode_events(log)))
    assert compare.spark_rows(pages.read().select(true.columns)) == compare.spark_rows(true)
    true = batch.current_users_job(spark, odd_dir)
    assert compare.spark_rows(users.read().select(true.columns)) == compare.spark_rows(true)
    assert analysis.outage_backfill_job(spark, odd_dir, root=root).count() == 0


def test_later_values_survive_the_repair(spark, tmp_path):
    """Made-up versions of one page; the one in the middle was missed."""
    versions = [("2026-03-03 10:00:00", "old", "u1"), ("2026-03-04 01:00:00", "lost", "u2"), ("2026-03-05 10:00:00", "new", None)]
    log = log_frame(spark, [(0, i, t, event(page_id=1, domain="d", title=x, uri=u)) for i, (t, x, u) in enumerate(versions)])
    from pagewatch.operators.events import page_records

    store = ChangeLogStore(spark, str(tmp_path / "pages"), "pages")
    changes = page_records(decode_events(log)).cache()
    store.append(changes.where("title <> 'lost'"))
    lacking = store.lacking(changes.where("title = 'lost'"))
    assert [r.change for r in lacking.collect()] == ["corrected"]
    store.append(lacking.drop("change"), resolved=True)
    assert [(r.title, r.url) for r in store.read().collect()] == [("new", "u2")]


def test_flagged_accounts_score_higher_unseen(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    events = common.events(spark, data, ["dt", "domain", "page_namespace", "user_id", "user_is_bot"])
    rows = bots.bot_scores(common.stage(bots.account_habits(events), "habits")).collect()
    assert all(0 <= r.score <= 1 for r in rows)

    def ranked_above(least_pages):
        flagged, others = (np.array([r.score for r in rows if r.flagged == f and r.pages >= least_pages]) for f in (True, False))
        return (flagged[:, None] > others).mean() + (flagged[:, None] == others).mean() / 2

    assert ranked_above(1) > 0.7
    assert ranked_above(10) > 0.8  # fewer pages show little of an account's habits


def test_scores_without_any_flag_are_null(spark):
    log = log_frame(spark, [(0, i, "2026-03-02 10:00:00", event(dt_="2026-03-02T10:00:00Z", user_id=i)) for i in range(4)])
    for events, n in ((decode_events(log), 4), (decode_events(log.limit(0)), 0)):
        rows = bots.bot_scores(bots.account_habits(events)).collect()
        assert len(rows) == n and all(r.score is None for r in rows)
