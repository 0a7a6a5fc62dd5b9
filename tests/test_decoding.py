"""Decoding of log values, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import event, log_frame

from pagewatch.operators.events import decode_events, flatten_events, page_records, user_activity_rows
from pagewatch.operators.quality import encode_events, log_validation, sse_payloads


def decoded(spark, values):
    records = [(0, i, "2026-03-02 00:00:00", v) for i, v in enumerate(values)]
    return {r["log_offset"]: r for r in decode_events(log_frame(spark, records)).collect()}


def test_malformed_values_are_not_events(spark):
    # made-up junk values of the kinds a log can hold
    out = decoded(spark, [None, b"", b"[1]", b'{"meta": {"dt": "2026', b"\xff\xfe{}", b'"text"'])
    assert [out[i]["is_event"] for i in range(6)] == [False] * 6
    assert all(out[i]["domain"] is None and out[i]["dt"] is None for i in range(6))


def test_empty_object_and_unknown_fields_are_events(spark):
    out = decoded(spark, [b"{}", event(domain="a.example", extra_field=1)])
    assert out[0]["is_event"] and out[0]["domain"] is None
    assert out[1]["is_event"] and out[1]["domain"] == "a.example"


def test_field_types(spark):
    out = decoded(spark, [
        event(dt_="2026-03-02T00:05:11Z", page_id=123, namespace=3000000000, user_id=7, bot=True),
        event(dt_="2026-03-02T00:05:11.250Z", page_id="x123", namespace="2"),
        event(dt_="2026-13-02T00:05:11Z", page_id="0042", user_id="7"),
        event(dt_="2026-03-02 00:05:11"),
    ])
    assert out[0]["page_id"] == "123" and out[0]["page_namespace"] == 3000000000
    assert out[0]["user_id"] == 7 and out[0]["user_is_bot"] is True
    assert str(out[0]["dt"]).startswith("2026-03-02 00:05:11")
    assert out[1]["page_id"] == "x123" and out[1]["page_namespace"] is None
    assert out[1]["dt"].microsecond == 250000
    assert out[2]["dt"] is None and out[2]["user_id"] is None and out[2]["page_id"] == "0042"
    assert out[3]["dt"] is None


def test_text_fields_of_another_json_type_are_null(spark):
    # made-up events with numbers, objects and booleans where text belongs
    out = decoded(spark, [
        event(dt_=5, domain=123, title={"a": 1}, page_id=True, user_text=["x"], uri=1.5, event_id=False),
        event(domain=' "a"\t\u00e9 ', title="123", page_id=12345678901234567890, user_text="", uri="true"),
    ])
    assert out[0]["is_event"] and out[1]["is_event"]
    fields = ("dt", "domain", "page_title", "page_id", "user_text", "uri", "event_id")
    assert [out[0][f] for f in fields] == [None] * 7
    assert [out[1][f] for f in fields] == [None, ' "a"\t\u00e9 ', "123", "12345678901234567890", "", "true", None]
    table = flatten_events(log_frame(spark, [(0, 0, "2026-03-02 00:00:00", event(domain=123, title="t", comment=4))]))
    row = table.first()
    assert (row["meta_domain"], row["page_title"], row["comment"]) == (None, "t", None)


def test_archive_copies_count_once_but_redeliveries_stay(spark):
    v = event(dt_="2026-03-02T00:05:11Z", domain="a.example", page_id=1)
    log = log_frame(spark, [(0, 1, "2026-03-02 00:05:12", v), (0, 1, "2026-03-02 00:05:12", v),
                            (1, 9, "2026-03-02 03:00:00", v)])
    assert decode_events(log).count() == 2


def test_conversions_in_table_rows(spark):
    log = log_frame(spark, [
        (0, 0, "2026-03-02 00:00:01", event(domain="a", page_id="007", user_id=1, namespace=3000000000)),
        (0, 1, "2026-03-02 00:00:02", event(domain="a", page_id="-5", user_id=1)),
        (0, 2, "2026-03-02 00:00:03", event(domain=None, page_id=5, user_id=None, user_text="192.0.2.1")),
    ])
    ev = decode_events(log)
    pages = {r["log_offset"]: r for r in page_records(ev).collect()}
    assert set(pages) == {0} and pages[0]["id"] == 7 and pages[0]["namespace"] is None
    users = {r["log_offset"]: r for r in user_activity_rows(ev).collect()}
    assert set(users) == {0, 1} and users[1]["page_id"] is None


def test_validation_reasons(spark):
    log = log_frame(spark, [
        (0, 0, "2026-03-02 00:00:01", b"[1]"),
        (0, 1, "2026-03-02 00:00:01", event(domain="a", page_id=1)),
        (0, 2, "2026-03-02 00:00:01", event(dt_="2026-03-02T00:00:00Z", page_id=1)),
        (0, 3, "2026-03-02 00:00:01", event(dt_="2026-03-02T00:00:00Z", domain="a", page_id="x1")),
        (0, 4, "2026-03-02 00:00:01", event(dt_="2026-03-02T00:00:00Z", domain="a", page_id=1, namespace="0")),
        (0, 5, "2026-03-02 00:00:01", event(dt_="2026-03-02T00:00:00Z", domain="a", page_id=1, namespace=None)),
    ])
    reasons = {r["log_offset"]: r["reason"] for r in log_validation(log).collect()}
    assert reasons == {0: "not_event", 1: "no_time", 2: "no_domain", 3: "bad_page_id", 4: "bad_namespace"}


def test_encode_then_decode_is_identity(spark):
    log = log_frame(spark, [
        (0, 0, "2026-03-02 00:00:01", event(dt_="2026-03-02T00:05:11.5Z", domain="ü.example", page_id=12,
                                          title="Київ  x", user_id=3, user_text="Zoë", bot=False, event_id="e1")),
        (0, 1, "2026-03-02 00:00:02", b"{}"),
    ])
    ev = decode_events(log)
    again = decode_events(encode_events(ev).withColumnRenamed("log_partition", "partition")
                          .withColumnRenamed("log_offset", "offset")
                          .withColumn("timestamp", F.lit(None).cast("timestamp")))
    cols = ["event_id", "dt", "domain", "uri", "page_id", "page_title", "page_namespace", "user_id", "user_text",
            "user_is_bot"]
    first = {r["log_offset"]: [r[c] for c in cols] for r in ev.collect()}
    second = {r["log_offset"]: [r[c] for c in cols] for r in again.collect()}
    assert first == second
    assert "Київ" in encode_events(ev).where("log_offset = 0").first()["value"].decode("utf-8")


def test_sse_payload_lines(spark):
    # made-up feed text lines
    lines = spark.createDataFrame([
        (0, 0, "event: message"), (1, 0, ":ok"), (2, 0, "   "), (3, 0, 'data: {"a":"x  y"}'),
        (4, 0, 'data:{"a":1}'), (5, 0, 'data:  {"b":2}'), (6, 0, ""), (7, 0, 'data: {"cut'),
    ], "line_no long, capture_id long, line string")
    out = {r["line_no"]: r["value"] for r in sse_payloads(lines).collect()}
    assert out == {3: '{"a":"x  y"}', 4: '{"a":1}', 5: ' {"b":2}', 7: '{"cut'}
