"""Scalar expressions: argument parsing, time arithmetic and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagewatch.functions import (
    format_epoch_millis,
    hour_of_day,
    instant,
    parse_id,
    parse_instant,
    utc_date,
    window_bounds,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_parse_id_digits_of_any_script(spark):
    df = spark.createDataFrame([(s,) for s in ["٣٤", "0012", "12 ", "", "+1", "1a", "9223372036854775807",
                                               "9223372036854775808", "१२३", None]], "s string")
    got = [r["v"] for r in df.select(parse_id("s").alias("v")).collect()]
    assert got == [34, 12, None, None, None, None, 9223372036854775807, None, 123, None]


def test_parse_instant_is_strict(spark):
    df = spark.createDataFrame([(s,) for s in ["2026-03-04T00:00:00Z", "2026-03-04 00:00:00Z",
                                               "2026-03-04T00:00:00+00:00", "2026-13-10T06:00:00Z",
                                               "2026-03-04T00:00:00.5Z", "2026-02-30T00:00:00Z"]], "s string")
    got = [r["v"] is not None for r in df.select(parse_instant("s").alias("v")).collect()]
    assert got == [True, False, False, False, False, False]


def test_epoch_millis_text_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert one(spark, format_epoch_millis(F.lit(1591768800999))) == "2020-06-10 06:00:00"
        t = instant("2026-03-04 23:30:00")
        assert one(spark, hour_of_day(t)) == 23
        assert str(one(spark, utc_date(t))) == "2026-03-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_window_bounds_floor_to_the_hour():
    lower, upper = window_bounds("2026-03-05 14:30:00", 6)
    assert (lower.hour, upper.hour, upper.minute) == (8, 14, 0)
    lower, upper = window_bounds("2024-01-02 02:30:00", 6)
    assert (lower.day, lower.hour, upper.day, upper.hour) == (1, 20, 2, 2)


def test_parse_id_matches_python_decimal_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    digits = st.sampled_from("0123456789٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९০১২৩৪৫৬৭৮৯๐๑๒๓๔๕๖๗๘๙０１２３４５６７８９")
    noise = st.sampled_from([" ", "+", "-", "a", "²", "½", "Ⅻ", ".", "\t"])
    texts = st.lists(st.one_of(digits, digits, digits, noise), max_size=22).map("".join)
    seen: list[str] = []

    @settings(max_examples=300, suppress_health_check=list(HealthCheck), deadline=None)
    @given(texts)
    def collect(text):
        seen.append(text)

    collect()

    def expected(text):
        if text and text.isdecimal() and int(text) < 2**63:
            return int(text)
        return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(seen)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_id("s").alias("v")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(seen)}


def test_event_instants_keep_microseconds(spark):
    from pagewatch.functions import parse_event_instant

    df = spark.createDataFrame([(s,) for s in ["2026-03-02T00:05:11.123456789Z", "2026-03-02T00:05:11.5Z",
                                               "2026-03-02T00:05:11Z", "2026-03-02T00:05:11.Z"]], "s string")
    got = [r["t"] for r in df.select(parse_event_instant("s").alias("t")).collect()]
    assert [t.microsecond if t else None for t in got] == [123456, 500000, 0, None]
