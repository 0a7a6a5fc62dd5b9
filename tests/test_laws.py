"""Laws of the jobs whose exact output text or layout is open: the event
table projects onto the decoded events, JSON bodies parse back to the
reports, and encoding then decoding is the identity."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pagewatch.plans import batch


def test_event_table_projects_onto_decoded_events(spark, small_dir):
    table = batch.event_table_write_job(spark, small_dir)
    projected = table.select(
        "log_partition", "log_offset", "log_ts", F.col("meta_id").alias("event_id"), F.col("meta_dt").alias("dt"),
        F.col("meta_domain").alias("domain"), F.col("meta_uri").alias("uri"), "page_id", "page_title",
        "page_namespace", F.col("performer_user_id").alias("user_id"),
        F.col("performer_user_text").alias("user_text"), F.col("performer_user_is_bot").alias("user_is_bot"))
    decoded = batch.decode_events_job(spark, small_dir).where("is_event").drop("is_event")
    assert sorted(map(tuple, projected.collect())) == sorted(map(tuple, decoded.collect()))
    dates = table.where(F.col("meta_dt").isNotNull()).select("meta_dt", "event_date").collect()
    assert all(r["event_date"] == r["meta_dt"].date() for r in dates)


def test_json_bodies_parse_back_to_the_reports(spark, small_dir):
    bodies = {(r["report"], r["window_start"]): json.loads(r["body"])
              for r in batch.export_reports_json_job(spark, small_dir).collect()}
    hourly = batch.hourly_report_run_job(spark, small_dir).collect()
    for row in hourly:
        body = bodies[("hourly", row["window_start"])]
        assert body["time_start"] == row["time_start"] and body["time_end"] == row["time_end"]
        assert body["statistics"] == [{e["domain"]: e["created_pages"]} for e in row["statistics"]]
    bots = batch.bot_report_run_job(spark, small_dir).first()
    assert bodies[("bots", bots["window_start"])]["statistics"] == [e.asDict() for e in bots["statistics"]]
    top = batch.top_users_report_run_job(spark, small_dir).first()
    assert bodies[("top_users", top["window_start"])]["users"] == [u.asDict() for u in top["users"]]
    assert len(bodies) == len(hourly) + 2


def test_encoded_records_decode_to_the_same_events(spark, small_dir):
    from pagewatch.operators.events import decode_events

    encoded = batch.encode_events_job(spark, small_dir)
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    again = decode_events(encoded.select(
        F.col("log_partition").alias("partition"), F.col("log_offset").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "key", "value"), dedup=False).drop("log_ts")
    original = batch.decode_events_job(spark, small_dir).where("is_event").drop("log_ts")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, original.collect()))
