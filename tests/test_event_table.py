"""Reports from the decoded event table equal reports from the raw log, and
a trailing window reads only the date partitions it overlaps."""

from __future__ import annotations

from pagewatch.operators import reports
from pagewatch.operators.events import trailing_window
from pagewatch.plans import batch
from pagewatch.plans.common import DEFAULT_AS_OF, WINDOW_FIELDS, events
from pagewatch.sources.event_table import read_event_table, stream_event_table
from pagewatch.sources.log import read_log_stream


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_reports_from_the_table_equal_reports_from_the_log(spark, small_dir, tmp_path):
    root = str(tmp_path / "events")
    batch.event_table_write_job(spark, small_dir, root=root)
    table = read_event_table(spark, f"{root}/events", WINDOW_FIELDS)
    from_table = trailing_window(table, DEFAULT_AS_OF)
    from_log = trailing_window(events(spark, small_dir, WINDOW_FIELDS), DEFAULT_AS_OF)
    assert rows(from_table) == rows(from_log)
    assert rows(reports.top_users(from_table)) == rows(reports.top_users(from_log))
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_streamed_table_equals_batch_table(spark, small_dir, tmp_path):
    source = str(tmp_path / "log")
    spark.read.parquet(f"{small_dir}/create_log.parquet").coalesce(1).write.parquet(source)
    stream_event_table(read_log_stream(spark, source), str(tmp_path / "table"), str(tmp_path / "ck"),
                       available_now=True).awaitTermination()
    batch.event_table_write_job(spark, small_dir, root=str(tmp_path / "batch"))
    streamed = read_event_table(spark, str(tmp_path / "table"))
    written = read_event_table(spark, str(tmp_path / "batch" / "events"))
    assert rows(streamed) == rows(written)


def test_report_job_reads_the_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "events")
    batch.event_table_write_job(spark, small_dir, root=root)
    from_table = batch.run_report_job(spark, small_dir, DEFAULT_AS_OF, str(tmp_path / "a"), event_table=f"{root}/events")
    from_log = batch.run_report_job(spark, small_dir, DEFAULT_AS_OF, str(tmp_path / "b"))
    for kind in ("hourly", "bots", "top_users"):
        assert rows(from_table[kind]) == rows(from_log[kind])
