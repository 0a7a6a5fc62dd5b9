"""Physical plans: no Python on the data path, top-k as a bounded sort,
pushed log-time filters, and no nested-loop or cartesian joins."""

from __future__ import annotations

import pytest

from pagewatch.plans import api, batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    batch.hourly_domain_counts_job, batch.bot_counts_by_domain_job, batch.user_page_rollup_job,
    batch.top_users_job, batch.current_pages_job, batch.current_users_job, batch.hourly_domain_counts_all_job,
])
def test_no_python_on_the_data_path(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(n in text for n in PYTHON_NODES)


def test_top_k_is_a_bounded_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(batch.top_users_job(spark, small_dir))


def test_log_time_bound_reaches_the_scan(spark, small_dir):
    df = batch.trailing_window_job(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in text


@pytest.mark.parametrize("job", [
    api.api_page_lookups_job, api.api_user_page_lists_job, api.api_domain_page_counts_job,
    api.api_domain_list_job, api.api_active_users_job, api.api_active_user_pages_job,
    api.api_hourly_reports_fetch_job,
])
def test_api_answers_use_equi_joins(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(n in text for n in PAIR_JOINS)


def test_stored_reports_are_read_by_window_key(spark, small_dir):
    df = api.api_bot_report_fetch_job(spark, small_dir)
    df.collect()
    text = plan(df)
    assert "PartitionFilters: [isnotnull(window_hour" in text
    assert "dynamicpruning" in text


def test_counts_combine_before_the_shuffle(spark, small_dir):
    text = batch.hourly_domain_counts_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # a partial count below the exchange and a final count above it
    assert "partial_count" in text and text.count("HashAggregate") >= 2


def test_titles_are_gathered_only_for_the_winners(spark, small_dir):
    text = plan(batch.top_users_job(spark, small_dir))
    assert "LeftSemi" in text and "BroadcastExchange" in text


@pytest.mark.parametrize("job", [
    batch.trailing_window_job, batch.hourly_domain_counts_job, batch.current_pages_job, batch.user_activity_rows_job,
    batch.dedup_redeliveries_job, batch.page_records_job,
])
def test_each_value_is_parsed_once(spark, small_dir, job):
    text = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_json") == 1
    assert not any(scan in text for scan in ("json_array_length", "json_object_keys", "parse_json"))


@pytest.mark.parametrize("job", [batch.hourly_report_run_job, batch.top_users_report_run_job,
                                 batch.export_reports_json_job])
def test_stored_reports_are_returned_without_parsing(spark, small_dir, job):
    assert "from_json" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_what_they_use(spark, small_dir):
    text = plan(batch.format_epoch_millis_job(spark, small_dir))
    assert "ReadSchema: struct<partition:int,offset:bigint,timestamp:timestamp>" in text
    text = plan(api.api_domain_list_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(route), EqualTo(route,/api/v1/pages/domains)]" in text
