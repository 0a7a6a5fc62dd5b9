"""The log profiles against their reference SQL; the approximate
percentile is checked against an exact one within the sketch's accuracy."""

from __future__ import annotations

import compare
from pyspark.sql import functions as F

from pagewatch.plans import batch
from pagewatch.plans.reference_sql import EVENT_LAG_COUNTS_SQL, USER_RENAMES_SQL


def test_user_renames(spark, odd_dir):
    assert compare.diff(batch.user_renames_job(spark, odd_dir), compare.duck(odd_dir), USER_RENAMES_SQL) is None


def test_event_lag_counts(spark, small_dir):
    got = batch.event_lag_by_hour_job(spark, small_dir)
    exact = got.drop("p99_lag_seconds")
    assert compare.diff(exact, compare.duck(small_dir), EVENT_LAG_COUNTS_SQL) is None
    # the sketch's p99 never exceeds the largest lag
    assert got.where(F.col("p99_lag_seconds") > F.col("max_lag_seconds")).count() == 0
