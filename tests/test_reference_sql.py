"""Every job with a fixed result equals its reference SQL, on the smallest
scale and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import compare
from pagewatch.plans import api, batch
from pagewatch.plans.reference_sql import reference_sql

NAMES = sorted(reference_sql())


def job(name):
    return getattr(batch, f"{name}_job", None) or getattr(api, f"{name}_job")


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return compare.duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return compare.duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, duck_small, name):
    assert compare.diff(job(name)(spark, small_dir), duck_small, reference_sql()[name]) is None


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, duck_odd, name):
    assert compare.diff(job(name)(spark, odd_dir), duck_odd, reference_sql()[name]) is None
