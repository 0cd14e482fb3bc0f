"""Every job with an exact result equals its reference SQL run by DuckDB.

Run on the small sample and on the odd tables (nulls, repeated rows and
repeated keys)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidemark.plans.catalog import JOBS, REFERENCE_SQL

EXACT = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", EXACT)
def test_odd_tables(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["hot_items", "hot_pages", "rising_level_alert", "order_payment_audit"])
def test_small_sample(spark, sf_small, name):
    assert_same(JOBS[name](spark, sf_small), sf_small, REFERENCE_SQL[name])
