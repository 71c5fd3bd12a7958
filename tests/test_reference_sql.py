"""Every report with reference SQL equals that SQL run by DuckDB.

Runs on the smallest sample and on the sample with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import compare
import pytest

from pillarscore.plans import reports
from pillarscore.plans.reference_sql import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return compare.duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return compare.duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_sample(spark, small_dir, duck_small, name):
    df = getattr(reports, name)(spark, small_dir)
    assert compare.diff(df, duck_small, ORACLE_SQL[name]) is None


@pytest.mark.parametrize("name", NAMES)
def test_odd_sample(spark, odd_dir, duck_odd, name):
    df = getattr(reports, name)(spark, odd_dir)
    assert compare.diff(df, duck_odd, ORACLE_SQL[name]) is None
