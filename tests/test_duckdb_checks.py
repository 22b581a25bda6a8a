"""Every analysis with a DuckDB check query returns exactly the rows DuckDB computes.

The comparison is on multisets of rows with exact decimals, on the sf0.01 warehouse and
on the small odd warehouse (NULL keys, repeated rows, case and space variants).
"""

from __future__ import annotations

import os

import pytest

from fraudlens import jobs
from fraudlens.plans import check_sql, check_sql_names

from tests.conftest import assert_same_rows, data_root, duck_over, sf_dir

NAMES = check_sql_names()


@pytest.fixture(scope="module")
def duck_sf():
    return duck_over(sf_dir("0.01"))


@pytest.fixture(scope="module")
def duck_odd_root():
    return duck_over(os.path.join(data_root(), "odd"))


def _job(name):
    return getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sf001(spark, duck_sf, name):
    df = _job(name)(spark, sf_dir("0.01"))
    n = assert_same_rows(df, duck_sf, check_sql(name))
    assert n > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_odd(spark, duck_odd_root, name):
    df = _job(name)(spark, os.path.join(data_root(), "odd"))
    assert_same_rows(df, duck_odd_root, check_sql(name))
