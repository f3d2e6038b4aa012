"""Every job that has reference SQL returns exactly the reference rows, on
the small sample and on the table copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from tests import compare
from tidewater import jobs
from tidewater.plans import oracle

NAMES = sorted(oracle.all_sql())


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, sample_dir, odd_dir):
    return sample_dir if request.param == "sample" else odd_dir


@pytest.fixture(scope="module")
def duck(folder):
    con = compare.duckdb_for(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, duck, name):
    expected_cols, expected = compare.duck_rows(duck, oracle.all_sql()[name])
    actual_cols, actual = compare.spark_rows(getattr(jobs, name)(spark, folder))
    assert actual_cols == expected_cols
    assert actual == expected, compare.diff(expected, actual)
