"""Every job that ships a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from demandcast.plans import reference_sql, reference_sql_names
from tests.compare import assert_frames_match
from tests.conftest import duck
from tests.jobs import find_job

# Column tolerances: sums of many doubles may differ in the last bits.
REL = 1e-7


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_statement(spark, sf001, name):
    actual = find_job(name)(spark, sf001).toPandas()
    expected = duck(sf001).sql(reference_sql(name)).df()
    assert list(actual.columns) == list(expected.columns)
    assert_frames_match(actual, expected, rel=REL, abs_tol=1e-7)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    actual = find_job(name)(spark, odd).toPandas()
    expected = duck(odd).sql(reference_sql(name)).df()
    assert_frames_match(actual, expected, rel=REL, abs_tol=1e-7)
