"""Every job that has an SQL statement of its result returns the same rows as that statement."""

from __future__ import annotations

import pytest

from paysplit.expected_sql import expected_sql
from paysplit.plans import jobs
from tests.rowcompare import assert_same_rows

STATEMENTS = expected_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, STATEMENTS[name])
