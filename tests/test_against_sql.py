"""Each job against an independent DuckDB statement of the same rule, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from tests import catalog

from .compare import check

PAIRS = catalog.SQL_CHECKED


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, sf001, name):
    job, sql = PAIRS[name]
    problem = check(job(spark, sf001), sf001, sql)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = PAIRS[name]
    problem = check(job(spark, odd), odd, sql)
    assert not problem, problem
