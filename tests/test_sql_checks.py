"""Every job with a DuckDB statement returns exactly the rows of that
statement, on the small tables and on the copy with odd rows (NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from sentinela.jobs import JOBS
from sentinela.plans import sql_checks

from compare import assert_same, duck

SQL = sql_checks.check_sql()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.fixture(scope="module")
def connections(small, odd):
    return {small: duck(small), odd: duck(odd)}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, connections, small, odd, name, which):
    data_dir = small if which == "small" else odd
    assert_same(JOBS[name](spark, data_dir), connections[data_dir], SQL[name])
