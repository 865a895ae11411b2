"""Every job that has a SQL statement returns the same rows as the statement."""

import pytest

from adrank import jobs, sqlspec
from compare import canonical, duckdb_rows
from conftest import TABLES, data_dir

NAMES = sqlspec.available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    got = getattr(jobs, name)(spark, tables).collect()
    expected = duckdb_rows(tables, TABLES, sqlspec.statement(name))
    assert canonical(got) == canonical(expected)


def test_every_statement_has_a_job():
    assert all(callable(getattr(jobs, n, None)) for n in NAMES)
