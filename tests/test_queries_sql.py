"""Every named query against its DuckDB statement, on the smallest tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys in every column
the queries read, so tie-breaking, NULL grouping and blank handling are
exercised on real shapes.
"""

from __future__ import annotations

import pytest

from hirelens.plans import duckdb_statements, queries
from tests.compare import diff, duckdb_over, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

NAMES = sorted(duckdb_statements.STATEMENTS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, folder, name):
    got = rows_of_spark(getattr(queries, name)(spark, folder))
    want = rows_of_sql(duckdb_over(folder), duckdb_statements.STATEMENTS[name])
    assert diff(got, want) == ""


def test_every_statement_names_a_query():
    for name in NAMES:
        assert callable(getattr(queries, name))
