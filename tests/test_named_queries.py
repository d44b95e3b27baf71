"""Tests for every named query against Python and SQL references, using edge-case, realistic and empty tables."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache

import duckdb
import pytest

from boughline.plans import named_queries
from boughline.plans.sql import statements
from boughline.scratch import scratch_scope
from boughline.sources.tables import SCHEMAS, table_path
from tests.columns import EXPECTED_SCHEMAS
from tests.naive import CHECKS, EXPECTED
from tests.naive.tables import Tables
from tests.support import assert_rows_equal, collect_rows, run_ahead

QUERIES = named_queries()
STATEMENTS = statements()
DATASETS = ("odd", "sample", "empty")


@pytest.fixture(scope="module")
def query_rows(request, spark, data_dirs):
    def run_query(name, data):
        with scratch_scope(spark):
            result = QUERIES[name](spark, data_dirs[data])
            assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[name]
            return collect_rows(result)

    with run_ahead(request, run_query, "name", "data") as get_result:
        yield get_result


@pytest.fixture(scope="module")
def tables(data_dirs):
    return cache(lambda data: Tables(data_dirs[data]))


def test_every_query_has_exactly_one_python_reference():
    assert sorted([*EXPECTED, *CHECKS]) == sorted(QUERIES)


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("data", DATASETS)
def test_query_matches_python_reference(query_rows, tables, name, data):
    assert_rows_equal(query_rows(name, data), EXPECTED[name](tables(data)))


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("data", DATASETS)
def test_estimates_and_models_are_within_bounds(query_rows, tables, name, data):
    CHECKS[name](tables(data), query_rows(name, data))


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample"])
def test_query_matches_sql_reference(query_rows, data_dirs, name, data):
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dirs[data], table)}'"
        )
    expected = [
        [
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in conn.sql(STATEMENTS[name]).fetchall()
    ]
    assert expected
    assert_rows_equal(query_rows(name, data), expected)
