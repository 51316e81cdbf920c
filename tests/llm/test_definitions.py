"""Tests comparing SQL-expressible corpus queries with their reference SQL definitions."""

import duckdb
import pytest

from squadbook import definitions
from squadbook.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize("query", [queries.benchmark_leaks, queries.near_duplicates])
def test_query_matches_sql_definition(spark, small_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(definitions.sql(query.__name__))
        actual = query(spark, small_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())
