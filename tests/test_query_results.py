"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

from quayline.queries.catalog import all_queries, all_statements
from tests.support import query_duckdb, assert_tables_equal, parametrize_query_runs

STATEMENTS = all_statements()


@parametrize_query_runs(*STATEMENTS)
def test_query_matches_reference_sql(run):
    expected = query_duckdb(run.data_dir, STATEMENTS[run.name])
    assert_tables_equal(run.result, expected)
    if run.data_dir.name.startswith("awkward"):
        assert (
            expected.num_rows
        ), "the awkward tables should give every query something to find"


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
