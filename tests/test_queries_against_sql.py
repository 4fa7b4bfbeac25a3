"""Every query with a SQL equivalent matches it on sample, edge-case and empty datasets."""

import pytest

from holdfast.plans.catalog import QUERIES
from holdfast.runtime import run_concurrently
from tests.sql_comparison import assert_same_rows, run_sql, get_sql_statements

STATEMENTS = get_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    def assert_matches_sql(data_dir):
        try:
            assert_same_rows(
                QUERIES[name](spark, data_dir).toArrow(),
                run_sql(STATEMENTS[name], data_dir),
            )
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, assert_matches_sql, [small_dir, odd_dir, empty_dir])
