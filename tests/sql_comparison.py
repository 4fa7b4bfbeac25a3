"""Compare a Spark result with the result of a DuckDB SQL query over the same tables."""

import importlib
import importlib.util
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from holdfast.plans.catalog import QUERIES


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements keyed by query name, skipping queries with no SQL equivalent."""
    statements = {}
    for name, query in QUERIES.items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name) and hasattr(
            importlib.import_module(module_name), name.upper()
        ):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper()
            )
    return statements


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"
