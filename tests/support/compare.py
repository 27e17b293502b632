"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.support.tables import SCHEMAS
from topicloom.sources.literal import create_literal_df


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) of a DataFrame as sorted tuples."""
    return sort_rows(df.select(*columns or "*").collect())


def evaluate_expression(spark, column_fn, values, value_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_literal_df(spark, f"value {value_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(df["value"])).collect()]


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def run_sql(statement, folder):
    """Run a DuckDB statement against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(statement).arrow())


def assert_matches_sql(df, statement, folder):
    """Assert that column names, types and rows match the DuckDB result.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _column_types(table):
    def normalize_type(data_type):
        return [data_type.value_type] if pa.types.is_list(data_type) else data_type

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    return sort_rows(zip(*table.to_pydict().values()))


def _sort_key(value):
    return value is not None, round(value, 6) if isinstance(value, float) else value


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
