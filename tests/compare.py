"""Test helpers for comparing results against reference SQL queries and expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    # Sort by non-float columns first so that rounding errors cannot change the row order.
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    sort_keys = [
        (name, "ascending")
        for name in columns
        if not pa.types.is_nested(actual.schema.field(name).type)
    ]
    rows = (
        (table if ordered else table.sort_by(sort_keys)).select(columns).to_pylist()
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*rows):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows. Extra keys are ignored; missing keys count as null."""
    table = actual.toArrow()
    assert_same_table(table, pa.Table.from_pylist(expected, table.schema))
