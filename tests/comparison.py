"""Compare result tables, ignoring row order, floating-point error and JSON formatting."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(column: str, value):
    if isinstance(value, str) and (column.endswith("_json") or column == "json_data"):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_value(*cell) for cell in row.items()] for row in table.to_pylist()
    ]
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        cells = zip(actual.column_names, actual_row, expected_row)
        mismatches = [cell for cell in cells if not _values_match(*cell[1:])]
        assert (
            not mismatches
        ), f"(column, found, expected) {mismatches} in row {actual_row[:3]}"
