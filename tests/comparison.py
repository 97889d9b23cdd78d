"""Helpers for comparing Spark results with the reference SQL and with each other."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.reference_sql import ReferenceSql
from carestrata.sources.feed import SCHEMAS

# Parsing dominates DuckDB's runtime, so these tables are materialized once per feed directory.
_SHARED_TABLES = ("any_record", "parsed_text", "file_record")


class ReferenceSqlRunner:
    """Runs the reference SQL against one feed directory."""

    def __init__(self, data_dir: str, statements: ReferenceSql | None = None):
        self.statements = statements or ReferenceSql()
        self.connection = duckdb.connect()
        for table in SCHEMAS:
            self.connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                table
            )
        for index, table in enumerate(_SHARED_TABLES):
            statement = self.statements.statement(
                table, existing=_SHARED_TABLES[:index]
            )
            self.connection.execute(f"CREATE TABLE {table} AS {statement}")

    def __getitem__(self, name: str) -> pa.Table:
        return self.connection.sql(
            self.statements.statement(name, existing=_SHARED_TABLES)
        ).to_arrow_table()

    def over_files(self, name: str) -> pa.Table:
        """Run the named query with all records sourced from the bundle files."""
        return self.connection.sql(
            self.statements.statement(name, _SHARED_TABLES, over_files=True)
        ).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        [
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in column.to_pylist()
        ]
        for column in table.columns
    )
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows using a null-safe sort key."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            repr(cell + 0.0 if type(cell) is float else cell) for cell in row
        ],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared exactly."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row, f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).partition("[")[0]) for column in table.schema
    ]
