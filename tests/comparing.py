"""Helpers for comparing Spark results with DuckDB query results or other Spark results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civiclake.definitions import with_shared_ctes

TABLES = (
    "request_lake",
    "request_archive",
    "request_feed",
    "api_pages",
    "ingest_log",
    "ingest_checkpoint",
)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def select(data_dir: Path | str, query: str) -> list[dict]:
    """Run a query that may reference the shared CTEs and return its rows as dicts."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pylist()


def _to_sortable(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Convert nested values to strings, since Arrow cannot sort by nested types."""
    return (
        pa.array(map(repr, column.to_pylist()), pa.string())
        if pa.types.is_nested(column.type)
        else column
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = pa.table(
        [_to_sortable(column) for column in table.columns], table.column_names
    )
    sorted_table = table.take(
        pc.sort_indices(sort_keys, [(field.name, "ascending") for field in sort_fields])
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"row {actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
