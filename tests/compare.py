"""Helpers for comparing query results against reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultlens.schemas import TABLE_SCHEMAS
from faultlens.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance, as summation order can vary."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for name in left.column_names:
        if (mismatches := np.flatnonzero(~_values_match(left[name], right[name]))).size:
            row = [mismatches[0]]
            raise AssertionError(
                f"{name} differs: {left.take(row).to_pylist()} != {right.take(row).to_pylist()}"
            )


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns, with doubles last so that rounding errors do not affect the order."""
    sortable = pa.table(
        [_stringify_list_column(column) for column in table.columns],
        names=table.column_names,
    )
    fields = sorted(sortable.schema, key=lambda field: pa.types.is_float64(field.type))
    return sortable.sort_by([(field.name, "ascending") for field in fields])


def _stringify_list_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    return (
        pc.binary_join(column.cast(pa.list_(pa.string())), ",")
        if pa.types.is_list(column.type)
        else column
    )


def _values_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
