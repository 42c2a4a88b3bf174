"""Compare tables as multisets of rows, tolerating differences caused by floating-point summation order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulseloom.queries.definitions import build_definition_sql
from pulseloom.sources.schemas import SCHEMAS


def run_sql(data_dir: str | Path, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``. ``overrides`` replace tables of the same name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name, table in overrides.items():
            conn.register(name, table)
        for name in SCHEMAS.keys() - overrides.keys():
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def run_reference_query(
    data_dir: str | Path, name: str, **overrides: pa.Table
) -> pa.Table:
    return run_sql(data_dir, build_definition_sql(name), **overrides)


def _get_column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 7, "half_up") if len(column) else column
        elif pa.types.is_list(column.type):
            exact_keys[name] = pa.array(map(str, column.to_pylist()), pa.string())
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, order and types, and the same rows in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
