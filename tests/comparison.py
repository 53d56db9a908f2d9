"""Compare query results against DuckDB, ignoring row order and allowing a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list of {_normalize_type(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type).split("[")[0]
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns first, so rounding errors cannot misalign the compared rows."""
    exact_keys = [
        table[f.name]
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    rounded_keys = [
        np.round(table[f.name].to_numpy() * np.pi, 5)
        for f in table.schema
        if pa.types.is_floating(f.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate([*exact_keys, *rounded_keys])
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-9,
                err_msg=name,
            )
        else:
            pairs = zip(
                actual_col.cast(expected_col.type).to_pylist(), expected_col.to_pylist()
            )
            assert not (mismatches := [pair for pair in pairs if pair[0] != pair[1]]), (
                name,
                mismatches[:5],
            )
