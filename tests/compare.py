"""Table comparison helpers that ignore row order and compare floats with a 1e-9 tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom import crosscheck


def query_duckdb(table_name: str, data_dir: str) -> pa.Table:
    """Compute the named table in DuckDB from the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(crosscheck.build_statement(table_name)).arrow())


def column(df: DataFrame, name: str, order_by: str = "date") -> list:
    """Collect one column of a small DataFrame, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _sort_rows(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().to_pylist() == expected.is_null().to_pylist(), name
    if pa.types.is_list(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name
