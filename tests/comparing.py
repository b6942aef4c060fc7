"""Helpers for comparing a job's output with the result of its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationcast.jobs import sql


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "6GB"}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, sql.statement(name))


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if _is_exact_type(actual.type):
        np.testing.assert_array_equal(
            actual.to_numpy(), expected.to_numpy(), err_msg=name
        )
    else:
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=tolerance,
            err_msg=name,
        )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: not _is_exact_type(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)
