"""Compare a job's output with its reference SQL, run by DuckDB on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skillpanel.definitions import with_cleaned_input_views
from skillpanel.sources.tables import SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement with the folder's input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_cleaned_views(folder: str, sql: str) -> list[tuple]:
    """Query the cleaned views of a folder's tables and return the rows as tuples."""
    table = run_sql(folder, with_cleaned_input_views(sql))
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys, rounded_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            rounded_keys[name] = column.cast(pa.float32(), safe=False)
        elif pa.types.is_nested(column.type):
            exact_keys[name] = pa.array(map(repr, column.to_pylist()), pa.string())
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; doubles match to nine digits."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not pa.types.is_nested(actual_col.type):
            assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name
