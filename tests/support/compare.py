"""Compare Spark results against reference SQL run by DuckDB over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.queries import sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    # Run single-threaded so the expected results are deterministic.
    connection = duckdb.connect(config={"threads": 1})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(statement))


def query_reference_sql(
    name: str, data_dir: str, query: str = "SELECT * FROM stated"
) -> list[tuple]:
    """Run `query` with the named library SQL statement available as the CTE `stated`, and return the rows."""
    result = run_sql(f"WITH stated AS ({sql.statement(name)}) {query}", data_dir)
    return list(zip(*[column.to_pylist() for column in result.columns]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows (including duplicates) match, ignoring row order.

    Floating-point values are compared with a relative and absolute tolerance of 1e-9.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sorted(actual), _sorted(expected)
    assert actual.schema.types == expected.schema.types
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        index = int(matches.argmin())
        assert (
            matches.all()
        ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _sorted(table: pa.Table) -> pa.Table:
    sortable_columns = [
        (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_nested(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(sortable_columns, names=table.column_names)
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
