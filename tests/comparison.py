"""Comparing a query's result with that of a DuckDB statement over the same tables."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_sample_dir(scale: str) -> str:
    """The folder of sample tables at one scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement with each table of the folder as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(statement))


def _row_counts(table: pa.Table) -> Counter:
    def comparable(value):
        return float(f"{value:.11g}") if isinstance(value, float) else value

    columns = [map(comparable, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns, strict=True))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> int:
    """Require the same columns, types and rows, in any order. Returns the number of rows."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    got = _row_counts(actual)
    wanted = _row_counts(expected)
    unexpected = list(got - wanted)
    missing = list(wanted - got)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"
    return actual.num_rows
