"""Helpers for comparing tables regardless of row order and running the reference SQL."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from curbgrid import reference_sql


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


@cache
def by_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    return database(data_dir).sql(reference_sql.build_statement(name)).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same rows in any order, with a relative ``tolerance`` for doubles."""
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    diffs = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(_values_match(a, b, tolerance) for a, b in zip(*pair, strict=True))
    ]
    assert (len(actual_rows), diffs[:3]) == (
        len(expected_rows),
        [],
    ), f"{len(actual_rows)}, {len(expected_rows)}, {diffs[:3]}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-4)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b
