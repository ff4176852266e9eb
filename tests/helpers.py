"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.warehouse.panel import PANEL_COLUMNS, PANEL_SCHEMA, with_supply
from careatlas.statements import load_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query against the Parquet tables in ``data_dir``."""
    return run_sql(load_statement(name), data_dir)


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the named reference query in columns, types and rows."""
    assert_same_table(result.toArrow(), run_reference_sql(name, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    # Row-by-row comparison is slow and only needed to tolerate floating-point rounding errors.
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(
            *(zip(*table.to_pydict().values()) for table in (actual, expected))
        )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within tolerance."""

    def sort_key(row: tuple) -> tuple:
        exact_key = repr([0.0 if isinstance(value, float) else value for value in row])
        return exact_key, [round(value, 6) for value in row if isinstance(value, float)]

    def is_close(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if a != e and not all(map(is_close, a, e))
    ]
    assert not mismatches[:3], mismatches[:3]
    assert len(actual) == len(expected), (len(actual), len(expected))


def make_panel(spark: SparkSession, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Build a panel DataFrame from partial rows; the release defaults to 2024-2025."""
    rows_with_defaults = ({"release_year": "2024-2025", **row} for row in rows)
    values = [[row.get(name) for name in PANEL_COLUMNS] for row in rows_with_defaults]
    return with_supply(create_small_dataframe(spark, values, PANEL_SCHEMA))


def physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts row evaluations."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def record_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(record_read, "boolean").asNondeterministic()()), read_counter
