"""Detect schema drift across the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe, union_by_name
from careatlas.sources.tables import read_raw_tables


class _ColumnLayout(NamedTuple):
    position: int | None = None
    data_type: str | None = None


def compare_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report position, data type, null count and drift per table for every column in any table.

    The tables can be unioned by position only if every ``drift`` is ``none``.
    """
    schemas = {
        table: {
            name: _ColumnLayout(i, dtype)
            for i, (name, dtype) in enumerate(df.dtypes, start=1)
        }
        for table, df in tables.items()
    }
    metadata_rows = []
    for column in dict.fromkeys(name for schema in schemas.values() for name in schema):
        layouts = [schema.get(column, _ColumnLayout()) for schema in schemas.values()]
        metadata_rows += [
            (t, column, *layout, _classify_drift(layouts))
            for t, layout in zip(schemas, layouts)
        ]
    column_metadata = create_small_dataframe(
        next(iter(tables.values())).sparkSession,
        metadata_rows,
        "table_name STRING, column_name STRING, column_position INT, data_type STRING, "
        "drift STRING",
    )
    null_counts = union_by_name(_count_nulls(table, df) for table, df in tables.items())
    return column_metadata.join(
        null_counts, ["table_name", "column_position"], "left"
    ).select(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        "null_rows",
        "drift",
    )


def _classify_drift(layouts: Sequence[_ColumnLayout]) -> str:
    if _ColumnLayout() in layouts:
        return "missing"
    if len({layout.data_type for layout in layouts}) > 1:
        return "retyped"
    return "moved" if len(set(layouts)) > 1 else "none"


def _count_nulls(table: str, df: DataFrame) -> DataFrame:
    names = [f"column_{index}" for index in range(len(df.columns))]
    count_exprs = ", ".join(f"count(*) - count({name})" for name in names)
    return (
        df.toDF(*names)
        .selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr("posexplode(counts) AS (index, null_rows)")
        .selectExpr("index + 1 AS column_position", "null_rows")
        .withColumn("table_name", F.lit(table))
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, type changes and position changes across the raw tables."""
    return compare_schemas(read_raw_tables(spark, data_dir))
