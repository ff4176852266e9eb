"""Small helpers for shaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def computed_once(frame: DataFrame, *columns: str) -> DataFrame:
    """Ensure expensive columns are evaluated once per row, regardless of downstream operations.

    Spark inlines a projection into every pushed-down filter, and defers it into the loop of a later
    explode or join. A generator blocks both optimizations, so the columns are passed through one.
    """
    other_cols = [name for name in frame.columns if name not in columns]
    return frame.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")
