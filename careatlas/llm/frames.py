"""Shared DataFrame helpers for corpus operators: row keys, temporary columns and scalable joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.operators.joins import null_safe_join
from careatlas.session import rows_per_task

# Broadcast threshold, as the number of small values allowed per row of a task's row budget.
BROADCAST_VALUES_PER_ROW = 5
# One salt per bit of a long, so a group's salts can be aggregated into a fixed-size bitmask.
NUM_SALTS = 64


def row_key(id_column: str = "doc_id") -> Column:
    """Build a key that distinguishes texts with null or duplicate ids; duplicate rows share it."""
    return F.struct(id_column, F.xxhash64("text").alias("text_hash"))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column, **fields: str) -> DataFrame:
    """Add fields of a struct as columns: ``column_name="field_name"``."""
    temp_name = get_unused_column_name(df, "_struct")
    field_cols = {name: F.col(temp_name)[field] for name, field in fields.items()}
    return df.withColumn(temp_name, struct_col).withColumns(field_cols).drop(temp_name)


def broadcast_if_small(df: DataFrame, sizing_df: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the cell count is within the threshold, assuming small values.

    The size is measured on ``sizing_df``, a materialized table at least as large as ``df``, or on
    ``df`` itself by default.
    """
    sizing_df = df if sizing_df is None else sizing_df
    threshold = BROADCAST_VALUES_PER_ROW * rows_per_task(df.sparkSession)
    return (
        F.broadcast(df)
        if sizing_df.count() * len(sizing_df.columns) <= threshold
        else df
    )


def salt(spread_by: str, num_salts: Column | int = NUM_SALTS) -> Column:
    """Hash a column that varies within a group into a salt that is deterministic across retries."""
    return F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this never shuffles a whole group to one task. Rows are partially aggregated
    before the shuffle, along with a bitmask of their salts. The aggregates are then replicated to
    just those salts, so skewed groups are split without a separate pass to detect them. Adaptive
    query execution can split a salt further.
    """
    salted_df = df.withColumn("salt", salt(spread_by))
    salts_expr = (
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts_in_use, bit) = 1)"
    )
    aggregates_df = (
        salted_df.groupBy(key)
        .agg(
            F.expr("bit_or(shiftleft(1L, salt)) AS salts_in_use"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .where(having)
        .withColumn("salt", F.explode(F.expr(salts_expr)))
        .drop("salts_in_use")
    )
    return null_safe_join(salted_df, aggregates_df, [key, "salt"], "inner").drop("salt")


def replicate_for_salts(
    salted_df: DataFrame, other_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Replicate each row of ``other_df`` once per ``salt`` that its join key has in ``salted_df``.

    Joining on key and salt then matches the unsalted join, with skewed keys spread across tasks.
    ``salted_df`` should already be materialized.
    """
    return other_df.join(
        salted_df.select(*join_keys, "salt").distinct(), list(join_keys)
    )
