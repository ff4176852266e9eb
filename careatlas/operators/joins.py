"""Equi-joins that handle skewed keys on either side.

All joins are null-safe: null keys match each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.operators.frames import union_by_name
from careatlas.session import broadcast_threshold, rows_per_task, shuffle_partitions
from careatlas.sources.scratch import materialize, materialize_all

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class JoinResult:
    """A joined DataFrame and the row counts collected to detect skew."""

    rows: DataFrame
    input_rows: tuple[int, ...]
    output_rows: int
    most_per_key: int


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def with_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join group-level aggregates onto ``rows`` without shuffling them.

    ``summary`` is broadcast, so the keys must have low, bounded cardinality: releases, two-digit
    state codes, measure names. Use ``lookup_join`` for anything that scales with the county count.
    """
    return null_safe_join(rows, F.broadcast(summary), keys, "left")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None = None,
    split_by: str | None = None,
    most_per_key: int | None = None,
) -> DataFrame:
    """Left-join a lookup table, choosing the join strategy from its estimated size.

    The lookup is broadcast if it is within the session's broadcast threshold. Otherwise the join
    falls back to ``balanced_join``, which receives ``key_counts``.

    ``split_by`` names a key of low, bounded cardinality that partitions the lookup. The smallest
    partitions that together fit the threshold are broadcast, and only the rest are shuffled.

    ``most_per_key`` is an upper bound on the number of ``rows`` per key. If it rules out skew,
    ``rows`` is not recomputed to count its keys.
    """
    max_bytes = broadcast_threshold(rows.sparkSession)
    sizes = _estimate_size_bytes(lookup, split_by)
    if sum(sizes.values()) <= max_bytes:
        return null_safe_join(rows, F.broadcast(lookup), keys, "left")
    if most_per_key is not None:
        max_fanout = lookup.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
        if most_per_key * max_fanout <= rows_per_task(rows.sparkSession):
            return null_safe_join(rows, lookup, keys, "left")
    small_parts = [
        part
        for part, total in zip(sizes, accumulate(sizes.values()))
        if total <= max_bytes
    ]
    if not small_parts:
        return balanced_join([rows, lookup], keys, "left", key_counts).rows
    is_small = F.col(split_by).isin(small_parts).eqNullSafe(True)
    broadcast_joined = null_safe_join(
        rows.where(is_small), F.broadcast(lookup.where(is_small)), keys, "left"
    )
    key_counts = None if key_counts is None else key_counts.where(~is_small)
    shuffle_result = balanced_join(
        [rows.where(~is_small), lookup.where(~is_small)], keys, "left", key_counts
    )
    return broadcast_joined.unionByName(shuffle_result.rows)


def matching_rows(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a lookup table by running ``lookup_join`` and dropping unmatched rows."""
    flagged_lookup = lookup.withColumn("_listed", F.lit(True))
    return lookup_join(rows, flagged_lookup, keys).where("_listed").drop("_listed")


def balanced_join(
    frames: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame | None = None,
    next_key: Column | None = None,
) -> JoinResult:
    """Join DataFrames in order (``left`` or ``full``), spreading skewed keys across tasks.

    Adaptive query execution cannot split a skewed full join, the right side of a left join, or a
    key with few input rows but high fan-out. Rows are therefore counted per key first, using
    partial aggregation. Only keys whose output is too large for one task are salted, and skewed
    keys that occur on just one side are not shuffled at all.

    Precomputed counts can be passed as ``key_counts``: one row per key, with a ``rows_<n>`` column
    for each DataFrame, numbered from 0.

    The result's ``most_per_key`` is the maximum number of output rows per key, or per value of
    ``next_key`` if provided. ``next_key`` is the downstream join key, as an expression of ``keys``.
    """
    count_cols = [f"rows_{side}" for side in range(len(frames))]
    max_rows = rows_per_task(frames[0].sparkSession)
    if key_counts is None:
        key_counts = (
            union_by_name(
                df.selectExpr(*keys, f"{side} AS _side")
                for side, df in enumerate(frames)
            )
            .groupBy(*keys)
            .agg(
                *[
                    F.expr(f"count_if(_side = {side}) AS {c}")
                    for side, c in enumerate(count_cols)
                ]
            )
        )
    output_count = F.expr(" * ".join(f"greatest({name}, 1)" for name in count_cols))
    key_counts = key_counts.where("true" if how == "full" else "rows_0 > 0").withColumn(
        "output", output_count
    )
    aggs = [
        F.max("largest").alias("largest"),
        *[F.sum(c).alias(c) for c in ("output", *count_cols)],
    ]
    key_stats = key_counts.withColumn("largest", F.col("output"))
    if next_key is not None:
        key_stats = key_stats.groupBy(next_key).agg(*aggs)
    most_per_key, max_key_output, output_rows, *input_rows = (
        value or 0 for value in key_stats.agg(F.max("output"), *aggs).first()
    )

    def join_unsalted(dfs: Sequence[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: null_safe_join(left, right, keys, how), dfs)

    if max_key_output <= max_rows:
        return JoinResult(
            join_unsalted(frames), tuple(input_rows), output_rows, most_per_key
        )

    # Each side gets (row count ** exponent) salt buckets, for about ``max_rows`` rows per grid cell.
    exponent = f"ln(output / {max_rows}) / ln(output)"
    bucket_counts = ", ".join(
        f"int(ceil(pow(greatest({name}, 1), {exponent})))" for name in count_cols
    )
    skewed_keys = materialize(
        key_counts.where(f"output > {max_rows}").selectExpr(
            *keys,
            f"array({bucket_counts}) AS _pieces",
            f"{' + '.join(f'int({name} > 0)' for name in count_cols)} > 1 AS _matches",
        )
    )
    unmatched_keys, matched_keys = (
        skewed_keys.where(F.col("_matches") == m).drop("_matches")
        for m in (False, True)
    )
    parts = [
        join_unsalted(
            [null_safe_join(df, skewed_keys, keys, "left_anti") for df in frames]
        )
    ]
    if not unmatched_keys.isEmpty():
        parts += [
            null_safe_join(df, unmatched_keys, keys, "left_semi") for df in frames
        ]
    if not matched_keys.isEmpty():
        skewed_dfs = [null_safe_join(df, matched_keys, keys, "inner") for df in frames]
        parts.append(_grid_join(materialize_all(*skewed_dfs), keys, how))
    return JoinResult(
        union_by_name(parts), tuple(input_rows), output_rows, most_per_key
    )


def _grid_join(frames: Sequence[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Run a salted join on a grid with one salt axis per DataFrame.

    ``_pieces`` holds each key's bucket count per axis. A row is assigned one bucket on its own axis
    and replicated along the others, so every combination of rows is joined in exactly one cell.
    """
    sides = range(len(frames))
    salt_cols = [f"_axis_{side}" for side in sides]
    # Fix the partition count, because small input partitions can produce large outputs.
    num_partitions = shuffle_partitions(frames[0].sparkSession)

    def salt_side(current_side: int) -> DataFrame:
        df = frames[current_side]
        # Salt by row ID so that exact duplicates are spread out too. The inputs are materialized
        # files, so a retried task assigns each row to the same cell.
        salted = df.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))
        for side, salt_col in enumerate(salt_cols):
            num_buckets = f"_pieces[{side}]"
            bucket = f"int(pmod(_salt, {num_buckets}))"
            all_buckets = f"explode(sequence(0, {num_buckets} - 1))"
            salted = salted.withColumn(
                salt_col, F.expr(bucket if side == current_side else all_buckets)
            )
        return (
            salted.select(
                F.struct(*keys, *salt_cols, "_pieces").alias("_cell"),
                F.lit(True).alias(f"_found_{current_side}"),
                *[name for name in df.columns if name not in (*keys, "_pieces")],
            )
            .repartition(num_partitions, "_cell")
            .hint("merge")
        )

    joined = reduce(
        lambda left, right: left.join(right, "_cell", how), map(salt_side, sides)
    )
    # A side with multiple buckets has rows for the key, so drop non-matches from its empty buckets.
    is_valid = " AND ".join(f"(_found_{s} OR _cell._pieces[{s}] = 1)" for s in sides)
    columns = dict.fromkeys(
        name for df in frames for name in df.drop("_pieces").columns
    )
    return joined.where(is_valid).select(
        [f"_cell.{c}" if c in keys else c for c in columns]
    )


def _estimate_size_bytes(df: DataFrame, split_by: str | None) -> dict[object, int]:
    """Estimate bytes per ``split_by`` value, smallest first, or ``{None: total}`` if it is None."""
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_size = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), F.lit(fixed_bytes)
    )
    if split_by is None:
        return {None: df.agg(F.sum(row_size)).first()[0] or 0}
    sizes = df.groupBy(split_by).agg(F.sum(row_size)).collect()
    return dict(sorted(sizes, key=lambda row: row[1]))
