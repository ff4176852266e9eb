"""Exact ranks, medians and percentiles without collecting a group's values in one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.operators.joins import lookup_join
from careatlas.operators.scans import with_running_totals
from careatlas.sources.scratch import materialize


def cumulative_distribution(
    rows: DataFrame, group_cols: Sequence[str], value: str, /, **weights: str
) -> DataFrame:
    """Compute a column's cumulative distribution: one row per group and distinct non-null value.

    ``rows`` counts the rows with that value, ``rows_before`` those with a lower value and
    ``rows_total`` all rows in the group. Each additional weight, given as a SQL aggregate, gets the
    same three columns. Equal values are aggregated before the shuffle, however frequent they are.
    """
    weights = {"rows": "count(*)", **weights}
    histogram = (
        rows.where(f"{value} IS NOT NULL")
        .groupBy(*group_cols, value)
        .agg(*[F.expr(f"{aggregate} AS {name}") for name, aggregate in weights.items()])
    )
    return with_running_totals(histogram, group_cols, [value], list(weights))


def with_distribution(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    split_by: str | None = None,
    **weights: str,
) -> DataFrame:
    """Join each row with a non-null value to that value's ``cumulative_distribution`` columns.

    The rows are not shuffled if the distribution is small; otherwise frequent values are salted.
    The strategy is chosen per value of ``split_by``, a group column with a few fixed values.
    """
    distribution = materialize(
        cumulative_distribution(rows, group_cols, value, **weights)
    )
    join_keys = [*group_cols, value]
    # Reuse the distribution's per-value row counts, unless a weight has overridden that column.
    row_counts = distribution.selectExpr(*join_keys, "rows AS rows_0", "1 AS rows_1")
    key_counts = None if "rows" in weights else row_counts
    return lookup_join(
        rows.where(f"{value} IS NOT NULL"),
        distribution,
        join_keys,
        key_counts,
        split_by,
    )


def median(value: str) -> Column:
    """Aggregate a ``cumulative_distribution`` to its middle value, or the mean of the middle two."""
    twice_cumulative_rows = "2 * (rows_before + rows)"
    return F.expr(f"""
        (min({value}) FILTER (WHERE {twice_cumulative_rows} >= rows_total)
         + min({value}) FILTER (WHERE {twice_cumulative_rows} > rows_total)) / 2""")


def weighted_percentile(value: str, weight: str, percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to a weighted percentile.

    The result is the lowest value whose cumulative weight reaches ``percent`` of the total.
    """
    meets_threshold = (
        f"100 * ({weight}_before + {weight}) >= {percent} * {weight}_total"
    )
    return F.expr(f"min({value}) FILTER (WHERE {meets_threshold})")


def compute_group_medians(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group with the ``median`` and ``value_count`` of its non-null values."""
    return (
        cumulative_distribution(rows, group_cols, value)
        .groupBy(*group_cols)
        .agg(median(value).alias("median"), F.sum("rows").alias("value_count"))
    )
