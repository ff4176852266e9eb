"""Running sums, minima and maxima over ordered groups of any size.

A window function processes each group in a single task. Here, groups too large for one task are
range-partitioned into slices. Each slice is scanned independently and then combined with the
aggregates of the other slices, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.operators.joins import null_safe_join
from careatlas.session import rows_per_task, shuffle_partitions
from careatlas.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window aggregate over the preceding rows, the following rows, or all rows of a group.

    For an empty window frame, a sum is 0 and a minimum or maximum is null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    span: Literal["before", "after", "all"]

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Return the scan as a standard window expression."""
        # Spark recomputes a frame of following rows for every row; reversing the sort is linear.
        direction = "DESC" if self.span == "after" else "ASC"
        # Using the same ordering lets "all" scans share a window buffer with "before" scans.
        frame_end = "UNBOUNDED FOLLOWING" if self.span == "all" else "1 PRECEDING"
        window = f"PARTITION BY {', '.join(partition_cols)}"
        window += f" ORDER BY {', '.join(f'{name} {direction}' for name in order_cols)}"
        window += f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        agg_sql = f"{self.function}({self.value}) OVER ({window})"
        return F.expr(f"coalesce({agg_sql}, 0)" if self.function == "sum" else agg_sql)

    def corrected(self, local_col: str, carry_col: str) -> Column:
        """Combine the scan within a slice with the same scan over the per-slice aggregates."""
        if self.span == "all":
            return F.col(carry_col)
        if self.function == "sum":
            return F.col(local_col) + F.col(carry_col)
        return (F.greatest if self.function == "max" else F.least)(local_col, carry_col)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned for scans. The ``order`` columns must be a unique key within each group."""

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        skip_size_check: bool = False,
    ) -> OrderedGroups:
        """Materialize the input and range-partition any groups that are too large for one task.

        If every group is known to fit in a task, set ``skip_size_check`` to avoid materializing
        and counting the rows.
        """
        if skip_size_check:
            return cls(group_cols, order_cols, df, None)
        df = materialize(df)
        max_rows = rows_per_task(df.sparkSession)
        large_groups = df.groupBy(*group_cols).count().where(f"count > {max_rows}")
        if df.count() <= max_rows or large_groups.isEmpty():
            return cls(group_cols, order_cols, df, None)
        large_groups = materialize(large_groups)
        # Range boundaries are sampled, so materialize the slices to keep them stable.
        sliced = materialize(
            null_safe_join(df, large_groups, group_cols, "left_semi")
            .repartitionByRange(
                shuffle_partitions(df.sparkSession), *group_cols, *order_cols
            )
            .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        return cls(
            group_cols,
            order_cols,
            null_safe_join(df, large_groups, group_cols, "left_anti"),
            sliced,
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan."""
        unsliced = self.whole.withColumns(
            {name: scan.over(self.group, self.order) for name, scan in scans.items()}
        )
        sliced = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, whole=unsliced, sliced=sliced)

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows before the next scan."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the scan columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = [*self.group, _SLICE_COLUMN]
        carry_cols = {name: f"_carried_{name}" for name in scans}
        # One row per group and slice, bounded by the number of shuffle partitions plus large groups.
        summaries = (
            self.sliced.groupBy(*slice_keys)
            .agg(
                *[
                    F.expr(f"{s.function}({s.value}) AS {name}")
                    for name, s in scans.items()
                ]
            )
            .select(
                *slice_keys,
                *[
                    replace(scan, value=name)
                    .over(self.group, [_SLICE_COLUMN])
                    .alias(carry_cols[name])
                    for name, scan in scans.items()
                ],
            )
        )
        num_slices = shuffle_partitions(self.sliced.sparkSession)
        repartitioned = self.sliced.repartitionById(num_slices, _SLICE_COLUMN)
        local_scans = repartitioned.withColumns(
            {n: s.over(slice_keys, self.order) for n, s in scans.items()}
        )
        return (
            null_safe_join(local_scans, F.broadcast(summaries), slice_keys, "inner")
            .withColumns(
                {name: s.corrected(name, carry_cols[name]) for name, s in scans.items()}
            )
            .drop(*carry_cols.values())
        )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before`` (sum of preceding rows) and ``<name>_total`` for each value column."""
    scans = {}
    for name in value_cols:
        scans[f"{name}_before"] = Scan("sum", name, "before")
        scans[f"{name}_total"] = Scan("sum", name, "all")
    return OrderedGroups.of(df, group_cols, order_cols).scan(**scans).rows()
