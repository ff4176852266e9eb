"""Partition undirected graphs into tiles (subgraphs of bounded size).

Edge-level message passing requires one shuffle per hop. Processing a whole tile within a task
means that messages are only needed for nodes shared between tiles.

A graph consists of independent layers, such as one per release or state, and each tile belongs to
a single layer. A layer that is too large for one tile is range-partitioned by edge. This
co-locates nodes with similar names, such as the counties of a state, and spreads the edges of
high-degree nodes across several tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.kernels import TileKernel, visit_tiles
from careatlas.session import rows_per_task, shuffle_partitions
from careatlas.sources.scratch import materialize

NODE_KEYS = ["layer", "node"]
TILE_KEYS = ["layer", "tile"]
_LANE_KEYS = [*TILE_KEYS, "task"]

# An edge takes only two array entries, so a task can process more edges than regular rows.
EDGES_PER_ROW = 5


@dataclass(frozen=True)
class Tiles:
    """Distinct edges with columns ``layer``, ``tile`` and string node IDs ``low`` < ``high``."""

    edges: DataFrame
    is_split: bool
    tasks: int

    @classmethod
    def of(cls, edges: DataFrame) -> Tiles:
        """Partition the edges into tiles, deriving the number of tiles from the edge count."""
        edges = materialize(edges)
        max_tile_edges = EDGES_PER_ROW * rows_per_task(edges.sparkSession)
        layer_sizes = edges.groupBy("layer").count()
        max_layer_edges, total_edges, num_layers = layer_sizes.agg(
            F.max("count"), F.sum("count"), F.count("*")
        ).first()
        if (max_layer_edges or 0) <= max_tile_edges:
            return cls(
                edges.withColumn("tile", F.lit(0)), is_split=False, tasks=num_layers + 1
            )
        num_tiles = math.ceil(total_edges / max_tile_edges)
        partitioned_edges = edges.repartitionByRange(num_tiles, "layer", "high", "low")
        tiled_edges = materialize(
            partitioned_edges.withColumn("tile", F.spark_partition_id())
        )
        return cls(
            tiled_edges,
            is_split=True,
            tasks=min(num_tiles, shuffle_partitions(edges.sparkSession)),
        )

    @cached_property
    def members(self) -> DataFrame:
        """One row per tile and ``node``, with the node's total ``degree`` and ``tile_count``."""
        node_window = Window.partitionBy(NODE_KEYS)
        return materialize(
            self.edges.selectExpr(*TILE_KEYS, "explode(array(low, high)) AS node")
            .groupBy(*TILE_KEYS, "node")
            .count()
            .select(
                *TILE_KEYS,
                "node",
                F.sum("count").over(node_window).alias("degree"),
                F.count("*").over(node_window).alias("tile_count"),
            )
        )

    @property
    def shared_members(self) -> DataFrame:
        """One row per tile and ``node``, for nodes that belong to more than one tile."""
        if self.is_split:
            return self.members.where("tile_count > 1").select(*TILE_KEYS, "node")
        return create_small_dataframe(
            self.edges.sparkSession, [], "layer STRING, tile INT, node STRING"
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``tile`` containing its node, and add ``tile_count``."""
        if self.is_split:
            return df.join(self.members, NODE_KEYS)
        return df.withColumns({"tile": F.lit(0), "tile_count": F.lit(1)})

    @contextmanager
    def held(
        self, members: DataFrame, searches: Sequence[str] = ()
    ) -> Iterator[PartitionedTiles]:
        """Co-partition each tile's edges and assigned ``members`` for reuse in a ``with`` block.

        Split graphs are shuffled once and cached with their lineage, so partitions can be
        recomputed after executor loss. A message's ``search`` may name one of the independent
        ``searches``. If there are fewer tiles than cores, each tile is then replicated across
        several tasks and the searches are distributed among them.
        """
        num_cores = self.edges.sparkSession.sparkContext.defaultParallelism
        active_tasks = self.tasks if self.is_split else 1
        num_lanes = max(1, min(len(searches), math.ceil(num_cores / active_tasks)))
        lanes = Lanes(num_lanes, max(self.tasks, active_tasks * num_lanes), searches)
        lane_members = lanes.copied(members, "members").hint("shuffle_hash")
        tiles_df = lanes.copied(self.edges, "edges").join(
            lane_members, _LANE_KEYS, "left"
        )
        if self.is_split:
            tiles_df.persist().count()
        try:
            yield PartitionedTiles(tiles_df, lanes)
        finally:
            tiles_df.unpersist()


@dataclass(frozen=True)
class PartitionedTiles:
    """One row per tile and lane, pre-partitioned so that only incoming messages are shuffled."""

    rows: DataFrame
    lanes: Lanes

    def visit(
        self,
        messages: DataFrame,
        kernel: TileKernel,
        schema: str,
        everywhere: bool = False,
    ) -> DataFrame:
        """Run a kernel on tiles with messages, or on all tiles if ``everywhere`` is set.

        Output rows include the tile keys.
        """
        lane_messages = self.lanes.dealt(messages, "messages").hint("shuffle_hash")
        kernel_input = self.rows.join(
            lane_messages, _LANE_KEYS, "left" if everywhere else "inner"
        )
        return kernel_input.mapInArrow(
            partial(visit_tiles, kernel), f"layer STRING, tile INT, {schema}"
        )


@dataclass(frozen=True)
class Lanes:
    """Assignment of each tile's ``count`` replicas (lanes) to different ``tasks``.

    The ``searches`` are distributed round-robin across the lanes.
    """

    count: int
    tasks: int
    searches: Sequence[str]

    def copied(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replicate a tile's rows to all of its lanes, collected into one array per lane."""
        return self._bundled(df, output_col, F.explode(F.lit(list(range(self.count)))))

    def dealt(self, df: DataFrame, output_col: str) -> DataFrame:
        """Route a tile's rows to lanes by ``search``, collected into one array per lane."""
        if self.count == 1:
            return self.copied(df, output_col)
        search_position = F.array_position(F.lit(list(self.searches)), F.col("search"))
        return self._bundled(df, output_col, search_position % self.count)

    def _bundled(self, df: DataFrame, output_col: str, lane: Column) -> DataFrame:
        """Collect each lane's rows into an array whose length is bounded by the tile size."""
        collect_expr = F.collect_list(F.struct(*df.drop(*TILE_KEYS).columns)).alias(
            output_col
        )
        task_sql = (
            f"int(pmod(bigint(hash(layer)) + tile * {self.count} + lane, {self.tasks}))"
        )
        assigned_df = df.withColumn("lane", lane).withColumn("task", F.expr(task_sql))
        return (
            assigned_df.repartitionById(self.tasks, "task")
            .groupBy(_LANE_KEYS)
            .agg(collect_expr)
        )
