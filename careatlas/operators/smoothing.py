"""Laplacian smoothing over a graph, which also imputes missing node values.

A node's smoothed value is the average of its observed value and the mean of its neighbors, or just
that mean if its value is missing. Multiplying these equations by the node degree gives a symmetric
linear system, ``weight * value - sum of neighbors' values = load``. With the shared nodes fixed,
each tile can solve its interior independently, so the global conjugate gradient solver runs only on
the shared nodes (the Schur complement). Each iteration shuffles only those nodes, while edges and
observed values stay in their partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.kernels import shared_pulls, tile_balance
from careatlas.operators.tiles import NODE_KEYS, PartitionedTiles, Tiles
from careatlas.sources.scratch import materialize

TOLERANCE = 1e-10

# Added to values while solving, so that 0 identifies nodes with no path to an observed value.
_VALUE_OFFSET = 1.0
_PULL_SCHEMA = "node STRING, pull DOUBLE"

# Aggregates that each iteration needs for its step size, next direction and convergence check.
_STEP_AGGREGATES = {
    "energy": "sum(residual * residual / weight)",
    "curvature": "sum(direction * effect)",
    "overlap": "sum(residual * effect / weight)",
    "effect_energy": "sum(effect * effect / weight)",
    "error": f"max(abs(residual) / weight / greatest(value, {_VALUE_OFFSET}))",
}


def smooth_over_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``smoothed`` column with each node's value smoothed over the graph.

    ``nodes`` has one row per ``layer`` and ``node``, with a non-negative or null ``value``.
    Isolated nodes keep their value, and nodes with no path to an observed value stay null.
    """
    tiles = Tiles.of(edges)
    anchors = tiles.place(
        nodes.selectExpr(*NODE_KEYS, f"value + {_VALUE_OFFSET} AS anchor")
    )
    with tiles.held(anchors) as partitioned_tiles:
        shared_values = create_small_dataframe(
            nodes.sparkSession, [], "layer STRING, tile INT, node STRING, value DOUBLE"
        )
        if not tiles.shared_members.isEmpty():
            shared_values = _solve_shared_nodes(
                partitioned_tiles, anchors.where("tile_count > 1")
            )
        tile_values = partitioned_tiles.visit(
            shared_values, tile_balance, "node STRING, value DOUBLE", everywhere=True
        )
        solution = materialize(
            tile_values.where(f"value > {_VALUE_OFFSET} / 2")
            .groupBy(NODE_KEYS)
            .agg((F.max("value") - _VALUE_OFFSET).alias("smoothed"))
        )
    return nodes.join(solution, NODE_KEYS, "left").withColumn(
        "smoothed", F.coalesce("smoothed", "value")
    )


def _solve_shared_nodes(
    partitioned_tiles: PartitionedTiles, shared_nodes: DataFrame
) -> DataFrame:
    """Solve for each shared node's ``value``, returning one row per node and tile."""

    def replicate_to_tiles(state: DataFrame, column: str) -> DataFrame:
        return state.selectExpr(
            *NODE_KEYS, "explode(tiles) AS tile", f"{column} AS value"
        )

    def with_neighbor_sum(
        state: DataFrame, column: str, include_load: bool
    ) -> DataFrame:
        partial_sums = partitioned_tiles.visit(
            replicate_to_tiles(state, column),
            partial(shared_pulls, include_load),
            _PULL_SCHEMA,
        )
        return state.join(
            partial_sums.groupBy(NODE_KEYS).agg(F.sum("pull").alias("pull")), NODE_KEYS
        )

    state = materialize(
        shared_nodes.groupBy(*NODE_KEYS, "anchor", "degree")
        .agg(F.collect_list("tile").alias("tiles"))
        .withColumn("value", F.lit(0.0))
    )
    state = materialize(
        with_neighbor_sum(state, "value", include_load=True).selectExpr(
            *(*NODE_KEYS, "tiles", "value"),
            "double(degree) * if(anchor IS NULL, 1, 2) AS weight",
            "degree * coalesce(anchor, 0) + pull AS residual",
            "residual / weight AS direction",
        )
    )
    while True:
        state_with_sums = with_neighbor_sum(state, "direction", include_load=False)
        matvec_sql = "weight * direction - pull AS effect"
        state = materialize(state_with_sums.selectExpr(*state.columns, matvec_sql))
        step_stats = state.selectExpr(*_STEP_AGGREGATES.values()).first()
        r_dot_z, curvature, z_dot_matvec, matvec_sq_norm, error = step_stats
        if not error > TOLERANCE:
            return replicate_to_tiles(state, "value")
        alpha = r_dot_z / curvature
        beta = max(0, 1 - alpha * (2 * z_dot_matvec - alpha * matvec_sq_norm) / r_dot_z)
        residual = F.col("residual") - alpha * F.col("effect")
        state = state.withColumns(
            {
                "value": F.col("value") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("weight") + beta * F.col("direction"),
            }
        ).drop("effect")
