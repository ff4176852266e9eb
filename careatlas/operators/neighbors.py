"""Approximate nearest neighbor search for low-dimensional data.

Points are sorted along a Z-order curve, which largely preserves locality, and searched within
blocks of consecutive points. Block size is bounded even for clustered or duplicate points. Using
several curves on rotated axes recovers neighbors that one curve splits across a block boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.kernels import find_block_neighbors, compute_z_order_positions
from careatlas.operators.scans import OrderedGroups, Scan
from careatlas.session import shuffle_partitions

NUM_CURVES = 6
BLOCK_POINTS = 1024
SEED = 1

_BLOCK_KEYS = ("space", "curve", "block")
_NEIGHBORS_SCHEMA = (
    "space STRING, node STRING, found ARRAY<STRUCT<distance DOUBLE, neighbor STRING>>"
)


def find_nearest_neighbors(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbors for each ``space`` and ``node``.

    ``points`` has ``space``, ``node`` and ``point``, an array of standardized coordinates. Each
    output row has a ``neighbor``, its ``rank`` and the exact ``distance``. Spaces are searched
    independently, and the search is exact for a space that fits in one block.
    """
    rng = np.random.default_rng(SEED)
    rotations = np.linalg.qr(rng.normal(size=(NUM_CURVES, dimensions, dimensions)))[0]

    @F.arrow_udf("array<bigint>")
    def z_order_udf(coordinates: pa.Array) -> pa.Array:
        return compute_z_order_positions(coordinates, rotations)

    def search_block(block: pa.Table) -> pa.Table:
        return find_block_neighbors(block, k)

    indexed_points = points.select(
        "space",
        "node",
        "point",
        F.posexplode_outer(z_order_udf("point")).alias("curve", "position"),
    )
    top_k_sql = (
        f"slice(array_distinct(sort_array(flatten(collect_list(found)))), 1, {k})"
    )
    return (
        OrderedGroups.of(indexed_points, ["space", "curve"], ["position", "node"])
        .scan(place=Scan("sum", "1", "before"), points=Scan("sum", "1", "all"))
        .rows()
        .selectExpr(
            "space",
            "curve",
            f"place * ceil(points / {BLOCK_POINTS}) DIV points AS block",
            "node",
            "point",
        )
        .repartition(shuffle_partitions(points.sparkSession), *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(search_block, _NEIGHBORS_SCHEMA)
        .groupBy("space", "node")
        .agg(F.expr(top_k_sql).alias("best"))
        .selectExpr("space", "node", "posexplode(best) AS (index, found)")
        .selectExpr(
            "space", "node", "found.neighbor", "index + 1 AS rank", "found.distance"
        )
    )
