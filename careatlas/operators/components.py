"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.kernels import tile_components
from careatlas.operators.tiles import NODE_KEYS, TILE_KEYS, Tiles
from careatlas.sources.scratch import materialize

_LABEL_SCHEMA = "layer STRING, node STRING, component STRING"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``layer`` and ``node`` in the edges (``low``, ``high``).

    A component is labeled by its smallest node. Each tile contracts its local components to single
    nodes. A node shared between tiles links its local labels, and those links form a much smaller
    graph that is solved recursively. The number of passes therefore depends on the size of the
    graph, not its diameter.
    """
    tiles = Tiles.of(edges)
    local_labels = tiles.edges.groupBy(TILE_KEYS).applyInArrow(
        tile_components, _LABEL_SCHEMA
    )
    if not tiles.is_split:
        return local_labels
    local_labels = materialize(
        local_labels.withColumn(
            "low", F.min("component").over(Window.partitionBy(NODE_KEYS))
        )
    )
    contracted_edges = local_labels.where("low < component").selectExpr(
        "layer", "low", "component AS high"
    )
    merged_labels = connected_components(contracted_edges.distinct()).toDF(
        "layer", "low", "merged"
    )
    return (
        local_labels.select(*NODE_KEYS, "low")
        .distinct()
        .join(merged_labels, ["layer", "low"], "left")
        .selectExpr(*NODE_KEYS, "coalesce(merged, low) AS component")
    )
