"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.frames import with_group_aggregates
from careatlas.sources.scratch import materialize


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewire edges (``low`` < ``high``) until each ``high`` links only to its component's root.

    The root is the minimum node and has no row of its own. Paths converge in a number of iterations
    logarithmic in their length, and no iteration collects all of a node's neighbors in one task.
    """
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    endpoints_df = edges_df.selectExpr(
        "low", "high", "explode(array(low, high)) AS node"
    )
    return (
        with_group_aggregates(endpoints_df, "node", "high", least=F.min("low"))
        .where("node = low")
        .selectExpr("least AS low", "high")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    return (
        with_group_aggregates(edges_df, "high", "low", least=F.min("low"))
        .selectExpr("least AS low", "if(low = least, high, low) AS high")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, low, false, high, true) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("inner")
    )
    return nodes_df.where(F.col("inner")).count() == 0
