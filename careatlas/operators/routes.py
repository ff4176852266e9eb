"""Multi-source shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.kernels import shared_routes, tile_routes
from careatlas.operators.tiles import PartitionedTiles, Tiles
from careatlas.sources.scratch import materialize

_ROUTE_SCHEMA = "search STRING, node STRING, distance BIGINT, source STRING"


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nearest ``source`` and its ``distance`` for each ``search`` and reachable ``node``.

    ``sources`` has distinct ``search`` and ``node`` pairs. All searches share ``edges``, which has
    ``low``, ``high`` and a positive integer ``length``. Ties are broken by the smallest source.

    Shortest paths to shared nodes are computed first, then each tile resolves its interior nodes.
    Searches run in parallel when there are more cores than the tiles need.
    """
    tiles = Tiles.of(edges.withColumn("layer", F.lit("")))
    source_routes = sources.selectExpr(
        "search", "node", "0L AS distance", "node AS source"
    )
    seeds = tiles.place(source_routes.withColumn("layer", F.lit("")))
    seeds = seeds.select("layer", "tile", *source_routes.columns)
    searches = sorted(sources.agg(F.collect_set("search")).first()[0])
    with tiles.held(tiles.shared_members, searches) as partitioned_tiles:
        if tiles.is_split:
            seeds = materialize(seeds)
            converged_routes = _join_routes_to_tiles(
                _propagate_shared_routes(tiles, partitioned_tiles, seeds), tiles
            )
            seeds = seeds.union(converged_routes.select(seeds.columns))
        routes = partitioned_tiles.visit(seeds, tile_routes, _ROUTE_SCHEMA).where(
            "distance > 0"
        )
        routes = routes.select(source_routes.columns)
        return source_routes.union(
            materialize(routes.distinct()) if tiles.is_split else routes
        )


def _propagate_shared_routes(
    tiles: Tiles, partitioned_tiles: PartitionedTiles, updates: DataFrame
) -> DataFrame:
    """Compute shortest paths to shared nodes by propagating updates until convergence.

    Each iteration sends only the newly improved routes, and only to the other tiles that contain
    their nodes. Tiles that receive no updates are skipped.
    """
    best_routes = None
    while True:
        candidates = partitioned_tiles.visit(
            updates, shared_routes, _ROUTE_SCHEMA
        ).selectExpr(
            "search",
            "node",
            "struct(distance, source, true AS is_new, tile AS finder) AS route",
        )
        if best_routes is not None:
            prev_route = F.col("route").withField("is_new", F.lit(False))
            candidates = candidates.union(best_routes.withColumn("route", prev_route))
        best_routes = materialize(
            candidates.groupBy("search", "node").agg(F.min("route").alias("route"))
        )
        improved_routes = best_routes.where("route.is_new")
        if improved_routes.isEmpty():
            return best_routes
        updates = _join_routes_to_tiles(improved_routes, tiles).where("tile <> finder")


def _join_routes_to_tiles(routes: DataFrame, tiles: Tiles) -> DataFrame:
    return routes.select("search", "node", "route.*").join(tiles.shared_members, "node")
