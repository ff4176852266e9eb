"""Exact top-k search by inner product, as a Voronoi kNN join (Lu et al., 2012).

1. Assign each query and candidate to the cell of its nearest pivot.
2. Use per-cell statistics to bound the distance from any query to its k-th best candidate.
3. Group nearby query cells, and replicate each candidate only to the groups whose bounds
   contain it.
4. Search each group exactly, in blocks of bounded size, and merge the per-block results.

The bounds prune well only when the vectors are clustered. Otherwise every group needs every
candidate, and the search degrades to a blocked full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from careatlas.llm.kernels import voronoi
from careatlas.operators.frames import create_small_dataframe
from careatlas.session import rows_per_task, shuffle_partitions, run_concurrently
from careatlas.sources.scratch import materialize_all

RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
MAX_PIVOTS = 1024
QUERIES_PER_GROUP = 4096

# A block's capacity in vector components is this factor times the rows per task.
_COMPONENTS_PER_ROW = 8
# Added to every bound as a generous margin for floating-point error.
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Routes:
    """Queries labeled with their ``group``, and candidates replicated to each group needing them."""

    queries: DataFrame
    candidates: DataFrame
    dimensions: int


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of floor(scale * x) for each component x of ``embedding``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    queries_per_group: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Shorter vectors are treated as zero-padded. Rows with a null id,
    vector or component are dropped, and duplicate ids keep only the smallest vector. The result is
    empty if either input is. Raises ``OverflowError`` if scores might not fit in 64 bits.
    """
    spark = queries.sparkSession
    routes = route_candidates(queries, candidates, k, queries_per_group)
    if routes is None:
        return create_small_dataframe(spark, [], RESULT_SCHEMA)

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        """Hash each row to one block of its group and replicate it across the other side's blocks."""
        replicated = df.select(
            "group",
            F.pmod(F.xxhash64("vec_id"), F.col(f"{block_col}s"))
            .cast("int")
            .alias(block_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
            "vec_id",
            "vector",
        )
        tile_keys = ("group", "query_block", "block")
        return replicated.repartition(shuffle_partitions(spark), *tile_keys).groupBy(
            *tile_keys
        )

    search = partial(voronoi.best_in_block, k=k, dimensions=routes.dimensions)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(routes.queries, "query_block", "block")
        .cogroup(group_by_tile(routes.candidates, "block", "query_block"))
        .applyInArrow(
            lambda query_block, candidate_block: search(query_block, candidate_block),
            "query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def route_candidates(
    queries: DataFrame, candidates: DataFrame, k: int, queries_per_group: int
) -> Routes | None:
    """Group queries and route each group the candidates it may need; None if an input is empty."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries, candidates = materialize_all(
        _filter_valid_vectors(queries), _filter_valid_vectors(candidates)
    )
    query_stats, candidate_stats = run_concurrently(
        spark,
        _compute_vector_stats(queries).first,
        _compute_vector_stats(candidates).first,
    )
    if not query_stats.vectors or not candidate_stats.vectors:
        return None
    if query_stats.radius * candidate_stats.radius >= 2.0**63:
        raise OverflowError("the inner products of these vectors may not fit 64 bits")

    sphere = voronoi.SphereProjection(
        max(query_stats.dimensions, candidate_stats.dimensions, 1),
        candidate_stats.radius,
    )
    num_pivots = min(MAX_PIVOTS, math.isqrt(candidate_stats.vectors))
    sampled_vectors = (
        candidates.orderBy(F.xxhash64("vec_id")).limit(num_pivots).toArrow()["vector"]
    )
    pivots = np.unique(sphere.points(sampled_vectors, as_queries=False), axis=0)

    def assign_cells(df: DataFrame, as_queries: bool) -> DataFrame:
        schema = "cell INT, distance DOUBLE"
        nearest_pivot = _map_pivot_distances(
            voronoi.nearest_pivots, schema, sphere, pivots, as_queries
        )
        return df.withColumn("place", nearest_pivot).select(
            "vec_id", "vector", "place.*"
        )

    queries, candidate_cells = materialize_all(
        assign_cells(queries, True),
        assign_cells(candidates, False).select("cell", "distance"),
    )
    # Use k + 1 because a query may itself be among the candidates.
    query_counts, search_radii, reachable_counts = _compute_cell_bounds(
        queries, candidate_cells, pivots, k + 1
    )
    groups = _group_cells(pivots, query_counts, queries_per_group)

    rows_per_block = max(
        1, _COMPONENTS_PER_ROW * rows_per_task(spark) // sphere.dimensions
    )
    grids = [
        (
            group,
            math.ceil(query_counts[groups == group].sum() / queries_per_group),
            math.ceil(
                reachable_counts[groups == group].max(axis=0).sum() / rows_per_block
            ),
        )
        for group in range(groups.max() + 1)
    ]
    schema = "group INT, query_blocks INT, blocks INT"
    cells = [(cell, *grids[group]) for cell, group in enumerate(groups) if group >= 0]
    find_groups = partial(voronoi.groups_in_reach, reach=search_radii, groups=groups)
    replicated_candidates = candidates.withColumn(
        "group",
        F.explode(
            _map_pivot_distances(find_groups, "ARRAY<INT>", sphere, pivots, False)
        ),
    )
    return Routes(
        queries.join(
            F.broadcast(create_small_dataframe(spark, cells, f"cell INT, {schema}")),
            "cell",
        ),
        replicated_candidates.join(
            F.broadcast(create_small_dataframe(spark, grids, schema)), "group"
        ),
        sphere.dimensions,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
        )
        .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _compute_vector_stats(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "count(*) AS vectors",
        "max(size(vector)) AS dimensions",
        "sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))) AS radius",
    )


def _map_pivot_distances(
    map_fn: Callable[[np.ndarray], pa.Array],
    schema: str,
    sphere: voronoi.SphereProjection,
    pivots: np.ndarray,
    as_queries: bool,
) -> Column:
    """Apply ``map_fn`` to each vector's distances to all pivots."""
    chunk_size = max(1, voronoi.MAX_MATRIX_ELEMENTS // max(pivots.shape))

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                points = sphere.points(batch[start : start + chunk_size], as_queries)
                yield map_fn(voronoi.compute_pivot_distances(points, pivots))

    return F.arrow_udf(transform_batches, schema)("vector")


def _compute_cell_bounds(
    queries: DataFrame, candidates: DataFrame, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's query count, search radius, and the candidate counts of cells in range.

    A cell's queries lie within radius r of its pivot. If ``k`` candidates lie within d of the
    pivot, each query has that many within d + r, and so needs none beyond d + 2r of the pivot.
    """

    def collect_cell_stats(df: DataFrame) -> np.ndarray:
        stats = np.zeros((2, len(pivots)))
        for cell, *cell_stats in (
            df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            stats[:, cell] = cell_stats
        return stats

    distance_rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    (query_counts, query_radii), (candidate_counts, candidate_radii), closest = (
        run_concurrently(
            queries.sparkSession,
            lambda: collect_cell_stats(queries),
            lambda: collect_cell_stats(candidates),
            candidates.withColumn("number", distance_rank)
            .where(F.col("number") <= k)
            .toArrow,
        )
    )
    pivot_distances = voronoi.compute_pivot_distances(pivots, pivots)
    cells = closest["cell"].to_numpy()
    offsets = closest["distance"].to_numpy()
    search_radii = np.full(len(pivots), np.inf)
    if len(cells) >= k:
        kth_bounds = [
            np.partition(row[cells] + offsets, k - 1)[k - 1] for row in pivot_distances
        ]
        search_radii = kth_bounds + 2 * query_radii + _DISTANCE_TOLERANCE
    return (
        query_counts,
        search_radii,
        np.where(
            pivot_distances - candidate_radii <= search_radii[:, None],
            candidate_counts,
            0,
        ),
    )


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each cell's group id, or -1 for cells without queries.

    Repeatedly groups the unassigned cell that has the most queries with its nearest neighbors.
    """
    groups = np.full(len(pivots), -1)
    while len(unassigned := np.flatnonzero((query_counts > 0) & (groups < 0))):
        seed = unassigned[query_counts[unassigned].argmax()]
        nearest = unassigned[
            np.argsort(
                voronoi.compute_pivot_distances(pivots[[seed]], pivots[unassigned])[0]
            )
        ]
        num_cells = max(
            1, np.searchsorted(np.cumsum(query_counts[nearest]), capacity, "right")
        )
        groups[nearest[:num_cells]] = groups.max() + 1
    return groups
