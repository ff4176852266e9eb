"""K-means over all rows, with multiple initializations to avoid poor local optima.

Spark's k-means|| is run to convergence from several seeds. The lowest-cost result is kept, and any
empty clusters are reinitialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.session import map_concurrently

NUM_INITIALIZATIONS = 4

# Center movement within this tolerance is only rounding error. There is no iteration limit.
_CONVERGENCE_TOLERANCE = 1e-12
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class Clusters:
    """A converged k-means model that assigns each row to the nearest centroid in ``means``."""

    columns: Sequence[str]
    means: np.ndarray

    def cluster(self) -> Column:
        """Return each row's zero-based cluster index."""
        return _nearest_center(self.columns, self.means)["cluster"]

    def distance(self) -> Column:
        """Return the Euclidean distance from each row to its cluster's centroid."""
        return F.sqrt(_nearest_center(self.columns, self.means)["distance"])


def k_means(
    df: DataFrame, columns: Sequence[str], k: int, num_inits: int = NUM_INITIALIZATIONS
) -> Clusters:
    """Fit ``k`` clusters on standardized columns, or fewer if there are fewer distinct points."""
    points = df.select(array_to_vector(F.array(*columns)).alias("features"))
    if k == 1 or points.isEmpty():
        return Clusters(columns, np.zeros((1, len(columns))))

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=k, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=_UNLIMITED
        ).fit(points)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    _, centers = min(map_concurrently(df.sparkSession, fit_with_seed, range(num_inits)))
    clusters = _run_lloyd_iterations(df, Clusters(columns, np.array(centers)))
    while len(clusters.means) < k:
        # Duplicate points can leave initialization short of centers. Add one at the farthest row.
        distances = df.select(*columns, clusters.distance().alias("gap"))
        *point, max_distance = distances.orderBy(F.desc("gap"), *columns).first()
        if max_distance <= _CONVERGENCE_TOLERANCE**0.5:
            break
        clusters = _run_lloyd_iterations(
            df, Clusters(columns, np.vstack([clusters.means, point]))
        )
    return clusters


def _run_lloyd_iterations(df: DataFrame, clusters: Clusters) -> Clusters:
    """Run Lloyd's algorithm to convergence, dropping empty clusters."""
    while True:
        grouped = df.groupBy(clusters.cluster()).agg(
            F.array(*map(F.avg, clusters.columns))
        )
        means = np.array([mean for _, mean in sorted(grouped.collect())])
        if len(means) == len(clusters.means) and np.allclose(
            means, clusters.means, 1e-10, 1e-10
        ):
            return clusters
        clusters = Clusters(clusters.columns, means)


def _nearest_center(columns: Sequence[str], centers: np.ndarray) -> Column:
    def build_squared_distance_sql(center: np.ndarray) -> str:
        offsets = [
            f"({name} - {float(value)!r}D)" for name, value in zip(columns, center)
        ]
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    distance_structs = ", ".join(
        f"struct({build_squared_distance_sql(center)} AS distance, {index} AS cluster)"
        for index, center in enumerate(centers)
    )
    return F.expr(f"array_min(array({distance_structs}))")
