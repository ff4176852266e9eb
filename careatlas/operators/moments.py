"""Single-pass computation of means and covariances.

These are sufficient statistics for least squares and PCA, and their size depends only on the
number of columns. Fitted models are applied in Spark as native column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions with a relative variance below this threshold are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance matrix of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Moments]) -> Moments:
        """Merge per-group moments into the moments of the combined rows."""
        count = sum(group.count for group in groups)
        mean = sum(group.count * group.mean for group in groups) / count
        scatter = sum(
            group.count
            * (group.covariance + np.outer(group.mean - mean, group.mean - mean))
            for group in groups
        )
        return cls(count, mean, scatter / count)

    @property
    def scale(self) -> np.ndarray:
        """The inverse standard deviations; 0 for columns that are constant up to rounding error."""
        stddev = np.sqrt(np.diag(self.covariance))
        has_variance = stddev > COLLINEARITY_TOLERANCE * np.abs(self.mean)
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, computed as the covariance of the standardized columns."""
        return self.covariance * np.outer(self.scale, self.scale)

    def standardized(self, columns: Sequence[str]) -> list[Column]:
        """Return a z-score expression for each column. Constant columns map to 0."""
        return [
            weighted_sum([name], [scale], [mean])
            for name, scale, mean in zip(columns, self.scale, self.mean)
        ]

    def least_squares(self) -> LinearFit:
        """Regress the last column on the others. Collinear and constant columns are supported."""
        correlation = self.correlation
        target_stddev = np.sqrt(self.covariance[-1, -1])
        inverse = np.linalg.pinv(
            correlation[:-1, :-1], COLLINEARITY_TOLERANCE, hermitian=True
        )
        weights = inverse @ correlation[:-1, -1]
        return LinearFit(
            slopes=weights * self.scale[:-1] * target_stddev,
            center=self.mean[:-1],
            level=float(self.mean[-1]),
            variance_explained=float(weights @ correlation[:-1, -1]),
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: ``level + slopes @ (features - center)``."""

    slopes: np.ndarray
    center: np.ndarray
    level: float
    variance_explained: float

    def at(self, features: np.ndarray) -> float:
        """Return the prediction for a single feature vector."""
        return self.level + float(self.slopes @ (features - self.center))

    def column(self, feature_cols: Sequence[str]) -> Column:
        """Return a column expression that computes the prediction for each row."""
        return weighted_sum(feature_cols, self.slopes, self.center) + self.level


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of non-null columns for each group.

    Results are collected to the driver, so the groups must have low, bounded cardinality.
    """
    pairs = combinations_with_replacement(columns, 2)
    summaries = df.groupBy(*group_cols).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"array({', '.join(f'avg({name})' for name in columns)}) AS means"),
        F.expr(
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances"
        ),
    )
    upper_indices = np.triu_indices(len(columns))
    moments_by_group = {}
    for *key, count, means, covariances in summaries.where("row_count > 0").collect():
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        moments_by_group[tuple(key)] = Moments(count, np.array(means), covariance)
    return moments_by_group


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns over all rows, returning zeros for empty input."""
    num_cols = len(columns)
    empty_moments = Moments(0, np.zeros(num_cols), np.zeros((num_cols, num_cols)))
    return compute_group_moments(df, columns, []).get((), empty_moments)


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], center: Sequence[float]
) -> Column:
    """Return an expression for the sum of ``weight * (column - center)``."""
    terms = zip(columns, map(float, weights), map(float, center))
    return F.expr(
        " + ".join(f"{weight!r}D * ({name} - {c!r}D)" for name, weight, c in terms)
    )


def select_by_group(
    group_col: str, columns: Mapping[object, Column], data_type: str = "double"
) -> Column:
    """Select the expression mapped to each row's group, or null if the group has no mapping."""
    cases = [F.when(F.col(group_col) == key, column) for key, column in columns.items()]
    return F.coalesce(*cases, F.lit(None).cast(data_type))
