"""County models on population and need: peer search, clustering, PCA and supply regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.clustering import k_means
from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.moments import (
    select_by_group,
    compute_group_moments,
    compute_moments,
    weighted_sum,
)
from careatlas.operators.neighbors import find_nearest_neighbors
from careatlas.plans.models.fitted import FitResult
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, RELEASE

NEED_FEATURES = [
    "pct_below_poverty",
    "pct_uninsured_under65",
    "unemployment_rate",
    "median_household_income",
    "senior_share",
]
FEATURES = ["log_population", *NEED_FEATURES]


def build_county_profiles(panel: DataFrame) -> DataFrame:
    """Return populated counties with all six features, materialized for reuse in later passes."""
    return materialize(
        panel.where("population > 0")
        .withColumn("log_population", F.ln("population"))
        .withColumn("senior_share", F.try_divide("population_65plus", "population"))
        .select(*PANEL_KEY, "density", *FEATURES)
        .dropna()
    )


def find_peers(panel: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each county's nearest neighbors within a release and its density gap to each.

    Distance is measured on standardized features. The search is approximate; distances are exact.
    """
    profiles = build_county_profiles(panel)
    vectors_by_release = {
        release: F.array(*moments.standardized(FEATURES))
        for (release,), moments in compute_group_moments(
            profiles, FEATURES, [RELEASE]
        ).items()
    }
    county_vectors = profiles.select(
        F.col(RELEASE).alias("space"),
        F.col(COUNTY).alias("node"),
        select_by_group(RELEASE, vectors_by_release, "array<double>").alias("point"),
        "density",
    )
    peer_densities = county_vectors.selectExpr(
        "space", "node AS neighbor", "density AS peer_density"
    )
    return (
        find_nearest_neighbors(county_vectors, len(FEATURES), num_peers)
        .join(county_vectors.drop("point"), ["space", "node"])
        .join(peer_densities, ["space", "neighbor"])
        .selectExpr(
            f"node AS {COUNTY}",
            f"space AS {RELEASE}",
            "neighbor AS peer_fips_code",
            "rank AS peer_rank",
            "distance AS feature_distance",
            "density - peer_density AS density_gap",
        )
    )


def cluster_counties(panel: DataFrame, num_clusters: int = 5) -> FitResult:
    """Run k-means on all releases together, so that cluster IDs are comparable across releases.

    The summary contains each cluster's size and feature means in their original units.
    """
    profiles = build_county_profiles(panel)
    score_columns = [f"{name}_score" for name in FEATURES]
    standardized = profiles.withColumns(
        dict(
            zip(
                score_columns,
                compute_moments(profiles, FEATURES).standardized(FEATURES),
            )
        )
    )
    model = k_means(standardized, score_columns, num_clusters)
    clustered = standardized.withColumns(
        {"type_id": model.cluster() + 1, "center_distance": model.distance()}
    )
    summary = clustered.groupBy("type_id").agg(
        F.count("*").alias("counties"), *[F.avg(name).alias(name) for name in FEATURES]
    )
    return FitResult(
        clustered.select(*PANEL_KEY, "type_id", "center_distance"), summary
    )


def score_principal_components(panel: DataFrame) -> FitResult:
    """Score the counties on the first two principal components of the standardized need features.

    Each component's sign is chosen so that its largest-magnitude weight is positive. The summary
    contains the weights and each component's explained variance ratio.
    """
    profiles = build_county_profiles(panel)
    moments = compute_moments(profiles, NEED_FEATURES)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    scores, summary = [], []
    for name, index in (("first", -1), ("second", -2)):
        weights = eigenvectors[:, index] * np.sign(max(eigenvectors[:, index], key=abs))
        variance_share = (
            float(eigenvalues[index] / eigenvalues.sum())
            if eigenvalues.sum() > 0
            else 0.0
        )
        score = weighted_sum(NEED_FEATURES, weights * moments.scale, moments.mean)
        scores.append(score.alias(f"{name}_score"))
        summary += [
            (name, variance_share, *weight)
            for weight in zip(NEED_FEATURES, weights.tolist())
        ]
    schema = "component STRING, variance_share DOUBLE, feature STRING, weight DOUBLE"
    return FitResult(
        profiles.select(*PANEL_KEY, *scores),
        create_small_dataframe(panel.sparkSession, summary, schema),
    )


def fit_expected_supply(panel: DataFrame) -> FitResult:
    """Regress density on population and need per release, and compare actual to predicted density.

    The summary contains each release's coefficients and R-squared.
    """
    profiles = build_county_profiles(panel)
    fits = {
        release: moments.least_squares()
        for (release,), moments in compute_group_moments(
            profiles, [*FEATURES, "density"], [RELEASE]
        ).items()
    }
    expected = select_by_group(
        RELEASE, {release: fit.column(FEATURES) for release, fit in fits.items()}
    )
    counties = profiles.withColumn("expected_density", expected).selectExpr(
        *PANEL_KEY,
        "density",
        "expected_density",
        "CASE WHEN expected_density > 0 THEN density / expected_density END AS supply_ratio",
    )
    origin = np.zeros(len(FEATURES))
    summary = [
        (release, fit.variance_explained, *term)
        for release, fit in fits.items()
        for term in [("constant", fit.at(origin)), *zip(FEATURES, fit.slopes.tolist())]
    ]
    schema = (
        f"{RELEASE} STRING, variance_explained DOUBLE, term STRING, coefficient DOUBLE"
    )
    return FitResult(
        counties, create_small_dataframe(panel.sparkSession, summary, schema)
    )


def approx_peer_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's five most similar counties to benchmark its provider density."""
    return find_peers(read_figures(spark, data_dir))


def county_typology(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster counties into five types to compare similar counties and track type changes."""
    return cluster_counties(read_figures(spark, data_dir)).store_summary(
        output_dir, "county_types"
    )


def need_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the first two principal components of social need and score each county on them."""
    return score_principal_components(read_figures(spark, data_dir)).store_summary(
        output_dir, "need_weights"
    )


def expected_supply_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify counties with fewer providers than predicted from their population and need."""
    result = fit_expected_supply(read_figures(spark, data_dir))
    return result.store_summary(output_dir, "supply_coefficients")
