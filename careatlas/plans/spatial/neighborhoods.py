"""Spatial statistics over each county and its adjacent counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import RESIDENTS_PER_RATE
from careatlas.operators.joins import with_summary
from careatlas.operators.smoothing import smooth_over_graph
from careatlas.plans.spatial.borders import (
    build_release_edges,
    expand_to_neighborhoods,
    read_borders,
)
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, RELEASE


def compute_catchment_access(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute access with the two-step floating catchment area (2SFCA) method.

    A catchment is a county and its neighbors. Step one divides each county's providers by its
    catchment population. Step two sums those ratios over each catchment. Provider totals are
    preserved, with no double counting.
    """

    def build_own_value_expr(name: str) -> str:
        return f"max({name}) FILTER (WHERE is_own) AS {name}"

    def aggregate_by_catchment(counties: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            expand_to_neighborhoods(materialize(counties), borders)
            .groupBy(*PANEL_KEY)
            .agg(F.bool_or("is_own").alias("in_panel"), *map(F.expr, agg_exprs))
            .where("in_panel")
            .drop("in_panel")
        )

    catchments = aggregate_by_catchment(
        panel.where("population > 0").select(
            *PANEL_KEY, "density", "providers", "population"
        ),
        build_own_value_expr("density"),
        build_own_value_expr("providers"),
        "sum(population) AS catchment_population",
    )
    return aggregate_by_catchment(
        catchments.withColumn("offer", F.expr("providers / catchment_population")),
        build_own_value_expr("density"),
        "count(*) AS catchment_counties",
        build_own_value_expr("catchment_population"),
        f"{RESIDENTS_PER_RATE} * sum(offer) AS access_per_10k",
    )


def compute_local_moran(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute Anselin's local Moran's I of provider density and each county's quadrant.

    Deviations from the mean are exact decimals, scaled by the number of counties, so rounding
    errors cannot flip their sign.
    """
    counties = materialize(panel.select(*PANEL_KEY, "density")).where(
        "density IS NOT NULL"
    )
    decimal_density = "CAST(density AS DECIMAL(35, 2))"
    release_stats = counties.groupBy(RELEASE).agg(
        F.expr("count(*) AS counties"),
        F.expr(f"sum({decimal_density}) AS total"),
        F.expr("count(*) * stddev_pop(density) AS unit"),
    )
    deviations = with_summary(counties, release_stats, [RELEASE]).selectExpr(
        *PANEL_KEY, "unit", f"counties * {decimal_density} - total AS deviation"
    )

    def build_z_score_expr(condition: str) -> str:
        mean = f"try_divide(double(sum(deviation) FILTER (WHERE {condition})), count_if({condition}))"
        return f"if({mean} = 0, 0, try_divide({mean}, max(unit)))"

    def build_label_expr(name: str) -> str:
        return f"if({name} < 0, 'low', 'high')"

    return (
        expand_to_neighborhoods(deviations, borders)
        .groupBy(*PANEL_KEY)
        .agg(
            F.expr(build_z_score_expr("is_own")).alias("own_score"),
            F.expr("count_if(NOT is_own) AS neighbor_count"),
            F.expr(build_z_score_expr("NOT is_own")).alias("neighbor_score"),
        )
        .where("own_score IS NOT NULL")
        .selectExpr(
            "*",
            "own_score * neighbor_score AS local_moran",
            f"""if(neighbor_count = 0, 'isolated',
                   {build_label_expr("own_score")} || '_' || {build_label_expr("neighbor_score")}) AS quadrant""",
        )
    )


def smooth_density(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Average each county's density with its neighbors' mean smoothed density, weighted equally.

    A null density is imputed from the neighbors' mean if the county has a path to a known density.
    """
    counties = materialize(panel.select(*PANEL_KEY, "density"))
    nodes = counties.selectExpr(
        "*", f"{RELEASE} AS layer", f"{COUNTY} AS node", "density AS value"
    )
    density_bounds = counties.groupBy(RELEASE).agg(
        F.min("density").alias("lowest"), F.max("density").alias("highest")
    )
    # Clamp so that the solver's numerical error cannot push a value outside its release's range.
    clamp_expr = """CASE WHEN smoothed < lowest THEN lowest
                           WHEN smoothed > highest THEN highest ELSE smoothed END"""
    smoothed = smooth_over_graph(nodes, build_release_edges(counties, borders))
    return with_summary(smoothed, density_bounds, [RELEASE]).selectExpr(
        *PANEL_KEY, "density", f"{clamp_expr} AS smoothed_density"
    )


def catchment_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure access, accounting for provider supply and demand in adjacent counties."""
    return compute_catchment_access(
        read_figures(spark, data_dir), read_borders(spark, data_dir)
    )


def access_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of low and high provider density, and spatial outliers."""
    return compute_local_moran(
        read_figures(spark, data_dir), read_borders(spark, data_dir)
    )


def smooth_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth provider density for the map and impute missing county values."""
    return smooth_density(read_figures(spark, data_dir), read_borders(spark, data_dir))
