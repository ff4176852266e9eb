"""Road distance to care and coverage-based site selection for new health centers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import sum_or_zero
from careatlas.operators.coverage import greedy_cover
from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.routes import find_nearest_sources
from careatlas.plans.spatial.borders import (
    NEIGHBOR,
    expand_to_neighborhoods,
    read_borders,
)
from careatlas.plans.warehouse.panel import (
    PANEL_KEY,
    filter_latest_release,
    read_figures,
)
from careatlas.sources.scratch import materialize, materialize_all
from careatlas.vocabulary import COUNTY, RELEASE

HOSPITALS = "short_term_gen_hospitals"
SERVICES = ("fqhcs", HOSPITALS, "psychiatrists")
SITE_SCHEMA = (
    f"pick_order INT, {COUNTY} STRING, newly_covered DOUBLE, still_uncovered DOUBLE"
)


def find_nearest_services(
    panel: DataFrame, borders: DataFrame, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Find the nearest county by road that offers each service, per county and release.

    Routes may pass through counties missing from the panel. The distance and nearest county are
    null if the service is unreachable.
    """
    counties = materialize(panel.select(*PANEL_KEY, *services))
    county_services = counties.unpivot(
        list(PANEL_KEY), list(services), "service", "offered"
    ).withColumns(
        {"search": F.concat_ws(" ", "service", RELEASE), "node": F.col(COUNTY)}
    )
    roads = borders.where("road_km IS NOT NULL").withColumnRenamed("road_km", "length")
    routes = find_nearest_sources(county_services.where("offered > 0"), roads)
    return county_services.join(routes, ["search", "node"], "left").selectExpr(
        *PANEL_KEY, "service", "distance AS distance_km", "source AS nearest_county"
    )


def count_hospital_users(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Count residents by release and by the county of their nearest general hospital.

    ``visitors`` counts those who live in other counties. If a county has a single hospital, all
    residents served would have to travel farther if it closed. A null population counts as 0.
    """
    counties = materialize(
        panel.select(*PANEL_KEY, "population", "hospital_beds", HOSPITALS)
    )
    served_totals = (
        find_nearest_services(counties, borders, [HOSPITALS])
        .join(counties, list(PANEL_KEY))
        .groupBy(F.col("nearest_county").alias(COUNTY), RELEASE)
        .agg(
            F.count("*").alias("counties_served"),
            sum_or_zero("population").alias("residents_served"),
            sum_or_zero("if(distance_km > 0, population, 0)").alias("visitors"),
            F.max("distance_km").alias("farthest_km"),
        )
    )
    return served_totals.join(counties, list(PANEL_KEY)).selectExpr(
        *served_totals.columns,
        f"{HOSPITALS} AS hospitals",
        "try_divide(1000 * hospital_beds, residents_served) AS beds_per_1000_served",
    )


def choose_sites(
    counties: DataFrame, borders: DataFrame, max_sites: int = 25
) -> DataFrame:
    """Greedily select counties for new health centers by the number of newly covered residents.

    ``counties`` holds the panel rows of one release. A county is covered if it or a neighbor has an
    existing or new center. Selection stops early once all residents are covered.
    """
    counties, borders = materialize_all(
        counties.select(COUNTY, "population", "fqhcs"), borders
    )
    covered = expand_to_neighborhoods(
        counties.where("fqhcs > 0").select(COUNTY), borders
    ).select(COUNTY)
    populated = counties.where("population > 0")
    uncovered = materialize(populated.join(covered.distinct(), COUNTY, "left_anti"))
    site_coverage = (
        expand_to_neighborhoods(uncovered, borders)
        .join(counties, COUNTY, "left_semi")
        .selectExpr(
            f"{COUNTY} AS site", f"{NEIGHBOR} AS target", "population AS weight"
        )
    )
    uncovered_population = uncovered.agg(F.sum("population")).first()[0]
    rows = []
    for pick_order, (site, gain) in enumerate(
        greedy_cover(site_coverage, max_sites), start=1
    ):
        uncovered_population = max(uncovered_population - gain, 0.0)
        rows.append((pick_order, site, gain, uncovered_population))
    return create_small_dataframe(counties.sparkSession, rows, SITE_SCHEMA)


def distance_to_nearest_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's road distance to a health center, a hospital and a psychiatrist."""
    return find_nearest_services(
        read_figures(spark, data_dir), read_borders(spark, data_dir)
    )


def hospital_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many residents rely on each county's hospitals, and the beds per 1,000 served."""
    return count_hospital_users(
        read_figures(spark, data_dir), read_borders(spark, data_dir)
    )


def site_new_health_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 25 counties where new health centers would add the most population coverage."""
    counties = filter_latest_release(read_figures(spark, data_dir))
    return choose_sites(counties, read_borders(spark, data_dir))
