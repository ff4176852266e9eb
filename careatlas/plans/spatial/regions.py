"""Grouping of shortage counties into contiguous regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.components import connected_components
from careatlas.operators.joins import lookup_join
from careatlas.plans.spatial.borders import build_release_edges, read_borders
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, RELEASE, SHORTAGE_DENSITY


def find_shortage_regions(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Assign each shortage county to a region: its connected component of shortage counties.

    A region is identified by its smallest county code and may cross state lines.
    """
    shortage_counties = materialize(
        panel.where(f"density < {SHORTAGE_DENSITY}").select(
            *PANEL_KEY, "population", "providers"
        )
    )
    components = connected_components(
        build_release_edges(shortage_counties, borders)
    ).toDF(RELEASE, COUNTY, "region_code")
    members = materialize(
        shortage_counties.join(components, list(PANEL_KEY), "left").withColumn(
            "region_code", F.coalesce("region_code", COUNTY)
        )
    )
    region_key = [RELEASE, "region_code"]
    region_totals = members.groupBy(region_key).agg(
        F.count("*").alias("region_counties"),
        F.sum("population").alias("region_population"),
        F.sum("providers").alias("region_providers"),
    )
    return lookup_join(members.select(COUNTY, *region_key), region_totals, region_key)


def shortage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent counties with low provider density into contiguous shortage regions."""
    return find_shortage_regions(
        read_figures(spark, data_dir), read_borders(spark, data_dir)
    )
