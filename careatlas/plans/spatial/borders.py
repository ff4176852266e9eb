"""County adjacency as a deduplicated, undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.joins import matching_rows
from careatlas.sources.tables import read_table
from careatlas.vocabulary import COUNTY, RELEASE

NEIGHBOR = "neighbor_fips_code"


def clean_borders(raw_borders: DataFrame) -> DataFrame:
    """Deduplicate borders into undirected edges with ``low`` < ``high``, dropping self-loops.

    ``road_km`` is the minimum positive distance listed, or null if there is none.
    """
    return (
        raw_borders.where(f"{COUNTY} <> {NEIGHBOR}")
        .groupBy(
            F.least(COUNTY, NEIGHBOR).alias("low"),
            F.greatest(COUNTY, NEIGHBOR).alias("high"),
        )
        .agg(F.expr("min(road_km) FILTER (WHERE road_km > 0) AS road_km"))
    )


def read_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county borders table from ``data_dir`` and apply ``clean_borders``."""
    return clean_borders(read_table(spark, data_dir, "county_borders"))


def symmetrize_borders(borders: DataFrame) -> DataFrame:
    """Expand each border into two directed edges, one in each direction."""
    endpoints_expr = f"stack(2, low, high, high, low) AS ({COUNTY}, {NEIGHBOR})"
    return borders.selectExpr(endpoints_expr, "road_km")


def expand_to_neighborhoods(counties: DataFrame, borders: DataFrame) -> DataFrame:
    """Replicate each row of ``counties`` under its own county code and under each neighbor's.

    The original code moves to ``neighbor_fips_code``, and ``is_own`` flags the county's own copy.
    Grouping by county then aggregates a neighborhood. A group without an ``is_own`` row belongs to
    a county that is not in ``counties``.
    """
    source_rows = counties.withColumnRenamed(COUNTY, NEIGHBOR)
    own_rows = source_rows.withColumns({COUNTY: F.col(NEIGHBOR), "is_own": F.lit(True)})
    neighbor_rows = matching_rows(
        symmetrize_borders(borders).drop("road_km"), source_rows, [NEIGHBOR]
    )
    return own_rows.unionByName(neighbor_rows.withColumn("is_own", F.lit(False)))


def build_release_edges(counties: DataFrame, borders: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``counties``, using one ``layer`` per release."""
    low_nodes, high_nodes = (
        counties.selectExpr(f"{COUNTY} AS {endpoint}", RELEASE)
        for endpoint in ("low", "high")
    )
    return (
        matching_rows(borders.select("low", "high"), low_nodes, ["low"])
        .transform(matching_rows, high_nodes, ["high", RELEASE])
        .selectExpr(f"{RELEASE} AS layer", "low", "high")
    )
