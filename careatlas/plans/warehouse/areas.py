"""County and state reference data, extracted from the multi-level area lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.joins import with_summary
from careatlas.sources.tables import read_table, write_table
from careatlas.vocabulary import (
    COUNTY,
    COUNTY_LEVEL,
    STATE,
    STATE_LEVEL,
    SUBDIVISION_LEVEL,
)


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the area lookup, which holds the nation, states, counties, subdivisions and cities."""
    return read_table(spark, data_dir, "fips_codes_all")


def get_county_listings(lookup: DataFrame) -> DataFrame:
    """Return the lookup's county rows with a non-null code; a county may appear more than once."""
    return lookup.where(
        f"summary_level = '{COUNTY_LEVEL}' AND {COUNTY} IS NOT NULL"
    ).selectExpr(COUNTY, "area_name AS county_name", STATE)


def counties(lookup: DataFrame) -> DataFrame:
    """Deduplicate counties by code, returning the minimum name and state and the lookup row count."""
    return (
        get_county_listings(lookup)
        .groupBy(COUNTY)
        .agg(
            F.min("county_name").alias("county_name"),
            F.min(STATE).alias(STATE),
            F.count("*").alias("listed_rows"),
        )
    )


def with_state_name(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``state_name`` for each row's state code."""
    states = (
        lookup.where(f"summary_level = '{STATE_LEVEL}' AND {STATE} IS NOT NULL")
        .groupBy(STATE)
        .agg(F.min("area_name").alias("state_name"))
    )
    return with_summary(df, states, [STATE])


def build_county_dimension(lookup: DataFrame) -> DataFrame:
    """Return one row per county code with its name, state code, state name and subdivision count.

    ``listed_rows`` is the county's join fan-out factor in the fact table.
    """
    subdivision_counts = (
        lookup.where(f"summary_level = '{SUBDIVISION_LEVEL}'")
        .groupBy(COUNTY)
        .agg(F.count_distinct("area_name").alias("subdivisions"))
    )
    return (
        with_state_name(counties(lookup), lookup)
        .join(subdivision_counts, COUNTY, "left")
        .fillna(0, "subdivisions")
        .select(
            COUNTY, "county_name", STATE, "state_name", "listed_rows", "subdivisions"
        )
    )


def county_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored county dimension from the area lookup."""
    dimension = build_county_dimension(read_lookup(spark, data_dir))
    return write_table(dimension, output_dir, "county_dimension")
