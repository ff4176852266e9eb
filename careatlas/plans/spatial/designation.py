"""County screening for designation as primary care shortage areas.

The screen follows the federal criteria for geographic areas: a high population-to-physician ratio
and no neighbor with spare capacity within travel distance. It uses headcounts, whereas an
application uses full-time equivalents, so the results are candidates rather than determinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.plans.spatial.borders import expand_to_neighborhoods, read_borders
from careatlas.plans.warehouse.panel import PANEL_KEY, read_panel
from careatlas.vocabulary import HIGH_POVERTY_PERCENT, STATE

# Thresholds in residents per physician: the maximum for spare capacity, the minimum for a
# high-poverty county to qualify, and the minimum for each further degree of shortage in any county.
SPARE_CAPACITY_RATIO = 2_000
HIGH_NEED_RATIO = 3_000
DEGREE_RATIOS = (3_500, 4_000, 5_000)

# About half an hour by car.
MAX_TRAVEL_KM = 40


def screen_counties(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Return counties short of physicians, ``eligible`` unless a nearby neighbor has spare capacity.

    ``degree`` ranges from 1 (most severe) to 4; high need and having no physicians each raise the
    severity by one level. ``physicians_needed`` is the number of additional physicians that would
    bring the county below its qualifying ratio. Counties with a null physician count are excluded.
    """
    counties = (
        panel.where("population > 0")
        .withColumn("physicians", F.expr("primary_care_mds + primary_care_dos"))
        .withColumn(
            "high_need",
            F.expr(f"(pct_below_poverty >= {HIGH_POVERTY_PERCENT}) IS TRUE"),
        )
    )
    surplus_counties = counties.where(
        f"population <= {SPARE_CAPACITY_RATIO} * physicians"
    ).select(*PANEL_KEY)
    surplus_neighbor_counts = (
        expand_to_neighborhoods(
            surplus_counties, borders.where(F.col("road_km") <= MAX_TRAVEL_KM)
        )
        .where("NOT is_own")
        .groupBy(*PANEL_KEY)
        .count()
    )
    severity_conditions = ["high_need", "physicians = 0"]
    severity_conditions += [
        f"population >= {ratio} * physicians" for ratio in DEGREE_RATIOS
    ]
    qualifying_ratio = F.when(F.col("high_need"), HIGH_NEED_RATIO).otherwise(
        DEGREE_RATIOS[0]
    )
    return (
        counties.withColumn("ratio", qualifying_ratio)
        .where("population >= ratio * physicians")
        .join(surplus_neighbor_counts, list(PANEL_KEY), "left")
        .selectExpr(
            *PANEL_KEY,
            STATE,
            "population",
            "physicians",
            "high_need",
            f"greatest(5 - {' - '.join(f'int({condition})' for condition in severity_conditions)}, 1) AS degree",
            "floor(population / ratio - physicians) + 1 AS physicians_needed",
            "coalesce(count, 0) AS relieving_neighbors",
            "count IS NULL AS eligible",
        )
    )


def shortage_area_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counties that could be designated as primary care shortage areas."""
    return screen_counties(read_panel(spark, data_dir), read_borders(spark, data_dir))
