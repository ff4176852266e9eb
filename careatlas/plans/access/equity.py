"""Equity metrics for the distribution of providers across residents and poverty levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import per_10k, weighted_mean
from careatlas.operators.distributions import (
    cumulative_distribution,
    weighted_percentile,
)
from careatlas.operators.scans import with_running_totals
from careatlas.plans.access.states import AREA_KEYS, in_state_and_nation
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures, read_panel
from careatlas.vocabulary import COUNTY, RELEASE

RESIDENT_PERCENTILES = (10, 50, 90)


def compute_poverty_deciles(panel: DataFrame) -> DataFrame:
    """Aggregate access metrics by release and population-weighted poverty decile (1 = least poor).

    Counties are not split across deciles: each is assigned by the cumulative population before it,
    so decile populations are only approximately equal.
    """
    counties = panel.where("population > 0 AND pct_below_poverty IS NOT NULL").select(
        *PANEL_KEY,
        "pct_below_poverty",
        "population",
        "providers",
        "fqhcs",
        "pct_uninsured_under65",
    )
    decile = F.expr(
        "int(least(1 + floor(10 * population_before / population_total), 10))"
    )
    return (
        with_running_totals(
            counties, [RELEASE], ["pct_below_poverty", COUNTY], ["population"]
        )
        .groupBy(RELEASE, decile.alias("decile"))
        .agg(
            F.count("*").alias("counties"),
            F.sum("population").alias("population"),
            F.min("pct_below_poverty").alias("min_poverty"),
            F.max("pct_below_poverty").alias("max_poverty"),
            per_10k("sum(providers)", "sum(population)").alias("providers_per_10k"),
            per_10k("sum(coalesce(fqhcs, 0))", "sum(population)").alias(
                "fqhcs_per_10k"
            ),
            weighted_mean("pct_uninsured_under65", "population").alias(
                "pct_uninsured_under65"
            ),
        )
    )


def measure_inequality(panel: DataFrame) -> DataFrame:
    """Compute state and national Gini indexes and the providers to reallocate for equal density.

    The index is defined over all county pairs. With counties sorted by providers per resident, two
    running totals give each county's pairwise differences from all lower-density counties.
    """
    counties = in_state_and_nation(panel).withColumn(
        "rate", F.expr("providers / population")
    )
    weights = {"providers": "sum(providers)", "population": "sum(population)"}
    pairwise_diff_sum = (
        "sum(providers * population_before - population * providers_before)"
    )
    surplus = "(providers * population_total - providers_total * population) / population_total"
    return (
        cumulative_distribution(counties, AREA_KEYS, "rate", **weights)
        .groupBy(*AREA_KEYS)
        .agg(
            F.expr("sum(rows) AS counties"),
            F.expr(
                f"try_divide({pairwise_diff_sum}, sum(providers) * sum(population)) AS gini"
            ),
            F.expr(f"sum(abs({surplus})) / 2 AS providers_to_move"),
        )
    )


def compute_density_percentiles(panel: DataFrame) -> DataFrame:
    """Compute population-weighted p10, p50 and p90 provider density per state and nationally."""
    return (
        cumulative_distribution(
            in_state_and_nation(panel),
            AREA_KEYS,
            "density",
            population="sum(population)",
        )
        .groupBy(*AREA_KEYS)
        .agg(
            F.sum("population").alias("population"),
            *[
                weighted_percentile("density", "population", percentile).alias(
                    f"density_p{percentile}"
                )
                for percentile in RESIDENT_PERCENTILES
            ],
        )
    )


def access_by_poverty_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report access metrics by population-weighted poverty decile."""
    return compute_poverty_deciles(read_figures(spark, data_dir))


def provider_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inequality in providers per resident, per state and nationally."""
    return measure_inequality(read_panel(spark, data_dir))


def resident_density_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report population-weighted percentiles of provider density."""
    return compute_density_percentiles(read_panel(spark, data_dir))
