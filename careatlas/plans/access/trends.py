"""County trends across releases.

Windows over the panel are partitioned by county, so each partition has at most one row per release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.rates import per_10k, providers_fully_reported
from careatlas.plans.access.states import in_state_and_nation
from careatlas.plans.warehouse.panel import (
    COMPARISON_SUFFIXES,
    PANEL_KEY,
    RELEASE_PAIR_KEY,
    pair_consecutive_releases,
    read_figures,
    read_panel,
    get_release_labels,
)
from careatlas.vocabulary import (
    CATEGORY_MEASURES,
    COUNTY,
    RELEASE,
    SHORTAGE_DENSITY,
    STATE,
)

TRENDS = {
    "providers_change": "providers",
    "population_change": "population",
    "poverty_change": "pct_below_poverty",
    "uninsured_change": "pct_uninsured_under65",
}
AMPLE_DENSITY = 20

_COUNTY_WINDOW_SQL = f"OVER (PARTITION BY {COUNTY} ORDER BY {RELEASE})"


def compute_release_changes(panel: DataFrame) -> DataFrame:
    """Compute changes from each county's previous available release, skipping missing releases."""
    return panel.selectExpr(
        "*", f"lag(density) {_COUNTY_WINDOW_SQL} AS earlier_density"
    ).selectExpr(
        *PANEL_KEY,
        f"lag({RELEASE}) {_COUNTY_WINDOW_SQL} AS previous_release",
        "density",
        "density - earlier_density AS density_change",
        "try_divide(100 * (density - earlier_density), earlier_density) AS density_change_pct",
        *[
            f"{measure} - lag({measure}) {_COUNTY_WINDOW_SQL} AS {name}"
            for name, measure in TRENDS.items()
        ],
    )


def find_facility_losses(panel: DataFrame) -> DataFrame:
    """Find facility counts that fell below their last non-null value. Nulls are not losses."""
    facility_cols = CATEGORY_MEASURES["hf"]
    lag_exprs = [
        f"lag(if({name} IS NULL, NULL, struct({RELEASE}, {name} AS count))) IGNORE NULLS {_COUNTY_WINDOW_SQL}"
        f" AS last_{name}"
        for name in facility_cols
    ]
    stack_args = ", ".join(f"'{name}', {name}, last_{name}" for name in facility_cols)
    return (
        panel.selectExpr("*", *lag_exprs)
        .selectExpr(
            "*",
            f"stack({len(facility_cols)}, {stack_args}) AS (measure_name, count_after, last)",
        )
        .where("count_after < last.count")
        .selectExpr(
            *PANEL_KEY,
            "measure_name",
            f"last.{RELEASE} AS previous_release",
            "last.count AS count_before",
            "count_after",
            "count_after = 0 AS lost_last",
            STATE,
            "population",
        )
    )


def find_shortage_spells(panel: DataFrame) -> DataFrame:
    """Find each county's runs of consecutive releases in shortage (gaps and islands).

    A missing row or null density ends a run.
    """
    releases = get_release_labels(panel)
    release_number = F.array_position(
        F.lit(releases).cast("array<string>"), F.col(RELEASE)
    )
    return (
        panel.where(f"density < {SHORTAGE_DENSITY}")
        .withColumn("release_number", release_number)
        .selectExpr("*", f"release_number - row_number() {_COUNTY_WINDOW_SQL} AS spell")
        .groupBy(COUNTY, "spell")
        .agg(
            F.min(RELEASE).alias("first_release"),
            F.max(RELEASE).alias("last_release"),
            F.count("*").cast("int").alias("release_count"),
            F.min("density").alias("lowest_density"),
            F.expr(f"max(release_number) = {len(releases)} AS ongoing"),
        )
        .drop("spell")
    )


def count_band_transitions(panel: DataFrame) -> DataFrame:
    """Count county transitions between access bands for each pair of consecutive releases."""
    band = (
        F.when(F.isnull("density"), "unknown")
        .when(F.col("density") == 0, "none")
        .when(F.col("density") < SHORTAGE_DENSITY, "low")
        .when(F.col("density") < AMPLE_DENSITY, "middle")
        .otherwise("high")
    )
    from_band_window = Window.partitionBy("from_release", "from_band")
    return (
        pair_consecutive_releases(panel.withColumn("band", band), ["band"])
        .withColumnsRenamed({"band_before": "from_band", "band_after": "to_band"})
        .fillna("absent", ["from_band", "to_band"])
        .groupBy(*RELEASE_PAIR_KEY, "from_band", "to_band")
        .agg(F.count("*").alias("counties"))
        .withColumn(
            "band_share", F.col("counties") / F.sum("counties").over(from_band_window)
        )
    )


def decompose_density_change(panel: DataFrame) -> DataFrame:
    """Decompose state and national changes in providers per 10,000 into three additive effects.

    The supply and population effects use Das Gupta's rate decomposition over counties that report
    all professions in both releases. The reporting effect is the residual, caused by counties that
    are added, removed or missing a profession. The three effects sum to the total change.
    """
    counties = panel.withColumns(
        {
            "population": F.expr("nullif(population, 0)"),
            "providers": F.expr("if(population > 0, providers, NULL)"),
            "complete": providers_fully_reported() & (F.col("population") > 0),
        }
    )
    is_comparable = "complete_before AND complete_after"
    sum_cols = [
        f"{name}_{period}"
        for name in ("providers", "population")
        for period in COMPARISON_SUFFIXES
    ]

    def compute_rate(provider_period: str, population_period: str) -> Column:
        return per_10k(
            f"same_providers_{provider_period}", f"same_population_{population_period}"
        )

    supply_effect = (
        sum(
            compute_rate("after", period) - compute_rate("before", period)
            for period in COMPARISON_SUFFIXES
        )
        / 2
    )
    population_effect = (
        sum(
            compute_rate(period, "after") - compute_rate(period, "before")
            for period in COMPARISON_SUFFIXES
        )
        / 2
    )
    residual = "per_10k_after - per_10k_before - supply_effect - population_effect"
    return (
        pair_consecutive_releases(
            counties, [STATE, "providers", "population", "complete"]
        )
        .withColumn(STATE, F.coalesce(f"{STATE}_before", f"{STATE}_after"))
        .withColumn("population", F.coalesce("population_before", "population_after"))
        .transform(in_state_and_nation)
        .groupBy(*RELEASE_PAIR_KEY, "area_level", STATE)
        .agg(
            F.expr(f"count_if({is_comparable}) AS compared"),
            *[F.expr(f"sum({name}) AS {name}") for name in sum_cols],
            *[
                F.expr(f"sum(if({is_comparable}, {name}, NULL)) AS same_{name}")
                for name in sum_cols
            ],
        )
        .select(
            *RELEASE_PAIR_KEY,
            "area_level",
            STATE,
            "compared",
            *[
                per_10k(f"providers_{p}", f"population_{p}").alias(f"per_10k_{p}")
                for p in COMPARISON_SUFFIXES
            ],
            F.zeroifnull(supply_effect).alias("supply_effect"),
            F.zeroifnull(population_effect).alias("population_effect"),
        )
        .withColumn("reporting_effect", F.expr(residual))
    )


def county_access_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in supply, poverty and uninsured rate since each county's previous release."""
    return compute_release_changes(read_figures(spark, data_dir))


def facility_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counties that lost hospitals, beds or clinics, flagging counts that fell to zero."""
    return find_facility_losses(read_panel(spark, data_dir))


def shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shortage durations per county to distinguish persistent from temporary shortages."""
    return find_shortage_spells(read_figures(spark, data_dir))


def access_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report county transitions between access bands across consecutive releases."""
    return count_band_transitions(read_figures(spark, data_dir))


def density_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each state's provider density change to supply, population and reporting."""
    return decompose_density_change(read_panel(spark, data_dir))
