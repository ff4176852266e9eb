"""State-level aggregations of access, workforce and poverty metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import (
    per_10k,
    providers_fully_reported,
    sum_or_zero,
    weighted_mean,
)
from careatlas.operators.distributions import cumulative_distribution, median
from careatlas.operators.joins import with_summary
from careatlas.plans.warehouse.panel import read_panel
from careatlas.sources.tables import write_table
from careatlas.vocabulary import (
    HIGH_POVERTY_PERCENT,
    PROVIDER_MEASURES,
    RELEASE,
    SHORTAGE_DENSITY,
    STATE,
)

AREA_KEYS = (RELEASE, "area_level", STATE)
PROVIDER_SHARES = dict(
    zip(("md_share", "do_share", "np_share", "pa_share"), PROVIDER_MEASURES)
)

# Dashboard filter -> SQL expression that assigns each county to a group.
DASHBOARD_FILTERS = {
    "state_group": f"coalesce({STATE}, 'unknown')",
    "size_group": """CASE WHEN population < 10000 THEN 'small'
                          WHEN population < 100000 THEN 'medium' ELSE 'large' END""",
    "poverty_group": f"""CASE WHEN pct_below_poverty >= {HIGH_POVERTY_PERCENT} THEN 'high'
                              WHEN pct_below_poverty IS NULL THEN 'unknown' ELSE 'lower' END""",
}


def in_state_and_nation(panel: DataFrame) -> DataFrame:
    """Explode each populated county into state and national rows for grouping by ``AREA_KEYS``."""
    return (
        panel.where("population > 0")
        .withColumn("area_level", F.expr("explode(array('state', 'nation'))"))
        .withColumn(STATE, F.expr(f"if(area_level = 'state', {STATE}, NULL)"))
    )


def roll_up_access(panel: DataFrame) -> DataFrame:
    """Aggregate state and national supply and need per release, weighting rates by population."""
    return (
        in_state_and_nation(panel)
        .groupBy(*AREA_KEYS)
        .agg(
            F.count("*").alias("counties"),
            *[
                sum_or_zero(name).alias(name)
                for name in ("population", "providers", "fqhcs")
            ],
            per_10k("sum(providers)", "sum(population)").alias("providers_per_10k"),
            *[
                weighted_mean(name, "population").alias(name)
                for name in ("pct_below_poverty", "pct_uninsured_under65")
            ],
        )
    )


def compute_workforce_shares(panel: DataFrame) -> DataFrame:
    """Compute profession shares and count counties served only by non-physicians.

    Results are per release and state. Counties with a missing count for any profession are
    excluded because they would bias the shares.
    """
    non_physicians_only = (
        "providers > 0 AND primary_care_mds = 0 AND primary_care_dos = 0"
    )
    return (
        panel.where(providers_fully_reported())
        .groupBy(RELEASE, STATE)
        .agg(
            F.count("*").alias("counties"),
            F.sum("providers").alias("providers"),
            *[
                F.try_divide(F.sum(measure), F.sum("providers")).alias(share_col)
                for share_col, measure in PROVIDER_SHARES.items()
            ],
            F.expr(f"count_if({non_physicians_only})").alias("no_physician_counties"),
            sum_or_zero(f"if({non_physicians_only}, population, 0)").alias(
                "no_physician_population"
            ),
        )
    )


def measure_poverty_concentration(panel: DataFrame) -> DataFrame:
    """Compute the share of poor residents in high-poverty counties and the dissimilarity index.

    Results are per release and state. The index is the share of poor residents who would have to
    move to equalize poverty rates across counties.
    """
    counties = panel.where("population > 0 AND pct_below_poverty <= 100").selectExpr(
        RELEASE,
        STATE,
        f"pct_below_poverty >= {HIGH_POVERTY_PERCENT} AS is_high",
        "population * pct_below_poverty / 100 AS poor",
        "population * (100 - pct_below_poverty) / 100 AS others",
    )
    state_totals = counties.groupBy(RELEASE, STATE).agg(
        F.sum("poor").alias("all_poor"), F.sum("others").alias("all_others")
    )
    abs_share_diff = "abs(try_divide(poor, all_poor) - try_divide(others, all_others))"
    return (
        with_summary(counties, state_totals, [RELEASE, STATE])
        .groupBy(RELEASE, STATE)
        .agg(
            F.expr("count(*) AS counties"),
            F.expr("sum(poor) AS poor_residents"),
            F.expr(
                "try_divide(sum(if(is_high, poor, 0)), sum(poor)) AS high_poverty_share"
            ),
            F.expr(f"sum({abs_share_diff}) / 2 AS dissimilarity"),
        )
    )


def build_cube(panel: DataFrame) -> DataFrame:
    """Aggregate access metrics per release and dashboard filter combination (``all`` = unset)."""
    dimensions = [RELEASE, *DASHBOARD_FILTERS]
    counties = (
        panel.where("population > 0")
        .withColumns(
            {name: F.expr(group_sql) for name, group_sql in DASHBOARD_FILTERS.items()}
        )
        .groupBy(*dimensions, "density")
        .agg(
            F.count("*").alias("counties"),
            F.sum("population").alias("population"),
            F.sum("providers").alias("providers"),
        )
    )
    for name in DASHBOARD_FILTERS:
        counties = counties.withColumn(name, F.explode(F.array(name, F.lit("all"))))
    weights = {name: f"sum({name})" for name in ("population", "providers")}
    return (
        cumulative_distribution(
            counties, dimensions, "density", rows="sum(counties)", **weights
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("rows").alias("counties"),
            F.sum("population").alias("population"),
            F.sum("providers").alias("providers"),
            per_10k("sum(providers)", "sum(population)").alias("providers_per_10k"),
            median("density").alias("median_density"),
            F.expr(
                f"sum(if(density < {SHORTAGE_DENSITY}, population, 0)) AS shortage_population"
            ),
        )
    )


def state_access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report provider density, poverty and uninsured rates per state and nationally."""
    return roll_up_access(read_panel(spark, data_dir))


def workforce_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's reliance on non-physician clinicians for primary care."""
    return compute_workforce_shares(read_panel(spark, data_dir))


def poverty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of poverty across each state's counties."""
    return measure_poverty_concentration(read_panel(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table of precomputed access metrics."""
    return write_table(
        build_cube(read_panel(spark, data_dir)), output_dir, "dashboard_cube"
    )
