"""Estimate the effect of a county's first health center using matched difference-in-differences.

Centers open where need is high, so counties with and without one differ at baseline. The change in
a treated county is therefore compared with the change, over the same releases, in matched controls
that still have no center. A causal interpretation assumes parallel trends, so the comparison is
repeated for the pre-treatment period as a placebo test, where it should find no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.rates import providers_fully_reported
from careatlas.plans.warehouse.panel import read_panel
from careatlas.vocabulary import COUNTY, RELEASE, STATE

OUTCOMES = ("density", "pct_uninsured_under65")
GROUP_FILTERS = {"treated": "gained", "control": "NOT gained"}

# First and last release of each period, as offsets from the release that first reports the center.
PERIODS = {"before": (-2, -1), "opening": (-1, 0), "through_next": (-1, 1)}

# Counties match if they share these pre-treatment bins (coarsened exact matching).
MATCHING_BINS = {
    "size_band": "floor(ln(population))",
    "poverty_band": "floor(1.5 * log1p(poverty))",
    "baseline_band": "floor(2 * log1p(baseline))",
}
STRATUM_KEY = (
    "outcome",
    "period",
    "opened_in",
    "first_release",
    "last_release",
    *MATCHING_BINS,
)

# Columns averaged in both groups. All except change should be roughly balanced after matching.
COMPARISON_COLUMNS = ("population", "poverty", "baseline", "change")

# The 97.5th percentile of the standard normal distribution, for a 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def estimate_treatment_effect(panel: DataFrame) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT).

    Results are grouped by outcome, period and opening release, with an ``all`` rollup of releases.
    A county is matched within its state if possible, otherwise nationwide; ``unmatched_counties``
    have no control in any state. Each group's mean population, poverty and ``baseline`` (the
    outcome at the start of the period) show the covariate balance after matching.
    """
    matched_count = "sum(treated_weight * treated_count)"

    def weighted_mean_sql(group: str, name: str) -> str:
        return f"try_divide(sum({group}_weight * {group}_count * {group}_{name}), {matched_count})"

    def variance_of_mean_sql(group: str) -> str:
        squared_weights = f"pow({group}_weight, 2) * {group}_count"
        mean_residual = weighted_mean_sql(group, "excess")
        sum_of_squares = f"""sum({squared_weights} * ({group}_variance + pow({group}_excess, 2)))
                      - 2 * {mean_residual} * sum({squared_weights} * {group}_excess)
                      + pow({mean_residual}, 2) * sum({squared_weights})"""
        return f"try_divide(greatest({sum_of_squares}, 0), {matched_count} * ({matched_count} - 1))"

    return (
        _compute_stratum_weights(_compute_outcome_changes(panel))
        .withColumn("opened_in", F.explode(F.array("opened_in", F.lit("all"))))
        .groupBy("outcome", "period", "opened_in")
        .agg(
            F.expr(f"{matched_count} AS treated_counties"),
            F.expr(f"sum(treated_count) - {matched_count} AS unmatched_counties"),
            F.expr("sum(if(control_weight > 0, control_count, 0)) AS control_counties"),
            *[
                F.expr(weighted_mean_sql(g, name)).alias(f"{g}_{name}")
                for name in COMPARISON_COLUMNS
                for g in GROUP_FILTERS
            ],
            F.expr(
                f"{weighted_mean_sql('treated', 'change')} - {weighted_mean_sql('control', 'change')} AS effect"
            ),
            F.expr(
                f"sqrt({' + '.join(map(variance_of_mean_sql, GROUP_FILTERS))}) AS standard_error"
            ),
        )
        .where("treated_counties + unmatched_counties > 0")
        .selectExpr(
            "*",
            f"effect - {CONFIDENCE_Z_SCORE} * standard_error AS effect_low",
            f"effect + {CONFIDENCE_Z_SCORE} * standard_error AS effect_high",
        )
    )


def _compute_outcome_changes(panel: DataFrame) -> DataFrame:
    """Return one row per outcome, period and release where a county could gain its first center."""
    county_window = Window.partitionBy(COUNTY).orderBy(RELEASE)
    metrics = F.struct(RELEASE, "fqhcs", "population", "pct_below_poverty", *OUTCOMES)
    periods = [
        F.struct(
            F.lit(period).alias("period"),
            F.lead("figures", start_offset).over(county_window).alias("first"),
            F.lead("figures", end_offset).over(county_window).alias("last"),
        )
        for period, (start_offset, end_offset) in PERIODS.items()
    ]
    history_columns = {
        "periods": F.array(*periods),
        "previous": F.lag("figures").over(county_window),
        "most_centers": F.max("fqhcs").over(
            county_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    stack_args = ", ".join(
        f"'{name}', first.{name}, last.{name} - first.{name}" for name in OUTCOMES
    )
    return (
        # An unreported profession would look like a loss of providers.
        panel.withColumn(
            "density", F.when(providers_fully_reported(), F.col("density"))
        )
        .withColumns({"figures": metrics, "gained": F.col("fqhcs") > 0})
        .withColumns(history_columns)
        .where("previous.fqhcs = 0 AND most_centers = 0 AND previous.population > 0")
        .select("*", F.inline("periods"))
        .where("gained OR (NOT gained AND last.fqhcs = 0)")
        .selectExpr(
            STATE,
            "gained",
            "period",
            f"{RELEASE} AS opened_in",
            f"first.{RELEASE} AS first_release",
            f"last.{RELEASE} AS last_release",
            "previous.population",
            "previous.pct_below_poverty AS poverty",
            f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, baseline, change)",
        )
        .where("change IS NOT NULL")
        .withColumns({name: F.expr(bin_sql) for name, bin_sql in MATCHING_BINS.items()})
    )


def _compute_stratum_weights(changes: DataFrame) -> DataFrame:
    """Compute weights per stratum and state, aggregating first to keep window partitions small.

    Within a stratum, the controls have the same total weight as the treated counties. ``excess``
    is the change minus the stratum's mean control change: the residual unexplained by matching.
    """
    aggregations = {"count": "count(*)", "variance": "var_pop(change)"}
    aggregations |= {name: f"avg({name})" for name in COMPARISON_COLUMNS}

    def stratum_sum_sql(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY {', '.join(STRATUM_KEY)})"

    def per_control_sql(expr: str) -> str:
        return f"coalesce(try_divide({stratum_sum_sql(expr)}, {stratum_sum_sql('control_count')}), 0)"

    mean_control_change = per_control_sql("control_count * control_change")
    within_state_weight = "coalesce(try_divide(treated_count, control_count), 0)"
    cross_state_weight = per_control_sql("if(control_count = 0, treated_count, 0)")
    return (
        changes.groupBy(*STRATUM_KEY, STATE)
        .agg(
            *[
                F.expr(f"{aggregate} FILTER (WHERE {group_filter}) AS {group}_{name}")
                for group, group_filter in GROUP_FILTERS.items()
                for name, aggregate in aggregations.items()
            ]
        )
        .selectExpr(
            "*",
            f"int({stratum_sum_sql('control_count')} > 0) AS treated_weight",
            f"{within_state_weight} + {cross_state_weight} AS control_weight",
            *[
                f"{group}_change - {mean_control_change} AS {group}_excess"
                for group in GROUP_FILTERS
            ],
        )
    )


def health_center_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a first health center on provider density and the uninsured rate."""
    return estimate_treatment_effect(read_panel(spark, data_dir))
