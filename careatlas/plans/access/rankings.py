"""County rankings by provider supply and social need."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.distributions import (
    cumulative_distribution,
    median,
    with_distribution,
)
from careatlas.operators.joins import lookup_join, matching_rows, with_summary
from careatlas.plans.access.states import AREA_KEYS, in_state_and_nation
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures, read_panel
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import RELEASE, SHORTAGE_DENSITY, STATE

# Signed so that a higher value always means more need.
NEED_INDICATORS = {
    "poverty": "pct_below_poverty",
    "uninsurance": "pct_uninsured_under65",
    "unemployment": "unemployment_rate",
    "senior_share": "try_divide(population_65plus, population)",
    "low_income": "-median_household_income",
}
HIGH_NEED_SCORE = 60

CORRELATED_INDICATORS = [
    "density",
    "median_household_income",
    "pct_below_poverty",
    "pct_uninsured_under65",
    "population",
    "unemployment_rate",
]


def rank_by_density(panel: DataFrame) -> DataFrame:
    """Rank counties by ascending density, per state and nationally. Ties share a rank."""
    counties = materialize(
        panel.select(*PANEL_KEY, STATE, "population", "density").where("population > 0")
    )
    distribution = materialize(
        cumulative_distribution(in_state_and_nation(counties), AREA_KEYS, "density")
    )
    national_ranks = distribution.where("area_level = 'nation'").selectExpr(
        RELEASE,
        "density",
        "rows_before + 1 AS national_rank",
        "100 * (rows_before + rows) / rows_total AS national_percentile",
    )
    state_distribution = distribution.where("area_level = 'state'")
    state_ranks = state_distribution.selectExpr(
        RELEASE, STATE, "density", "rows_before + 1 AS state_rank"
    )
    state_medians = state_distribution.groupBy(RELEASE, STATE).agg(
        median("density").alias("state_median")
    )
    # There is one row per release, state and density, regardless of how many counties are tied.
    ranks = state_ranks.join(national_ranks, ["density", RELEASE])
    return (
        matching_rows(counties, ranks, ["density", RELEASE, STATE])
        .transform(with_summary, state_medians, [RELEASE, STATE])
        .select(
            *PANEL_KEY,
            STATE,
            "density",
            "national_rank",
            "state_rank",
            "national_percentile",
            "state_median",
        )
    )


def score_need(panel: DataFrame) -> DataFrame:
    """Score county need from 0 to 100 as the mean percentile rank of five indicators per release.

    Ranking makes indicators with different units comparable. A county is ``underserved`` if its
    need score is high and its provider density is low.
    """
    indicator_exprs = [f"{expr} AS {name}" for name, expr in NEED_INDICATORS.items()]
    counties = materialize(
        panel.where("population > 0")
        .selectExpr(*PANEL_KEY, "density", *indicator_exprs)
        .dropna(subset=list(NEED_INDICATORS))
    )
    long_df = counties.unpivot(
        [*PANEL_KEY, "density"], list(NEED_INDICATORS), "indicator", "value"
    )
    # Rounded rates have low cardinality at any county count, so their rows need no shuffle.
    rank_sums = materialize(
        with_distribution(
            long_df, [RELEASE, "indicator"], "value", split_by="indicator"
        )
        .groupBy(*PANEL_KEY, "density")
        .agg(F.sum("rows_before").alias("points"))
    )
    max_rank_sum = f"{len(NEED_INDICATORS)} * (rows_total - 1)"
    is_underserved = f"need_score >= {HIGH_NEED_SCORE} AND density < {SHORTAGE_DENSITY}"
    return with_distribution(rank_sums, [RELEASE], "points").selectExpr(
        *PANEL_KEY,
        "density",
        f"coalesce(try_divide(100 * points, {max_rank_sum}), 0) AS need_score",
        "rows_total - rows_before - rows + 1 AS need_rank",
        f"({is_underserved}) IS TRUE AS underserved",
    )


def correlate_indicators(panel: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each indicator pair per release.

    Ranks use pairwise-complete observations, so a value has a separate rank for each paired
    indicator. All ranks come from a single cumulative distribution with one weight per indicator.
    """
    indicators = CORRELATED_INDICATORS
    counties = materialize(panel.select(*PANEL_KEY, *indicators))
    long_df = counties.selectExpr(
        *PANEL_KEY,
        *[f"{name} IS NOT NULL AS has_{name}" for name in indicators],
        f"posexplode(array({', '.join(indicators)})) AS (indicator, value)",
    )
    weights = {f"with_{name}": f"count_if(has_{name})" for name in indicators}
    mean_ranks = cumulative_distribution(
        long_df, [RELEASE, "indicator"], "value", **weights
    ).selectExpr(
        RELEASE,
        "indicator",
        "value",
        *[
            f"with_{name}_before + (with_{name} + 1) / 2 AS rank_with_{name}"
            for name in indicators
        ],
    )
    pivot_exprs = []
    for index, name in enumerate(indicators):
        filter_clause = f"FILTER (WHERE indicator = {index})"
        pivot_exprs.append(f"max(value) {filter_clause} AS {name}")
        pivot_exprs += [
            f"max(rank_with_{b}) {filter_clause} AS {name}_by_{b}"
            for b in indicators
            if b != name
        ]
    pair_structs = ", ".join(
        f"struct('{a}' AS indicator_a, '{b}' AS indicator_b, {a} AS value_a, {b} AS value_b,"
        f" {a}_by_{b} AS rank_a, {b}_by_{a} AS rank_b)"
        for a, b in combinations(indicators, 2)
    )
    return (
        lookup_join(long_df, mean_ranks, ["value", RELEASE, "indicator"])
        .groupBy(*PANEL_KEY)
        .agg(*map(F.expr, pivot_exprs))
        .selectExpr(RELEASE, f"inline(array({pair_structs}))")
        .groupBy(RELEASE, "indicator_a", "indicator_b")
        .agg(
            F.regr_count("value_a", "value_b").alias("counties"),
            _correlation("value_a", "value_b").alias("pearson"),
            _correlation("rank_a", "rank_b").alias("spearman"),
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Build a Pearson correlation aggregate. A constant column yields null instead of an error."""
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {non_null_filter} < max({col}) {non_null_filter}" for col in (x, y)
    )
    denominator = f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return F.expr(
        f"CASE WHEN {has_variance} THEN try_divide(regr_sxy({y}, {x}), {denominator}) END"
    )


def county_access_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every county by provider density within its state and nationally."""
    return rank_by_density(read_panel(spark, data_dir))


def need_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each county's social need and flag counties with high need and low supply."""
    return score_need(read_figures(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise correlations of provider density and need indicators across counties."""
    return correlate_indicators(read_figures(spark, data_dir))
