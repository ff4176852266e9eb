"""Small area estimation for counties with noisy or missing values."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.rates import RESIDENTS_PER_RATE
from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.joins import with_summary
from careatlas.operators.moments import (
    LinearFit,
    Moments,
    select_by_group,
    compute_group_moments,
)
from careatlas.plans.models.fitted import FitResult
from careatlas.plans.warehouse.panel import PANEL_KEY, read_panel
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, RELEASE, STATE

FOLDS = 5

# Log and tanh transforms limit the influence of outliers such as misplaced decimal points.
UNINSURANCE_PREDICTORS = {
    "size": "ln(population)",
    "poverty": "log1p(pct_below_poverty)",
    "income": "ln(median_household_income + 1000)",
    "unemployment": "log1p(unemployment_rate)",
    "seniors": "tanh(population_65plus / population)",
}

# Prior sample size: a state with this many rows has its effect shrunk by half.
STATE_PRIOR_ROWS = 10


def shrink_rates_to_state_mean(panel: DataFrame) -> DataFrame:
    """Shrink county provider rates toward the state rate with Marshall's empirical Bayes estimator.

    The weight on a county's own rate increases with its population and with the state's
    between-county variance in excess of sampling noise.
    """
    counties = panel.where("population > 0")
    state_stats = counties.groupBy(RELEASE, STATE).agg(
        F.expr("sum(providers) / sum(population) AS state_rate"),
        F.expr(
            "sum(providers * providers / population) / sum(population) AS mean_square"
        ),
        F.expr("avg(population) AS mean_population"),
    )
    prior_variance = "greatest(mean_square - state_rate * state_rate - state_rate / mean_population, 0)"
    county_weight = "if(spread > 0, spread / (spread + state_rate / population), 0)"
    smoothed_rate = "state_rate + own_weight * (providers / population - state_rate)"
    return (
        with_summary(
            counties,
            state_stats.withColumn("spread", F.expr(prior_variance)),
            [RELEASE, STATE],
        )
        .withColumn("own_weight", F.expr(county_weight))
        .selectExpr(
            *PANEL_KEY,
            "density",
            "own_weight",
            f"{RESIDENTS_PER_RATE} * ({smoothed_rate}) AS stabilized_per_10k",
        )
    )


def estimate_uninsurance(panel: DataFrame) -> FitResult:
    """Compute out-of-fold predictions of the uninsured rate for every populated county.

    The model is linear with state effects. Counties are hashed into folds, and each fold is
    predicted by a model trained on the others. Estimates can therefore validate reported rates, and
    the summary reports out-of-sample error. All folds are fitted in a single pass over the data.
    """
    features = {}
    for name, expr in UNINSURANCE_PREDICTORS.items():
        features[name] = f"coalesce({expr}, 0)"
        features[f"{name}_unknown"] = f"double({expr} IS NULL)"
    counties = materialize(
        panel.where("population > 0").selectExpr(
            *PANEL_KEY,
            STATE,
            f"int(pmod(xxhash64({COUNTY}), {FOLDS})) AS fold",
            "pct_uninsured_under65 AS reported_pct",
            "if(pct_uninsured_under65 <= 100, pct_uninsured_under65, NULL) AS target",
            *[f"{expr} AS {name}" for name, expr in features.items()],
        )
    )
    labeled = counties.where("target IS NOT NULL")
    group_moments = compute_group_moments(
        labeled, [*features, "target"], ["fold", STATE]
    )

    estimates_by_fold, state_effect_rows = {}, []
    for fold in range(FOLDS):
        train_moments = [
            (state, moments)
            for (fold_id, state), moments in group_moments.items()
            if fold_id != fold
        ]
        if not train_moments:
            estimates_by_fold[fold] = _out_of_fold_mean(list(group_moments.values()))
            continue
        fit = Moments.pooled([moments for _, moments in train_moments]).least_squares()
        estimates_by_fold[fold] = fit.column(list(features))
        state_effect_rows += [
            (fold, *effect)
            for effect in _estimate_state_effects(train_moments, fit).items()
        ]
    schema = f"fold INT, {STATE} STRING, level DOUBLE"
    state_effects = create_small_dataframe(
        panel.sparkSession, state_effect_rows, schema
    )

    predictions = (
        with_summary(counties, state_effects, ["fold", STATE])
        .withColumn(
            "raw",
            select_by_group("fold", estimates_by_fold) + F.expr("coalesce(level, 0)"),
        )
        .withColumn("estimated_pct", F.expr("if(raw < 0, 0, if(raw > 100, 100, raw))"))
    )
    summary = predictions.selectExpr(
        "count(target) AS rows_tested",
        "sqrt(avg(pow(estimated_pct - target, 2))) AS root_mean_squared_error",
        "stddev_pop(target) AS reported_deviation",
    )
    return FitResult(
        predictions.select(*PANEL_KEY, "reported_pct", "estimated_pct"), summary
    )


def _estimate_state_effects(
    state_moments: list[tuple[str | None, Moments]], fit: LinearFit
) -> dict[str | None, float]:
    """Return each state's mean residual, shrunk toward 0 for states with few rows."""
    residual_sums = defaultdict(float)
    row_counts = defaultdict(int)
    for state, moments in state_moments:
        residual_sums[state] += moments.count * (
            float(moments.mean[-1]) - fit.at(moments.mean[:-1])
        )
        row_counts[state] += moments.count
    return {
        state: residual_sums[state] / (row_counts[state] + STATE_PRIOR_ROWS)
        for state in row_counts
    }


def _out_of_fold_mean(group_moments: list[Moments]) -> Column:
    """Return the leave-one-county-out target mean, used when one fold contains all labeled rows."""
    count = sum(moments.count for moments in group_moments)
    total = sum(moments.count * float(moments.mean[-1]) for moments in group_moments)
    county_window = Window.partitionBy(COUNTY)
    county_total = F.coalesce(F.sum("target").over(county_window), F.lit(0.0))
    return F.try_divide(
        total - county_total, count - F.count("target").over(county_window)
    )


def stabilized_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the noisy provider densities of small counties toward their state's rate."""
    return shrink_rates_to_state_mean(read_panel(spark, data_dir))


def impute_uninsured_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate uninsured rates to impute missing values and cross-check reported ones."""
    result = estimate_uninsurance(read_panel(spark, data_dir))
    return result.store_summary(output_dir, "uninsured_rate_accuracy")
