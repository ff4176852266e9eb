"""Missing value imputation and outlier detection for the county panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.distributions import compute_group_medians
from careatlas.operators.joins import with_summary
from careatlas.plans.warehouse.panel import PANEL_KEY, read_panel
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, MEASURES, RELEASE, STATE

OUTLIER_INDICATORS = [
    "density",
    "pct_below_poverty",
    "pct_uninsured_under65",
    "unemployment_rate",
    "median_household_income",
]

# Scale factor and standard threshold for the Iglewicz-Hoaglin modified z-score.
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_THRESHOLD = 3.5
MIN_COUNTIES = 5


def impute_missing_values(panel: DataFrame) -> DataFrame:
    """Return one row per null measure in the panel, with its imputed value and fill source.

    Forward fill within the county first, then backward fill, then fall back to the state median
    for that release. Only reported values are used as inputs, never other imputed values.
    """
    panel = materialize(panel.select(*PANEL_KEY, STATE, *MEASURES))
    group_keys = [RELEASE, STATE, "measure_name"]
    reported = panel.where(f"{STATE} IS NOT NULL").unpivot(
        [RELEASE, STATE], list(MEASURES), "measure_name", "value"
    )
    window_clause = f"IGNORE NULLS OVER (PARTITION BY {COUNTY} ORDER BY {RELEASE})"
    lag_lead_exprs = [
        f"{function}({name}) {window_clause} AS {function}_{name}"
        for name in MEASURES
        for function in ("lag", "lead")
    ]
    stack_args = ", ".join(
        f"'{name}', {name}, lag_{name}, lead_{name}" for name in MEASURES
    )
    missing_values = (
        panel.selectExpr("*", *lag_lead_exprs)
        .selectExpr(
            *PANEL_KEY,
            STATE,
            f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, value, earlier, later)",
        )
        .where("value IS NULL")
    )
    fill_source = (
        F.when(F.isnotnull("earlier"), "earlier")
        .when(F.isnotnull("later"), "later")
        .when(F.isnotnull("median"), "state_median")
        .otherwise("none")
    )
    return with_summary(
        missing_values, compute_group_medians(reported, group_keys, "value"), group_keys
    ).select(
        *PANEL_KEY,
        "measure_name",
        F.coalesce("earlier", "later", "median").alias("filled_value"),
        fill_source.alias("fill_source"),
    )


def find_outliers(panel: DataFrame) -> DataFrame:
    """Find outliers within each state using the median absolute deviation (MAD).

    Medians are used because outliers would inflate the mean and standard deviation. States with
    too few counties or a MAD of zero are skipped.
    """
    group_keys = [RELEASE, STATE, "indicator"]
    values = materialize(
        panel.where(f"{STATE} IS NOT NULL").select(
            *PANEL_KEY, STATE, *OUTLIER_INDICATORS
        )
    ).unpivot([*PANEL_KEY, STATE], OUTLIER_INDICATORS, "indicator", "indicator_value")
    state_medians = materialize(
        compute_group_medians(values, group_keys, "indicator_value").selectExpr(
            *group_keys, "median AS state_median"
        )
    )
    deviations = with_summary(values, state_medians, group_keys).withColumn(
        "deviation", F.expr("abs(indicator_value - state_median)")
    )
    state_mads = (
        compute_group_medians(deviations, group_keys, "deviation")
        .where(f"value_count >= {MIN_COUNTIES} AND median > 0")
        .selectExpr(*group_keys, "median AS spread")
    )
    return (
        with_summary(deviations, state_mads, group_keys)
        .selectExpr(
            *PANEL_KEY,
            "indicator",
            STATE,
            "indicator_value",
            "state_median",
            f"{MODIFIED_Z_SCALE} * (indicator_value - state_median) / spread AS robust_score",
        )
        .where(f"abs(robust_score) > {MODIFIED_Z_THRESHOLD}")
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing panel values from the county's other releases or its state median."""
    return impute_missing_values(read_panel(spark, data_dir))


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag county values that are outliers within their state, such as misplaced decimal points."""
    return find_outliers(read_panel(spark, data_dir))
