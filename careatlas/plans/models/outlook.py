"""Forecast shortage risk and provider counts one release ahead."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.rates import providers_fully_reported
from careatlas.operators.distributions import cumulative_distribution
from careatlas.operators.frames import create_small_dataframe, union_by_name
from careatlas.operators.joins import with_summary
from careatlas.plans.models.fitted import FitResult
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures
from careatlas.session import run_concurrently
from careatlas.sources.files import join_path
from careatlas.sources.scratch import materialize, resolve_output_folder
from careatlas.sources.tables import write_table
from careatlas.vocabulary import COUNTY, PROVIDER_MEASURES, RELEASE, SHORTAGE_DENSITY

RISK_MODEL = "shortage_risk_model"
RISK_ACCURACY = "shortage_risk_accuracy"
RISK_INPUTS = ("density", "providers", "primary_care_mds", "pct_below_poverty")

# Risk falls steeply near the shortage threshold, less so where one provider can flip the label.
_MARGIN = f"ln((density + 1) / {SHORTAGE_DENSITY + 1})"
RISK_FEATURES = {
    "margin": _MARGIN,
    "side": f"tanh(8 * {_MARGIN})",
    "fragility": "1 / sqrt(providers + 1)",
    "fragile_margin": f"{_MARGIN} / sqrt(providers + 1)",
    "physician_share": "coalesce(primary_care_mds, 0) / (providers + 1)",
    "poverty": "tanh(coalesce(pct_below_poverty, 15) / 50)",
}

# A count at least this large that grows by a factor in this range is a decimal-shift error.
DATA_ERROR_MIN_COUNT = 5
DATA_ERROR_FACTORS = (7, 14)


def train_risk_model(
    panel: DataFrame, feature_release: str, label_release: str
) -> PipelineModel:
    """Train a model on county rows from one release to predict shortage in a later release.

    The pipeline derives its features from panel rows and fits a logistic regression.
    """
    training_data = _select_risk_inputs(panel, feature_release).join(
        _get_shortage_labels(panel, label_release), COUNTY
    )
    # One pseudo-observation per class at the threshold keeps the model defined with little data.
    pseudo_observations = create_small_dataframe(
        panel.sparkSession,
        [(float(SHORTAGE_DENSITY), 1.0, label) for label in (0.0, 1.0)],
        "density DOUBLE, providers DOUBLE, is_short DOUBLE",
    )
    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in RISK_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="is_short", regParam=1e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(union_by_name([training_data, pseudo_observations]))
    )


def score_risk(model: PipelineModel, panel: DataFrame, release: str) -> DataFrame:
    """Predict next-release shortage probability for each county with a density in ``release``."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_select_risk_inputs(panel, release)).select(
        COUNTY, "density", risk.alias("risk")
    )


def evaluate_risk_scores(
    risk_scores: DataFrame, panel: DataFrame, release: str
) -> DataFrame:
    """Compute ROC AUC and mean squared error (Brier score) against a release's shortage labels."""
    score_distribution = cumulative_distribution(
        risk_scores.join(_get_shortage_labels(panel, release), COUNTY).withColumn(
            RELEASE, F.lit(release)
        ),
        [RELEASE],
        "risk",
        short="sum(is_short)",
        served="sum(1 - is_short)",
    )
    concordant_pairs = "sum(short * (served_before + served / 2))"
    squared_errors = "sum(short * pow(1 - risk, 2) + served * pow(risk, 2))"
    return score_distribution.groupBy(RELEASE).agg(
        F.expr("sum(rows) AS counties"),
        F.expr("sum(short) / sum(rows) AS short_share"),
        F.expr(
            f"try_divide({concordant_pairs}, sum(short) * sum(served)) AS area_under_roc"
        ),
        F.expr(f"{squared_errors} / sum(rows) AS squared_error"),
    )


def _select_risk_inputs(panel: DataFrame, release: str) -> DataFrame:
    rows = panel.where(F.col(RELEASE) == release).where("density IS NOT NULL")
    return rows.select(COUNTY, *RISK_INPUTS)


def _get_shortage_labels(panel: DataFrame, release: str) -> DataFrame:
    label_sql = f"double(density < {SHORTAGE_DENSITY}) AS is_short"
    return _select_risk_inputs(panel, release).selectExpr(COUNTY, label_sql)


def project_providers(panel: DataFrame, targets: dict[str, str]) -> FitResult:
    """Forecast county provider counts; ``targets`` maps each origin release to the next release.

    Growth rates differ by profession, so each is estimated from all counties' release-over-release
    changes up to the origin release, excluding outliers that double or halve a count.
    Decimal-shift errors in the latest count are corrected first. For target releases present in
    the panel, the summary compares the forecast error with a carry-forward baseline.
    """
    county_window_sql = f"OVER (PARTITION BY {COUNTY} ORDER BY {RELEASE})"
    history = materialize(
        panel.where(providers_fully_reported()).selectExpr(
            *PANEL_KEY,
            "providers",
            *PROVIDER_MEASURES,
            *[
                f"lag({m}) {county_window_sql} AS {m}_earlier"
                for m in PROVIDER_MEASURES
            ],
        )
    )
    profession_window = Window.partitionBy("profession").orderBy(RELEASE)
    pooled_growth = F.try_divide(
        F.sum("later").over(profession_window), F.sum("earlier").over(profession_window)
    )
    stack_args = ", ".join(f"'{m}', {m}_earlier, {m}" for m in PROVIDER_MEASURES)
    is_inlier = f"greatest(earlier, later) <= 2 * least(earlier, later) + {DATA_ERROR_MIN_COUNT}"
    growth_factors = (
        history.selectExpr(
            RELEASE,
            f"stack({len(PROVIDER_MEASURES)}, {stack_args}) AS (profession, earlier, later)",
        )
        .groupBy(RELEASE, "profession")
        .agg(
            *[
                F.expr(
                    f"sum({column}) FILTER (WHERE earlier IS NOT NULL AND {is_inlier}) AS {column}"
                )
                for column in ("earlier", "later")
            ]
        )
        .withColumn("growth", pooled_growth)
        .groupBy(RELEASE)
        .agg(F.expr("map_from_entries(collect_list((profession, growth))) AS growth"))
    )

    def forecast_sql(measure: str) -> str:
        low, high = (f"{factor} * {measure}_earlier" for factor in DATA_ERROR_FACTORS)
        is_decimal_shift = f"{measure}_earlier >= {DATA_ERROR_MIN_COUNT} AND {measure} BETWEEN {low} AND {high}"
        return f"{measure} / if({is_decimal_shift}, 10, 1) * coalesce(growth['{measure}'], 1)"

    schema = f"{RELEASE} STRING, target_release STRING"
    release_pairs = F.broadcast(
        create_small_dataframe(panel.sparkSession, targets.items(), schema)
    )
    forecasts = with_summary(
        history.join(release_pairs, RELEASE), growth_factors, [RELEASE]
    ).selectExpr(
        COUNTY,
        "target_release",
        "providers AS last_providers",
        f"{' + '.join(map(forecast_sql, PROVIDER_MEASURES))} AS forecast",
    )
    actuals = history.selectExpr(
        COUNTY, f"{RELEASE} AS target_release", "providers AS actual"
    )
    summary = (
        forecasts.join(actuals, [COUNTY, "target_release"])
        .groupBy("target_release")
        .agg(
            F.expr("count(*) AS counties"),
            F.expr("avg(abs(forecast - actual)) AS forecast_error"),
            F.expr("avg(abs(last_providers - actual)) AS carry_forward_error"),
            F.expr("try_divide(sum(forecast), sum(actual)) AS total_ratio"),
        )
    )
    return FitResult(forecasts, summary)


def shortage_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    releases: tuple[str, str, str] = ("2022-2023", "2023-2024", "2024-2025"),
) -> DataFrame:
    """Predict each county's shortage risk in the last of three releases from the first two.

    The model is saved for use with ``score_risk``, along with its accuracy on the held-out release.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    previous_release, current_release, holdout_release = releases
    panel = materialize(read_figures(spark, data_dir).select(*PANEL_KEY, *RISK_INPUTS))
    model = train_risk_model(panel, previous_release, current_release)
    risk_scores = score_risk(model, panel, current_release)
    run_concurrently(
        spark,
        lambda: model.write().overwrite().save(join_path(output_dir, RISK_MODEL)),
        lambda: write_table(
            evaluate_risk_scores(risk_scores, panel, holdout_release),
            output_dir,
            RISK_ACCURACY,
        ),
    )
    return risk_scores


def forecast_providers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    releases: tuple[str, ...] = ("2023-2024", "2024-2025", "2025-2026"),
) -> DataFrame:
    """Forecast county provider counts from each release to the next, and write backtest metrics."""
    fit_result = project_providers(
        read_figures(spark, data_dir), dict(zip(releases, releases[1:]))
    )
    return fit_result.store_summary(output_dir, "forecast_accuracy")
