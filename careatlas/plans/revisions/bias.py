"""Measure the accuracy of initially published values against their later revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.plans.revisions.feed import get_latest_revisions, read_revisions
from careatlas.plans.warehouse.panel import PANEL_KEY, read_figures
from careatlas.vocabulary import MEASURES, RELEASE

# Outcome of a value's latest revision. The conditions are mutually exclusive and exhaustive.
OUTCOMES = {
    "raised": "corrected > published",
    "lowered": "corrected < published",
    "confirmed": "corrected <=> published",
    "withdrawn": "corrected IS NULL AND published IS NOT NULL",
    "supplied": "corrected IS NOT NULL AND published IS NULL",
}


def compare_with_corrections(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute revision outcome counts and net and gross percent change per release and measure.

    Both percentages are relative to the published total of rows where both values are non-null.
    Increases and decreases cancel in the net change, so it measures bias; the gross change measures
    noise. The feed is deduplicated to one row per county, release and measure before the join.
    """
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in MEASURES)

    def build_pct_change_expr(change_expr: str) -> str:
        published_total = "sum(published) FILTER (WHERE corrected IS NOT NULL)"
        return f"try_divide(100 * sum({change_expr}), {published_total})"

    return (
        get_latest_revisions(revisions)
        .join(panel, list(PANEL_KEY))
        .withColumn("published", F.expr(f"CASE measure_name {when_clauses} END"))
        .withColumn("corrected", F.col("newest.new_value"))
        .groupBy(RELEASE, "measure_name")
        .agg(
            F.expr("count(*) AS revised_figures"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in OUTCOMES.items()
            ],
            F.expr(build_pct_change_expr("corrected - published")).alias(
                "net_change_pct"
            ),
            F.expr(build_pct_change_expr("abs(corrected - published)")).alias(
                "gross_change_pct"
            ),
        )
    )


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measures are initially overestimated, underestimated or just noisy."""
    return compare_with_corrections(
        read_figures(spark, data_dir), read_revisions(spark, data_dir)
    )
