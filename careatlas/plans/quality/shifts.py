"""Detect data drift in measures between consecutive releases.

Columns are matched by name alone. If the publisher empties one, changes its unit or carries last
year's values forward, ingestion still succeeds and each individual row looks plausible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.plans.warehouse.panel import (
    RELEASE_PAIR_KEY,
    pair_consecutive_releases,
    read_figures,
)
from careatlas.vocabulary import MEASURES

JUMP_FACTOR = 5
MIN_COMPARED_COUNTIES = 10


def detect_measure_shifts(panel: DataFrame) -> DataFrame:
    """Compute drift metrics and a verdict for each measure and pair of consecutive releases.

    Counties are ``compared`` if the measure is positive in both releases. A measure is ``lost`` if
    its non-null count drops by more than half, ``rescaled`` if most compared values change at least
    fivefold in either direction, ``frozen`` if none change, and ``unknown`` if too few are compared.
    """
    stack_args = ", ".join(
        f"'{name}', {name}_before, {name}_after" for name in MEASURES
    )
    positive_filter = "FILTER (WHERE old > 0 AND new > 0)"
    is_large_change = f"greatest(old, new) >= {JUMP_FACTOR} * least(old, new)"
    verdict = (
        F.when(F.expr("2 * reported_after < reported_before"), "lost")
        .when(F.col("compared") < MIN_COMPARED_COUNTIES, "unknown")
        .when(F.expr("2 * jumped > compared"), "rescaled")
        .when(F.expr("unchanged = compared"), "frozen")
        .otherwise("plausible")
    )
    return (
        pair_consecutive_releases(panel, MEASURES)
        .selectExpr(
            *RELEASE_PAIR_KEY,
            f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, old, new)",
        )
        .groupBy(*RELEASE_PAIR_KEY, "measure_name")
        .agg(
            F.expr("count(old) AS reported_before"),
            F.expr("count(new) AS reported_after"),
            F.expr(f"count(*) {positive_filter} AS compared"),
            F.expr(f"count_if(old = new) {positive_filter} AS unchanged"),
            F.expr(f"count_if({is_large_change}) {positive_filter} AS jumped"),
            F.expr(
                f"sum(new) {positive_filter} / sum(old) {positive_filter} AS total_ratio"
            ),
        )
        .withColumn("verdict", verdict)
    )


def release_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag measures that are missing, rescaled or stale compared with the previous release."""
    return detect_measure_shifts(read_figures(spark, data_dir))
