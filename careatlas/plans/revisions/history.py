"""Revision history of the measures: SCD Type 2 versions and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import per_10k, provider_total
from careatlas.operators.scans import OrderedGroups, Scan
from careatlas.plans.revisions.feed import (
    FIGURE_KEY,
    VERSIONED_VALUE,
    read_revisions,
    filter_valid_revisions,
)
from careatlas.plans.warehouse.areas import read_lookup
from careatlas.plans.warehouse.panel import (
    PANEL_KEY,
    read_figures,
    with_county_name_and_state,
)
from careatlas.sources.tables import write_table
from careatlas.vocabulary import DENSITY_MEASURES, RELEASE, STATE

QUARTER_ENDS = (date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1), date(2026, 1, 1))


def build_figure_history(revisions: DataFrame) -> DataFrame:
    """Return one row per version of each figure, with its validity interval.

    Duplicate deliveries and revisions that leave the value unchanged do not create a new version.
    A figure's intervals have no gaps or overlaps, and the last one is open-ended.
    """
    deduplicated = filter_valid_revisions(revisions).drop("received_at").distinct()
    is_change = "previous IS NULL OR previous.new_value IS DISTINCT FROM new_value"
    return (
        OrderedGroups.of(deduplicated, FIGURE_KEY, ["revised_at", "revision_id"])
        .scan(previous=Scan("max", VERSIONED_VALUE, "before"))
        .where(is_change)
        .scan(
            earlier=Scan("sum", "1", "before"),
            valid_to=Scan("min", "revised_at", "after"),
        )
        .rows()
        .selectExpr(
            "revision_id",
            *FIGURE_KEY,
            "earlier + 1 AS version_number",
            "new_value",
            "revised_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def compute_access_as_of(
    figures: DataFrame, lookup: DataFrame, revisions: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute access per date, release and state, applying only revisions received before that date.

    The cutoff is midnight UTC. The feed is scanned once for all dates and aggregated to one row per
    county and release.
    """
    latest_revision_exprs = [
        f"""max({VERSIONED_VALUE}) FILTER (WHERE measure_name = '{measure}'
                                         AND received_at < TIMESTAMP '{as_of_date} 00:00:00Z')
            AS {measure}_{index}"""
        for index, as_of_date in enumerate(dates)
        for measure in DENSITY_MEASURES
    ]
    latest_revisions = (
        filter_valid_revisions(revisions)
        .where(f"measure_name IN {DENSITY_MEASURES}")
        .groupBy(*PANEL_KEY)
        .agg(*map(F.expr, latest_revision_exprs))
    )

    def build_snapshot_expr(index: int) -> str:
        value_exprs = [
            f"if({name}_{index} IS NULL, {name}, {name}_{index}.new_value) AS {name}"
            for name in DENSITY_MEASURES
        ]
        return (
            f"struct(DATE '{dates[index]}' AS known_before, {', '.join(value_exprs)})"
        )

    snapshots_sql = ", ".join(map(build_snapshot_expr, range(len(dates))))
    return (
        with_county_name_and_state(
            figures.join(latest_revisions, list(PANEL_KEY), "full"), lookup
        )
        .selectExpr(RELEASE, STATE, f"inline(array({snapshots_sql}))")
        .where("population > 0")
        .withColumn("providers", provider_total())
        .groupBy("known_before", RELEASE, STATE)
        .agg(
            F.count("*").alias("counties"),
            F.sum("population").alias("population"),
            F.sum("providers").alias("providers"),
            per_10k("sum(providers)", "sum(population)").alias("providers_per_10k"),
        )
    )


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the versions of every revised figure as a slowly changing dimension."""
    versions = build_figure_history(read_revisions(spark, data_dir))
    return write_table(versions, output_dir, "revision_history")


def state_access_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Compute state access metrics as of each quarter end, excluding later revisions."""
    return compute_access_as_of(
        read_figures(spark, data_dir),
        read_lookup(spark, data_dir),
        read_revisions(spark, data_dir),
        dates,
    )
