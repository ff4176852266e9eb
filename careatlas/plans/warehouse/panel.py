"""County panel: the base dataset for reports, with exactly one row per county and release.

The raw tables contain duplicate keys and encode missing values in several ways. The panel
deduplicates by taking the maximum plausible value of each measure, so the result is unaffected by
duplicate rows or row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import has_county_code, padded_key
from careatlas.functions.rates import density, plausible, provider_total
from careatlas.operators.frames import create_small_dataframe, union_by_name
from careatlas.plans.warehouse.areas import counties, read_lookup
from careatlas.plans.warehouse.staging import union_releases
from careatlas.session import run_concurrently
from careatlas.sources.scratch import resolve_output_folder
from careatlas.sources.tables import read_raw_tables, write_table
from careatlas.vocabulary import COUNTY, KEY, MEASURES, RELEASE, STATE

PANEL_KEY = (COUNTY, RELEASE)
PANEL_COLUMNS = {
    **dict.fromkeys([*PANEL_KEY, "county_name", STATE], "STRING"),
    **dict.fromkeys([*MEASURES, "providers", "density"], "DOUBLE"),
}
PANEL_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PANEL_COLUMNS.items())

RELEASE_PAIR_KEY = ("from_release", "to_release")
COMPARISON_SUFFIXES = ("before", "after")


def build_county_figures(raw_tables: Iterable[DataFrame]) -> DataFrame:
    """Build the panel without county name and state, for reports that do not need the lookup."""
    return (
        union_releases(raw_tables, plausible)
        .where(has_county_code(KEY))
        .groupBy(padded_key(KEY).alias(COUNTY), RELEASE)
        .agg(*[F.expr(f"max({measure}) AS {measure}") for measure in MEASURES])
        .transform(with_supply)
    )


def with_supply(figures: DataFrame) -> DataFrame:
    """Add the ``providers`` total and the provider ``density`` per 10,000 residents."""
    return figures.withColumn("providers", provider_total()).withColumn(
        "density", density("providers", "population").cast("double")
    )


def with_county_name_and_state(figures: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add county name and state. Both sides have few rows per county, so the join has no skew."""
    return figures.join(counties(lookup_df).drop("listed_rows"), COUNTY, "left")


def get_release_labels(df: DataFrame) -> list[str]:
    """Return the distinct release labels, oldest first."""
    return sorted(row[RELEASE] for row in df.select(RELEASE).distinct().collect())


def filter_latest_release(panel_df: DataFrame) -> DataFrame:
    """Filter the panel to its latest release."""
    return panel_df.where(F.col(RELEASE).isin(get_release_labels(panel_df)[-1:]))


def pair_consecutive_releases(panel_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per county and pair of consecutive releases (``RELEASE_PAIR_KEY``).

    A county is included if it appears in either release. Each column is pivoted into
    ``<name>_before`` and ``<name>_after``, which are null if that release has no row.
    """
    pair_rows = [
        (release, *pair)
        for pair in pairwise(get_release_labels(panel_df))
        for release in pair
    ]
    schema = ", ".join(f"{name} STRING" for name in (RELEASE, *RELEASE_PAIR_KEY))
    return (
        panel_df.join(
            F.broadcast(
                create_small_dataframe(panel_df.sparkSession, pair_rows, schema)
            ),
            RELEASE,
        )
        .groupBy(COUNTY, *RELEASE_PAIR_KEY)
        .agg(
            *[
                F.expr(
                    f"max({name}) FILTER (WHERE {RELEASE} = {release_col}) AS {name}_{suffix}"
                )
                for name in columns
                for suffix, release_col in zip(COMPARISON_SUFFIXES, RELEASE_PAIR_KEY)
            ]
        )
    )


def read_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``build_county_figures`` to the raw tables in ``data_dir``."""
    return build_county_figures(read_raw_tables(spark, data_dir).values())


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel lazily from ``data_dir``, so a report scans only the columns it uses."""
    return with_county_name_and_state(
        read_figures(spark, data_dir), read_lookup(spark, data_dir)
    )


def county_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel partitioned by release, and quarantine raw rows with no valid county code."""
    output_dir = resolve_output_folder(spark, output_dir)
    raw_tables = read_raw_tables(spark, data_dir).values()
    quarantine_df = union_by_name(raw_tables).where(~has_county_code(KEY))
    panel_df = with_county_name_and_state(
        build_county_figures(raw_tables), read_lookup(spark, data_dir)
    )
    panel_df = panel_df.selectExpr(*PANEL_COLUMNS)
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            panel_df, output_dir, "county_panel", partition_by=[RELEASE]
        ),
        lambda: write_table(quarantine_df, output_dir, "rows_without_county"),
    )
    return written_df
