"""Build county time series by data year from all releases.

Releases overlap: each repeats, and sometimes restates, the data years of the previous release.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.cells import cell_at
from careatlas.functions.rates import per_10k
from careatlas.session import setting, shuffles_sized_for
from careatlas.sources.archive import (
    LineArchive,
    explode_all_cells,
    line_numbers,
    read_cells,
    with_cells,
)
from careatlas.sources.headers import explode_header_columns
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import write_table
from careatlas.vocabulary import (
    COUNTY,
    DENSITY_MEASURES,
    MEASURE_VARIABLES,
    PROVIDER_MEASURES,
    RELEASE,
)

SERIES_KEY = ("category", "base_name", "data_year")

# Keeping one file open per data year lets a write task skip sorting its rows by year.
MAX_OPEN_FILES = 16
BUFFER_BYTES_PER_FILE = 16 * 1024**2

WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES,
    "parquet.block.size": BUFFER_BYTES_PER_FILE,
    # Lines explode into one row per cell, so the default split size would cause straggler tasks.
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    # These values repeat for every county, so their statistics would not help with data skipping.
    "parquet.column.statistics.enabled#category": "false",
    "parquet.column.statistics.enabled#base_name": "false",
    "parquet.column.statistics.enabled#source_release": "false",
    "parquet.size.statistics.enabled": "false",
}

# For task sizing, a whole line counts as this many rows.
ROWS_PER_LINE = 2


def pivot_values_by_release(archive: LineArchive, releases: Sequence[str]) -> DataFrame:
    """Return one row per county, variable and data year, with ``value_<n>`` from the n-th release.

    Whole lines are shuffled, since cells would produce a thousand times as many rows: a county's
    lines are pivoted by release, then their cells are unpivoted without another shuffle. Only
    counties duplicated within a file are deduplicated per cell, keeping the last numeric value.
    The rest are exploded in data year order, so writers rarely have to switch output files.
    """

    def aggregate_by_release(
        prefix: str, aggregate: str, condition: str = "true"
    ) -> list[Column]:
        return [
            F.expr(
                f"{aggregate} FILTER (WHERE slot = {n} AND {condition}) AS {prefix}_{n}"
            )
            for n in slots
        ]

    slots = range(len(releases))
    release_slot = F.array_position(F.lit(list(releases)), F.col(RELEASE)) - 1
    dated_columns = (
        explode_header_columns(archive.files)
        .where("data_year IS NOT NULL")
        .withColumn("slot", release_slot)
    )
    lines = archive.county_lines()
    with shuffles_sized_for(lines.sparkSession, ROWS_PER_LINE * archive.lines.count()):
        pivoted_lines = materialize(
            lines.withColumn("slot", release_slot)
            .groupBy(COUNTY, "category")
            .agg(
                *aggregate_by_release("line", "max(line_text)"),
                *aggregate_by_release("lines", "count(*)"),
            )
            .withColumn("repeated", F.greatest(*[f"lines_{n}" for n in slots]) > 1)
        )

    duplicate_keys = materialize(
        pivoted_lines.where("repeated").select(COUNTY, "category")
    )
    deduplicated_values = (
        explode_all_cells(lines.join(duplicate_keys, [COUNTY, "category"], "left_semi"))
        .join(F.broadcast(dated_columns.drop("category")), ["file_id", "position"])
        .groupBy(COUNTY, *SERIES_KEY)
        .agg(
            *aggregate_by_release(
                "value", "max_by(value, line_id)", "value IS NOT NULL"
            )
        )
    )

    positions = dated_columns.groupBy(*SERIES_KEY).agg(
        *aggregate_by_release("at", "max(position)")
    )
    variable_struct = F.struct("data_year", "base_name", *[f"at_{n}" for n in slots])
    sorted_positions = (
        positions.groupBy("category")
        .agg(F.sort_array(F.collect_list(variable_struct)).alias("variables"))
        .select("category", F.inline("variables"))
    )
    return (
        pivoted_lines.where("NOT repeated")
        .withColumns({f"numbers_{n}": line_numbers(f"line_{n}") for n in slots})
        .join(F.broadcast(sorted_positions), "category")
        .withColumns({f"value_{n}": cell_at(f"numbers_{n}", f"at_{n}") for n in slots})
        .select(deduplicated_values.columns)
        .union(deduplicated_values)
    )


def get_latest_values(archive: LineArchive) -> DataFrame:
    """Return the most recently released non-null value per county, variable and data year."""
    releases = _get_padded_release_labels(archive)
    newest_first = list(zip(_get_value_column_names(releases), releases))[::-1]
    source_releases = [
        F.when(F.isnotnull(name), release) for name, release in newest_first
    ]
    release_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name, _ in newest_first
    )
    return (
        pivot_values_by_release(archive, releases)
        .select(
            COUNTY,
            *SERIES_KEY,
            F.coalesce(*[name for name, _ in newest_first]).alias("measure_value"),
            F.coalesce(*source_releases).alias("source_release"),
            F.expr(release_count_sql).alias("release_count"),
        )
        .where("release_count > 0")
    )


def count_restatements(archive: LineArchive) -> DataFrame:
    """Summarize changes from the last published values, per variable, data year and release."""
    releases = _get_padded_release_labels(archive)
    value_columns = _get_value_column_names(releases)
    comparisons = [
        F.struct(
            F.lit(releases[slot]).alias(RELEASE),
            F.expr(f"count(change_{slot}) AS compared"),
            F.expr(f"count_if(change_{slot} > 0) AS raised"),
            F.expr(f"count_if(change_{slot} < 0) AS lowered"),
            F.expr(f"max(abs(change_{slot})) AS largest_change"),
        )
        for slot in range(1, len(releases))
    ]
    changes = {
        f"change_{slot}": F.col(value_columns[slot])
        - F.coalesce(*value_columns[slot - 1 :: -1])
        for slot in range(1, len(releases))
    }
    return (
        pivot_values_by_release(archive, releases)
        .withColumns(changes)
        .groupBy(*SERIES_KEY)
        .agg(F.array(*comparisons).alias("comparisons"))
        .select(*SERIES_KEY, F.inline("comparisons"))
        .where("compared > 0")
    )


def compute_density_by_data_year(archive: LineArchive) -> DataFrame:
    """Compute providers per 10,000 residents using supply and population from the same data year.

    Negative numbers mark missing values. Valid values from the latest release take precedence,
    with the last line breaking ties.
    """
    variables = [
        variable for variable in MEASURE_VARIABLES if variable.name in DENSITY_MEASURES
    ]
    position_exprs = [
        f"""max(position) FILTER (WHERE category = '{v.category}'
                                    AND base_name = '{v.base_names[0]}') AS {v.name}_at"""
        for v in variables
    ]
    positions = (
        explode_header_columns(archive.files)
        .groupBy("file_id", "data_year")
        .agg(*map(F.expr, position_exprs))
        .dropna(how="all", subset=[f"{name}_at" for name in DENSITY_MEASURES])
    )
    latest_value_exprs = [
        f"max_by(value_{name}, ({RELEASE}, line_id)) FILTER (WHERE value_{name} >= 0) AS {name}"
        for name in DENSITY_MEASURES
    ]
    return (
        archive.county_lines()
        .where(F.col("category").isin([variable.category for variable in variables]))
        .transform(with_cells)
        .join(F.broadcast(positions), "file_id")
        .transform(
            read_cells, {f"_{m}": cell_at("cells", f"{m}_at") for m in DENSITY_MEASURES}
        )
        .groupBy(COUNTY, "data_year")
        .agg(*map(F.expr, latest_value_exprs))
        .withColumn("providers", F.expr(" + ".join(PROVIDER_MEASURES)))
        .where("providers IS NOT NULL AND population > 0")
        .select(COUNTY, "data_year", "providers", "population")
        .withColumn("providers_per_10k", per_10k("providers", "population"))
    )


def _get_padded_release_labels(archive: LineArchive) -> list[str]:
    """Return the archive's releases, padded to at least two with a label that matches no line."""
    releases = archive.releases()
    return [""] * (2 - len(releases)) + releases


def _get_value_column_names(releases: Sequence[str]) -> list[str]:
    return [f"value_{slot}" for slot in range(len(releases))]


def variable_time_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all releases' dated columns as one long county time series partitioned by data year."""
    series = get_latest_values(LineArchive.read(spark, data_dir))
    with ExitStack() as stack:
        for key, value in WRITE_SETTINGS.items():
            stack.enter_context(setting(spark, key, value))
        return write_table(
            series, output_dir, "variable_time_series", partition_by=["data_year"]
        )


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each release restates the values of earlier releases."""
    return count_restatements(LineArchive.read(spark, data_dir))


def same_year_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider density by actual data year, since a single release mixes data years."""
    return compute_density_by_data_year(LineArchive.read(spark, data_dir))
