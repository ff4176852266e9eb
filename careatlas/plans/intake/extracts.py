"""Extract parsed numeric values from the archived lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.cells import cell_text_sql, number_sql
from careatlas.operators.frames import computed_once
from careatlas.operators.joins import balanced_join
from careatlas.session import run_concurrently
from careatlas.sources.archive import (
    LineArchive,
    explode_measure_cells,
    with_measure_slots,
)
from careatlas.sources.headers import resolve_file_layouts
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import CATEGORIES, KEY, RELEASE, Variable

log = logging.getLogger(__name__)

# Additional variables requested by planners, with every base name they have been published under.
EXTRA_VARIABLES = (
    Variable("pediatricians", "hp", ("md_child_offc",)),
    Variable("pharmacies", "hf", ("pharm_priv", "drug_stores_priv")),
    Variable("births", "pop", ("births_cnt", "live_births_tot")),
    Variable("deaths", "pop", ("deaths_cnt", "all_deaths_tot")),
)


def scan_measures(archive: LineArchive) -> DataFrame:
    """Return one row per data line and resolved measure, with its source line ID and data year."""
    return explode_measure_cells(archive.data_lines()).selectExpr(
        "line_id",
        RELEASE,
        "category",
        KEY,
        "measure_name",
        "data_year",
        "value AS measure_value",
    )


def fill_from_other_years(archive: LineArchive) -> DataFrame:
    """Fill each null measure with the first numeric value from its other data years on that line.

    Only the release's preferred years are considered, in order of preference.
    """
    cells_sql = "transform(choices, choice -> get(cells, choice.position - 1))"
    texts_sql = f"transform({cells_sql}, c -> {cell_text_sql('c')})"
    candidates_sql = f"""zip_with(choices, {texts_sql}, (choice, t) ->
        struct(choice.data_year AS used_year, {number_sql("t")} AS filled_value))"""
    fallback_sql = (
        f"get(filter({candidates_sql}, offer -> offer.filled_value IS NOT NULL), 0)"
    )
    return (
        computed_once(explode_measure_cells(archive.data_lines()), "value")
        .where("value IS NULL")
        .withColumn("fill", F.expr(fallback_sql))
        .selectExpr(
            "line_id",
            RELEASE,
            KEY,
            "measure_name",
            "data_year AS wanted_year",
            "fill.*",
        )
    )


def extract_variables(archive: LineArchive, variables: Sequence[Variable]) -> DataFrame:
    """Merge the given variables into county rows per release, using the same rules as ingest.

    A variable missing from a release is null for that release and is logged as a warning.
    """
    names_by_category = {
        c: [v.name for v in variables if v.category == c] for c in CATEGORIES
    }
    slots = range(max(map(len, names_by_category.values())))
    lines = materialize(
        with_measure_slots(archive.data_lines(variables), slots).select(
            RELEASE, KEY, "category", *[f"value_{slot}" for slot in slots]
        )
    )
    category_dfs = [
        lines.where(F.col("category") == category).select(
            RELEASE,
            KEY,
            *[F.col(f"value_{slot}").alias(name) for slot, name in enumerate(names)],
        )
        for category, names in names_by_category.items()
    ]
    merged, missing_by_release = run_concurrently(
        lines.sparkSession,
        lambda: balanced_join(category_dfs, [RELEASE, KEY], "full"),
        lambda: find_missing_variables(archive.files, lines, variables),
    )
    for release, missing_names in missing_by_release.items():
        log.warning("%s has no column for %s", release, ", ".join(missing_names))
    return merged.rows.select(
        KEY, *sorted(variable.name for variable in variables), RELEASE
    )


def find_missing_variables(
    files: DataFrame, data_lines: DataFrame, variables: Sequence[Variable]
) -> dict[str, list[str]]:
    """Return, by release, the variables with no column in any file that contains data lines."""
    nonempty_categories = data_lines.select(RELEASE, "category").distinct()
    resolved_variables = (
        resolve_file_layouts(
            files.join(nonempty_categories, [RELEASE, "category"]), variables
        )
        .selectExpr(RELEASE, "inline(variables)")
        .where("position IS NOT NULL")
    )
    requested_names = F.lit([variable.name for variable in variables])
    missing_variables = (
        files.join(resolved_variables, RELEASE, "left")
        .groupBy(RELEASE)
        .agg(F.array_except(requested_names, F.collect_set("name")).alias("names"))
        .where("size(names) > 0")
    )
    return dict(sorted(missing_variables.collect()))


def category_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the standard measures from all files into one long-format table of numeric values."""
    return scan_measures(LineArchive.read(spark, data_dir))


def year_fallback_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a county's missing measure from the other data years on the same line."""
    return fill_from_other_years(LineArchive.read(spark, data_dir))


def extract_chosen_variables(
    spark: SparkSession, data_dir: str, variables: Sequence[Variable] = EXTRA_VARIABLES
) -> DataFrame:
    """Extract variables beyond the standard measures, resolving column renames across releases."""
    return extract_variables(LineArchive.read(spark, data_dir), variables)
