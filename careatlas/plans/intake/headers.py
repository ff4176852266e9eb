"""Header resolution and schema drift reports for the source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.sources.headers import resolve_file_layouts, explode_header_columns
from careatlas.sources.tables import read_table
from careatlas.vocabulary import KEY, MEASURE_VARIABLES, RELEASE, Variable


def resolve_headers(
    files: DataFrame, variables: Sequence[Variable] = MEASURE_VARIABLES
) -> DataFrame:
    """Return one row per source file and target column, with the header cell it maps to.

    Each variable resolves its year suffix independently, so one release may mix data years, which
    the landed tables do not show. Cell, position, year and rank are null for unmatched columns.
    """
    null_year_fields = "int(NULL) AS data_year, int(NULL) AS suffix_rank"
    target_columns_sql = f"""
        inline(concat(
            array(struct('{KEY}' AS name, key_position AS position, {null_year_fields})),
            transform(places, p -> struct(p.name AS name, p.position AS position, {null_year_fields})),
            transform(variables, v -> struct(v.name AS name, v.position AS position,
                                             v.data_year AS data_year,
                                             v.suffix_rank AS suffix_rank))))"""
    return (
        resolve_file_layouts(files, variables)
        .selectExpr("*", target_columns_sql)
        .selectExpr(
            "file_id",
            RELEASE,
            "category",
            "name AS wanted_column",
            "get(header_cells, position - 1) AS header_cell",
            "position AS cell_position",
            "data_year",
            "suffix_rank",
        )
    )


def pair_consecutive_files(files: DataFrame) -> DataFrame:
    """Pair each file with the previous one in its category, as two rows flagged by ``is_new``.

    A pair is keyed by its category and its later release.
    """
    category_window = Window.partitionBy("category").orderBy(RELEASE)
    return (
        files.withColumn("previous_release", F.lag(RELEASE).over(category_window))
        .withColumn("previous_file", F.lag("file_id").over(category_window))
        .where("previous_file IS NOT NULL")
        .selectExpr(
            "category",
            RELEASE,
            "previous_release",
            "stack(2, previous_file, false, file_id, true) AS (file_id, is_new)",
        )
    )


def compare_headers(files: DataFrame) -> DataFrame:
    """Return variables added, dropped or stale (no newer data year) since the previous file."""
    variables = (
        explode_header_columns(files)
        .where("column_name <> ''")
        .selectExpr(
            "file_id", "coalesce(base_name, column_name) AS variable_name", "data_year"
        )
    )
    group_keys = ["category", RELEASE, "previous_release", "variable_name"]
    change_kind = (
        F.when(F.bool_and("is_new"), "added")
        .when(~F.bool_or("is_new"), "dropped")
        .when(F.col("new_year") <= F.col("old_year"), "stale")
    )
    return (
        pair_consecutive_files(files.where("header_line IS NOT NULL"))
        .join(variables, "file_id")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(data_year) FILTER (WHERE NOT is_new) AS old_year"),
            F.expr("max(data_year) FILTER (WHERE is_new) AS new_year"),
            change_kind.alias("change_kind"),
        )
        .where("change_kind IS NOT NULL")
        .select(*group_keys, "change_kind", "old_year", "new_year")
    )


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source column and data year for each target column in every file."""
    return resolve_headers(read_table(spark, data_dir, "release_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables that each release adds, drops or fails to update."""
    return compare_headers(read_table(spark, data_dir, "release_files"))
