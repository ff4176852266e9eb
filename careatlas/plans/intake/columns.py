"""Column profiling for the wide files, to help select additional variables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.session import setting
from careatlas.sources.archive import LineArchive, explode_all_cells
from careatlas.sources.headers import explode_header_columns
from careatlas.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 KiB per column.
SKETCH_BITS = 14

# Spark falls back to sort-based aggregation above this many sketches per task (default 128).
SORT_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SORT_FALLBACK_THRESHOLD = 8192


def profile_dated_columns(archive: LineArchive) -> DataFrame:
    """Compute completeness, zero counts and summary statistics per usable file and dated column."""
    column_stats = _aggregate_by_position(
        explode_all_cells(archive.data_lines()),
        F.count("value").alias("number_cells"),
        F.expr("count_if(value = 0) AS zero_cells"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
    )
    return (
        _with_header_names(column_stats, archive.files)
        .where("data_year IS NOT NULL")
        .fillna(0, ["number_cells", "zero_cells"])
        .selectExpr(
            "file_id",
            "column_name",
            "number_cells",
            "data_lines - number_cells AS missing_cells",
            "zero_cells",
            "min_value",
            "max_value",
            "mean_value",
            "stddev_value",
        )
    )


def estimate_cardinalities(archive: LineArchive) -> DataFrame:
    """Compute non-missing and approximate distinct string counts per usable file and column."""
    cells = explode_all_cells(archive.data_lines()).withColumn(
        "filled", F.expr("if(text IN ('', '.'), NULL, text)")
    )
    column_stats = _aggregate_by_position(
        cells,
        F.count("filled").alias("filled_cells"),
        F.hll_sketch_estimate(F.hll_sketch_agg("filled", SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
    )
    with setting(cells.sparkSession, SORT_FALLBACK_SETTING, SORT_FALLBACK_THRESHOLD):
        column_stats = materialize(column_stats)
    return (
        _with_header_names(column_stats, archive.files)
        .select("file_id", "column_name", "filled_cells", "distinct_estimate")
        .fillna(0)
    )


def _aggregate_by_position(cells: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by column position, which avoids a join and shuffles only one row per column."""
    return (
        cells.where("position <= size(header_cells)")
        .groupBy("file_id", "position")
        .agg(F.count("*").alias("lines_reaching"), *agg_exprs)
    )


def _with_header_names(column_stats: DataFrame, files: DataFrame) -> DataFrame:
    """Join header names by position, including columns absent from every line of a usable file."""
    return (
        explode_header_columns(files)
        .join(column_stats, ["file_id", "position"], "full")
        .withColumn(
            "data_lines", F.max("lines_reaching").over(Window.partitionBy("file_id"))
        )
        .where("column_name IS NOT NULL AND data_lines IS NOT NULL")
    )


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every dated column in the wide files to detect empty or implausible columns."""
    return profile_dated_columns(LineArchive.read(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys, codes and constants."""
    return estimate_cardinalities(LineArchive.read(spark, data_dir))
