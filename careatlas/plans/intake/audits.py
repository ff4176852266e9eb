"""Pre-merge data quality audits that show how the delivered files will be ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.cells import is_blank, split_cells
from careatlas.functions.keys import CODE_LENGTH
from careatlas.operators.frames import computed_once
from careatlas.sources.archive import (
    MEASURE_SLOTS,
    LineArchive,
    explode_measure_cells,
    with_measure_slots,
)
from careatlas.sources.headers import resolve_file_layouts
from careatlas.vocabulary import CATEGORIES, KEY, RELEASE


def describe_files(archive: LineArchive) -> DataFrame:
    """Return the status, header size and line counts of each expected file."""
    headers = resolve_file_layouts(archive.files).selectExpr(
        "file_id",
        "key_position",
        "size(header_cells) AS header_cells",
        "size(filter(variables, v -> v.position IS NOT NULL)) AS measures_matched",
    )
    line_counts = (
        archive.lines.select(
            "file_id",
            F.when(~is_blank("line_text"), F.size(split_cells("line_text"))).alias(
                "line_cells"
            ),
        )
        .transform(computed_once, "line_cells")
        .join(F.broadcast(headers), "file_id")
        .groupBy("file_id")
        .agg(
            F.expr("count(line_cells) AS data_lines"),
            F.expr("count_if(line_cells IS NULL) AS blank_lines"),
            F.expr("count_if(line_cells < header_cells) AS short_lines"),
            F.expr("count_if(line_cells > header_cells) AS long_lines"),
        )
    )
    count_cols = ["header_cells", "measures_matched", *line_counts.columns[1:]]
    status = (
        F.when(F.isnull("header_line"), "missing")
        .when(F.isnull("key_position"), "no_key")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("usable")
    )
    return (
        archive.files.join(headers, "file_id", "left")
        .join(line_counts, "file_id", "left")
        .fillna(0, count_cols)
        .select("file_id", RELEASE, "category", status.alias("status"), *count_cols)
    )


def classify_cells(archive: LineArchive) -> DataFrame:
    """Count numeric, empty, dot and unparseable cells per file and measure.

    ``top_unreadable`` is the most frequent unparseable value, with ties broken in ascending order.
    """
    is_unparseable = "other_text NOT IN ('', '.')"
    predicates = {
        "number_cells": "other_text IS NULL",
        "empty_cells": "other_text = ''",
        "dot_cells": "other_text = '.'",
        "unreadable_cells": is_unparseable,
    }
    return (
        explode_measure_cells(archive.data_lines())
        .withColumn("other_text", F.expr("if(value IS NULL, coalesce(text, ''), NULL)"))
        .groupBy("file_id", "measure_name", "other_text")
        .count()
        .groupBy("file_id", "measure_name")
        .agg(
            *[
                F.expr(f"sum(if({predicate}, count, 0)) AS {name}")
                for name, predicate in predicates.items()
            ],
            F.expr(
                f"min_by(other_text, struct(-count, other_text)) FILTER (WHERE {is_unparseable})"
            ).alias("top_unreadable"),
        )
    )


def audit_keys(archive: LineArchive) -> DataFrame:
    """Count null, overlength, duplicate and conflicting keys per usable file.

    A duplicate key conflicts if its lines differ in any measure, including null versus non-null.
    """
    value_cols = [f"value_{slot}" for slot in MEASURE_SLOTS]
    has_conflict = " OR ".join(
        f"min({col}) < max({col}) OR count({col}) NOT IN (0, count(*))"
        for col in value_cols
    )
    return (
        with_measure_slots(archive.data_lines())
        .groupBy("file_id", KEY)
        .agg(F.expr("count(*) AS lines"), F.expr(has_conflict).alias("conflicting"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(lines) AS data_lines"),
            F.expr(f"sum(if({KEY} IS NULL, lines, 0)) AS null_key_lines"),
            F.expr(
                f"sum(if(length({KEY}) > {CODE_LENGTH}, lines, 0)) AS long_key_lines"
            ),
            F.expr(f"count({KEY}) AS distinct_keys"),
            F.expr(f"count({KEY}) FILTER (WHERE lines > 1) AS repeated_keys"),
            F.expr(f"count({KEY}) FILTER (WHERE conflicting) AS conflicting_keys"),
            F.expr(f"max(if({KEY} IS NULL, 0, lines)) AS max_lines_per_key"),
        )
    )


def compute_category_overlap(archive: LineArchive) -> DataFrame:
    """Count keys and merged rows by release and the exact set of categories containing each key.

    The merged row count is derived from per-key line counts without running the merge.
    """
    join_cardinality = " * ".join(
        f"greatest({category}_lines, 1)" for category in CATEGORIES
    )
    return (
        archive.data_lines()
        .groupBy(RELEASE, KEY)
        .agg(*[F.expr(f"count_if(category = '{c}') AS {c}_lines") for c in CATEGORIES])
        .groupBy(
            RELEASE, *[F.expr(f"{c}_lines > 0").alias(f"in_{c}") for c in CATEGORIES]
        )
        .agg(
            F.expr("count(*) AS key_count"),
            F.expr(f"sum({join_cardinality}) AS merged_rows"),
        )
    )


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and shape of each expected file."""
    return describe_files(LineArchive.read(spark, data_dir))


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells of each measure that become null when cast to a numeric type."""
    return classify_cells(LineArchive.read(spark, data_dir))


def key_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's invalid or duplicate county keys that would distort the merge or lookup."""
    return audit_keys(LineArchive.read(spark, data_dir))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report county overlap between each release's files and the expected merged row count."""
    return compute_category_overlap(LineArchive.read(spark, data_dir))
