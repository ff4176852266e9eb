"""Ingest each release's category files into one county-level Parquet landing table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.joins import balanced_join
from careatlas.plans.warehouse.receipts import (
    FileReport,
    ReleaseReport,
    invalidate_receipt,
    write_receipt,
)
from careatlas.session import map_concurrently
from careatlas.sources.delivery import SourceFile, inspect_release, scan_file
from careatlas.sources.files import literal_path, size_in_bytes
from careatlas.sources.tables import raw_table_name, table_path, write_table
from careatlas.vocabulary import (
    KEY,
    MEASURE_VARIABLES,
    PLACE_COLUMNS,
    RELEASE,
    Release,
    Variable,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """Configuration of a CSV delivery: input directory, releases and variables to extract."""

    input_dir: str
    releases: Sequence[Release]
    variables: Sequence[Variable] = MEASURE_VARIABLES
    multi_line: bool = False

    def release(self, label: str) -> Release:
        """Return the release with this label, or an empty release if it is not listed."""
        return next(
            (r for r in self.releases if r.label == label), Release(label, (), {})
        )


@dataclass(frozen=True)
class MergedRelease:
    """A release's merged rows and ingest report. ``rows`` is None if no file is usable."""

    rows: DataFrame | None
    report: ReleaseReport
    most_per_key: int


def merge_release(
    spark: SparkSession,
    delivery: Delivery,
    release: Release,
    next_key: Column | None = None,
) -> MergedRelease:
    """Merge a release's files with a full outer join on the county key.

    Duplicate keys produce one row per combination, and the join is null-safe. Files that are
    missing, empty or have no key column are skipped and reported. The output columns are the key,
    the resolved place columns, the resolved variables sorted by name, and the release label.
    ``most_per_key`` is the maximum row count per key, or per ``next_key`` if that is given.
    """
    files = inspect_release(spark, release, delivery.input_dir, delivery.variables)
    keyed_files = [file for file in files if file.key_position]
    merged_df, row_count, max_rows_per_key, line_counts = None, 0, 0, {}
    if keyed_files:
        # Parse the wide files once; the counts and the join then read only the selected columns.
        file_dfs = map_concurrently(
            spark, lambda f: scan_file(spark, f, delivery.multi_line), keyed_files
        )
        joined = balanced_join(file_dfs, [KEY], "full", next_key=next_key)
        row_count = joined.output_rows
        max_rows_per_key = joined.most_per_key
        line_counts = {
            file.category: count for file, count in zip(keyed_files, joined.input_rows)
        }
        usable_files = [file for file in keyed_files if line_counts[file.category]]
        if usable_files:
            merged_df = joined.rows.select(
                KEY,
                *[name for file in usable_files for name in file.places],
                *sorted(name for file in usable_files for name in file.variables),
                F.lit(release.label).alias(RELEASE),
            )
    report = ReleaseReport(
        release.label,
        tuple(
            _build_file_report(file, line_counts.get(file.category, 0))
            for file in files
        ),
        row_count,
        column_count=0 if merged_df is None else len(merged_df.columns),
    )
    _log(report)
    return MergedRelease(merged_df, report, max_rows_per_key)


def land_release(
    spark: SparkSession,
    delivery: Delivery,
    release: Release,
    landing_dir: str,
    publish_dir: str | None = None,
    run_id: str | None = None,
) -> ReleaseReport:
    """Merge a release, overwrite its landing table, optionally publish it and write a receipt."""
    merged = merge_release(spark, delivery, release)
    if merged.rows is not None:
        table_name = raw_table_name(release.label)
        invalidate_receipt(spark, landing_dir, release.label)
        landed_df = write_table(merged.rows, landing_dir, table_name)
        path = table_path(landing_dir, table_name)
        log.info(
            "%s has landed in %s, %d bytes",
            release.label,
            path,
            size_in_bytes(spark, path),
        )
        if publish_dir:
            write_table(landed_df, publish_dir, table_name)
    write_receipt(spark, landing_dir, merged.report, run_id)
    return merged.report


def ingest(
    spark: SparkSession,
    delivery: Delivery,
    landing_dir: str,
    publish_dir: str | None = None,
) -> list[ReleaseReport]:
    """Ingest every release of a delivery into ``<landing_dir>/raw_<release>.parquet``.

    ``publish_dir`` is an optional second location, such as a bucket, to copy each table to.
    """
    return map_concurrently(
        spark,
        lambda release: land_release(
            spark, delivery, release, landing_dir, publish_dir
        ),
        delivery.releases,
    )


def read_landed(
    spark: SparkSession,
    landing_dir: str,
    releases: Sequence[str],
    variables: Sequence[Variable] = MEASURE_VARIABLES,
) -> DataFrame:
    """Read landed releases as one DataFrame in landing column order; missing columns are null."""
    columns = [
        *[f"{name} STRING" for name in (KEY, *PLACE_COLUMNS)],
        *[f"{name} DOUBLE" for name in sorted(variable.name for variable in variables)],
        f"{RELEASE} STRING",
    ]
    paths = [
        literal_path(table_path(landing_dir, raw_table_name(label)))
        for label in releases
    ]
    return spark.read.schema(", ".join(columns)).parquet(*paths)


def _build_file_report(file: SourceFile, line_count: int) -> FileReport:
    if not file.header_cells:
        status = "missing"
    elif not file.key_position:
        status = "no_key"
    else:
        status = "usable" if line_count else "empty"
    columns_read = 1 + len(file.places) + len(file.variables) if line_count else 0
    return FileReport(
        file.category,
        file.path,
        status,
        line_count,
        file.header_cells,
        columns_read,
        file.unmatched,
    )


def _log(report: ReleaseReport) -> None:
    for file in report.files:
        if not file.used:
            log.warning("%s is skipped: %s", file.path, file.status)
            continue
        shape = (file.data_lines, file.columns_read, file.header_cells)
        log.info("%s: %d lines, %d of %d columns read", file.path, *shape)
        if file.unmatched:
            log.warning("%s has no column for %s", file.path, ", ".join(file.unmatched))
    if report.has_rows:
        log.info(
            "%s: %d rows, %d columns",
            report.release,
            report.row_count,
            report.column_count,
        )
    else:
        log.warning("%s is skipped: it has no usable file", report.release)
