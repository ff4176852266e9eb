"""Scheduler entry points: yearly refresh, full rebuild and single-release reload."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careatlas.functions.keys import padded_key
from careatlas.functions.rates import finite
from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.warehouse.fact import (
    build_fact,
    require_no_data_loss,
    require_layout,
    write_fact,
)
from careatlas.plans.warehouse.ingest import Delivery, land_release, merge_release
from careatlas.plans.warehouse.load import load_releases
from careatlas.plans.warehouse.receipts import (
    ReleaseReport,
    read_receipt,
    write_receipt,
)
from careatlas.plans.warehouse.staging import union_releases
from careatlas.session import CONCURRENT_JOBS, map_concurrently
from careatlas.vocabulary import KEY, MEASURES, RELEASE, Release

log = logging.getLogger(__name__)

REFRESH_SCHEMA = (
    "release_year STRING, status STRING, files_used INT, files_skipped INT, "
    "row_count BIGINT, column_count INT"
)


def refresh_warehouse(
    spark: SparkSession,
    delivery: Delivery,
    landing_dir: str,
    warehouse_dir: str,
    run_id: str,
    on_landed: Callable[[ReleaseReport], None] | None = None,
    releases_at_once: int = CONCURRENT_JOBS,
) -> DataFrame:
    """Ingest all releases, reload the warehouse tables and return one summary row per release.

    To resume an interrupted run, pass the same ``run_id``. Releases with a receipt from that run
    are reused and the rest are re-ingested, so a partially written release is never loaded.
    ``on_landed`` is called for each release that this call writes to the landing directory.
    """

    def land_if_needed(release: Release) -> ReleaseReport:
        report = read_receipt(spark, landing_dir, release.label, run_id)
        if report is None:
            report = land_release(spark, delivery, release, landing_dir, run_id=run_id)
            if on_landed and report.has_rows:
                on_landed(report)
        return report

    reports = map_concurrently(
        spark, land_if_needed, delivery.releases, releases_at_once
    )
    landed = [report.release for report in reports if report.has_rows]
    log.info("run %s: ingest is complete, %d releases have landed", run_id, len(landed))

    tables = dict(zip(landed, load_releases(spark, landed, landing_dir, warehouse_dir)))
    log.info("run %s: the warehouse load is complete", run_id)

    def build_summary_row(report: ReleaseReport) -> tuple:
        used_count = sum(file.used for file in report.files)
        file_counts = (used_count, len(report.files) - used_count)
        table = tables.get(report.release)
        if table is None:
            return (report.release, "skipped", *file_counts, 0, 0)
        return (
            report.release,
            "loaded",
            *file_counts,
            table.row_count,
            table.column_count,
        )

    return create_small_dataframe(
        spark, map(build_summary_row, reports), REFRESH_SCHEMA
    )


def rebuild_fact(
    spark: SparkSession, delivery: Delivery, lookup_df: DataFrame, mart_dir: str
) -> DataFrame:
    """Rebuild the fact table directly from the CSV files and return it.

    Equivalent to running the ingest, load, staging and fact steps, without the intermediate tables.
    Raises if the delivery would empty the existing table or null out one of its measures.
    """
    _require_all_measures(delivery)
    merged_releases = map_concurrently(
        spark,
        lambda r: merge_release(spark, delivery, r, padded_key(KEY)),
        delivery.releases,
    )
    release_dfs = [
        release.rows for release in merged_releases if release.rows is not None
    ]
    require_no_data_loss(spark, release_dfs, mart_dir)
    empty_df = create_small_dataframe(spark, [], f"{KEY} STRING, {RELEASE} STRING")
    # Merged measures are already doubles, so staging them as doubles loses no precision.
    staged_df = union_releases(release_dfs or [empty_df], finite)
    max_rows_per_county = sum(release.most_per_key for release in merged_releases)
    fact_df = build_fact(staged_df, lookup_df, max_rows_per_county, clustered=True)
    published_df = write_fact(fact_df, mart_dir, clustered=True)

    counts_by_release = dict(published_df.groupBy(RELEASE).count().collect())
    for report in (release.report for release in merged_releases):
        write_receipt(spark, mart_dir, report)
        fact_count = counts_by_release.get(report.release, 0)
        log.info(
            "%s: %d merged rows, %d fact rows",
            report.release,
            report.row_count,
            fact_count,
        )
    return published_df


def reload_release(
    spark: SparkSession,
    delivery: Delivery,
    release: str,
    lookup_df: DataFrame,
    mart_dir: str,
) -> ReleaseReport:
    """Reload one release of the fact table from its reissued files.

    Only that release's partition is overwritten, so an interrupted reload is safe to retry. If the
    reissue has no usable file, the table is left unchanged.
    """
    _require_all_measures(delivery)
    require_layout(spark, mart_dir, streamed=False)
    merged = merge_release(spark, delivery, delivery.release(release))
    if merged.rows is not None:
        fact_df = build_fact(union_releases([merged.rows]), lookup_df)
        write_fact(fact_df, mart_dir, keep_other_releases=True)
        write_receipt(spark, mart_dir, merged.report)
    return merged.report


def _require_all_measures(delivery: Delivery) -> None:
    variable_names = {variable.name for variable in delivery.variables}
    if missing_measures := [name for name in MEASURES if name not in variable_names]:
        raise ValueError(
            f"the fact table needs variables for {', '.join(missing_measures)}"
        )
