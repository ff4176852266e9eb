"""Incremental upserts from the revision feed into the stored county panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.plans.revisions.feed import (
    QUARANTINE_TABLE,
    VERSIONED_VALUE_TYPE,
    split_by_arrival_time,
    get_latest_revisions,
    quarantine_invalid,
    read_revisions,
    filter_valid_revisions,
)
from careatlas.plans.warehouse.areas import read_lookup
from careatlas.plans.warehouse.panel import (
    PANEL_KEY,
    PANEL_SCHEMA,
    read_panel,
    with_county_name_and_state,
    with_supply,
)
from careatlas.session import run_concurrently
from careatlas.sources.files import join_path
from careatlas.sources.scratch import materialize, resolve_output_folder
from careatlas.sources.tables import clear_batches
from careatlas.sources.upserts import UpsertTable
from careatlas.vocabulary import COUNTY, MEASURES, RELEASE, STATE

_LOCATION_COLUMNS = ("county_name", STATE)
_APPLIED_TYPE = f"MAP<STRING, {VERSIONED_VALUE_TYPE}>"
_EMPTY_APPLIED_MAP = f"CAST(map() AS {_APPLIED_TYPE})"


class RevisedPanel:
    """The stored panel, with each row's latest revision per measure tracked in ``applied``.

    A revision takes effect only if it is newer than the tracked one. Merges are therefore
    idempotent and order-independent: batches may overlap, arrive late or be replayed.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = StructType.fromDDL(
            f"{PANEL_SCHEMA}, row_status STRING, applied {_APPLIED_TYPE}"
        )
        self._output_dir = output_dir
        path = join_path(output_dir, "revised_panel")
        self._table = UpsertTable(
            spark, path, schema, PANEL_KEY, partition_by=[RELEASE]
        )

    def start_from(self, panel: DataFrame) -> None:
        """Reset to the unrevised panel and clear the quarantine, e.g. after a new release."""
        tracking_exprs = [
            "'untouched' AS row_status",
            f"{_EMPTY_APPLIED_MAP} AS applied",
        ]
        self._table.replace(panel.selectExpr("*", *tracking_exprs))
        clear_batches(self._table.spark, self._output_dir, QUARANTINE_TABLE)

    def apply(self, revisions: DataFrame, lookup: DataFrame, batch_id: int) -> None:
        """Merge one batch, upserting only changed rows, and quarantine invalid revisions.

        A county and release missing from the panel is inserted with its county name and state
        from the lookup.
        """

        def upsert_changes() -> None:
            changed_rows = with_supply(materialize(self._changed_rows(revisions)))
            new_rows = changed_rows.where("is_new").drop(*_LOCATION_COLUMNS)
            if not new_rows.isEmpty():
                matched_lookup = lookup.join(new_rows, COUNTY, "left_semi")
                changed_rows = changed_rows.where("NOT is_new").unionByName(
                    with_county_name_and_state(new_rows, matched_lookup)
                )
            self._table.upsert(changed_rows)

        run_concurrently(
            self._table.spark,
            lambda: quarantine_invalid(revisions, self._output_dir, batch_id),
            upsert_changes,
        )

    def read(self) -> DataFrame:
        """Return the current rows; ``row_status`` marks each as inserted, revised or untouched."""
        return self._table.read().drop("applied")

    def _changed_rows(self, revisions: DataFrame) -> DataFrame:
        # collect_list is bounded: each county and release has at most one latest revision per measure.
        incoming = (
            get_latest_revisions(revisions)
            .groupBy(*PANEL_KEY)
            .agg(
                F.expr(
                    "map_from_entries(collect_list((measure_name, newest))) AS arrived"
                )
            )
        )
        latest_applied_expr = f"""map_zip_with(coalesce(applied, {_EMPTY_APPLIED_MAP}), arrived,
                                  (measure, old, new) -> greatest(old, new))"""
        value_exprs = [
            f"if(by_measure[{index}] IS NULL, {name}, by_measure[{index}].new_value) AS {name}"
            for index, name in enumerate(MEASURES)
        ]
        existing = self._table.read(touched_by=filter_valid_revisions(revisions))
        status_expr = (
            "if(row_status IN ('untouched', 'revised'), 'revised', 'inserted')"
        )
        return (
            incoming.join(existing, list(PANEL_KEY), "left")
            .where(
                "exists(map_keys(arrived), m -> applied[m] IS NULL OR applied[m] < arrived[m])"
            )
            .withColumn("applied", F.expr(latest_applied_expr))
            .withColumn(
                "by_measure", F.expr(f"transform(array{MEASURES}, m -> applied[m])")
            )
            .selectExpr(
                *(*PANEL_KEY, *_LOCATION_COLUMNS, *value_exprs, "applied"),
                f"{status_expr} AS row_status",
                "row_status IS NULL AS is_new",
            )
        )


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the panel, merge the feed into it in arrival order and return the stored table.

    This is a full rebuild from the raw tables. For an incremental load, use ``RevisedPanel.apply``.
    """
    revised_panel = RevisedPanel(spark, resolve_output_folder(spark, output_dir))
    revised_panel.start_from(read_panel(spark, data_dir))
    lookup = read_lookup(spark, data_dir)
    for batch_id, revisions in enumerate(
        split_by_arrival_time(read_revisions(spark, data_dir), batches)
    ):
        revised_panel.apply(revisions, lookup, batch_id)
    return revised_panel.read()
