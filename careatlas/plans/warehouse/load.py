"""Truncate and reload one warehouse table per landed release."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators.frames import create_small_dataframe
from careatlas.session import map_concurrently
from careatlas.sources.files import is_same_location
from careatlas.sources.scratch import resolve_output_folder
from careatlas.sources.tables import (
    RAW_PREFIX,
    publish_table,
    raw_table_name,
    list_raw_table_names,
    read_table,
)
from careatlas.vocabulary import release_name

log = logging.getLogger(__name__)


class LoadedTable(NamedTuple):
    """Row and column counts of a warehouse table after loading."""

    release_name: str
    row_count: int
    column_count: int


def load_release(
    spark: SparkSession, release: str, landing_dir: str, warehouse_dir: str
) -> LoadedTable:
    """Overwrite the data and schema of a release's table with an exact copy of its landing table.

    The new version is committed only after all rows are written, so a corrupt release raises an
    error and leaves the existing table unchanged.
    """
    if is_same_location(spark, landing_dir, warehouse_dir):
        raise ValueError("the warehouse must not be the landing folder")
    table_name = raw_table_name(release)
    published_df = publish_table(
        read_table(spark, landing_dir, table_name), warehouse_dir, table_name
    )
    stats = LoadedTable(
        release_name(release), published_df.count(), len(published_df.columns)
    )
    log.info(
        "%s holds %d rows in %d columns",
        table_name,
        stats.row_count,
        stats.column_count,
    )
    return stats


def load_releases(
    spark: SparkSession, releases: Sequence[str], landing_dir: str, warehouse_dir: str
) -> list[LoadedTable]:
    """Load the given releases concurrently, leaving the tables of other releases unchanged."""
    return map_concurrently(
        spark,
        lambda release: load_release(spark, release, landing_dir, warehouse_dir),
        releases,
    )


def load_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every landed release in ``data_dir`` and return each table's row and column counts."""
    releases = [
        name.removeprefix(RAW_PREFIX) for name in list_raw_table_names(spark, data_dir)
    ]
    stats = load_releases(
        spark, releases, data_dir, resolve_output_folder(spark, output_dir)
    )
    return create_small_dataframe(
        spark, stats, "release_name STRING, row_count BIGINT, column_count INT"
    )
