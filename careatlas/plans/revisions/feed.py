"""Validation and version ordering for the revision feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import has_county_code, padded_key
from careatlas.functions.rates import VALUE_LIMIT
from careatlas.sources.tables import read_table, write_batch
from careatlas.vocabulary import COUNTY, KEY, MEASURES, RELEASE

FIGURE_KEY = (COUNTY, RELEASE, "measure_name")
QUARANTINE_TABLE = "invalid_revisions"

# Structs compare field by field, so max() returns the latest revision along with its value.
VERSIONED_VALUE = "struct(revised_at, revision_id, new_value)"
VERSIONED_VALUE_TYPE = (
    "STRUCT<revised_at: TIMESTAMP, revision_id: BIGINT, new_value: DOUBLE>"
)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full revision feed, including duplicate and invalid records."""
    return read_table(spark, data_dir, "measure_revisions")


def rejection_reason() -> Column:
    """Return the rejection reason, or null if valid. A null ``new_value`` is a valid withdrawal."""
    is_known_measure = F.expr(f"(measure_name IN {MEASURES}) IS TRUE")
    return (
        F.when(~has_county_code(KEY), "no_county_code")
        .when(F.isnull(RELEASE), "no_release")
        .when(~is_known_measure, "unknown_measure")
        .when(
            F.expr(f"new_value < 0 OR new_value >= {VALUE_LIMIT}"), "value_out_of_range"
        )
    )


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return valid revisions with the county, release and measure that each one updates."""
    return (
        revisions.where(rejection_reason().isNull())
        .withColumn(COUNTY, padded_key(KEY))
        .select("revision_id", *FIGURE_KEY, "new_value", "revised_at", "received_at")
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision per county, release and measure as the ``newest`` struct."""
    latest_revision = F.expr(f"max({VERSIONED_VALUE}) AS newest")
    return filter_valid_revisions(revisions).groupBy(*FIGURE_KEY).agg(latest_revision)


def quarantine_invalid(revisions: DataFrame, output_dir: str, batch_id: int) -> None:
    """Quarantine a batch's invalid revisions with their ``reason``; a rerun overwrites them."""
    invalid = revisions.withColumn("reason", rejection_reason()).where(
        "reason IS NOT NULL"
    )
    write_batch(invalid, output_dir, QUARANTINE_TABLE, batch_id)


def split_by_arrival_time(revisions: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into batches covering consecutive, equal-length ``received_at`` intervals."""
    arrival_micros = F.unix_micros("received_at")
    min_micros, max_micros = (
        bound or 0
        for bound in revisions.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    boundaries = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * index // num_batches)
        )
        for index in range(num_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        revisions.where((received_at >= start) & (received_at < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
