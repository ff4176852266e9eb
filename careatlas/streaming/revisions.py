"""Streaming jobs that maintain current values and daily volumes from the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.functions.keys import county_code
from careatlas.plans.revisions.feed import (
    FIGURE_KEY,
    rejection_reason,
    get_latest_revisions,
    quarantine_invalid,
)
from careatlas.session import run_concurrently
from careatlas.sources.files import join_path
from careatlas.sources.tables import SCHEMAS
from careatlas.sources.upserts import UpsertTable
from careatlas.streaming.inbox import Inbox
from careatlas.vocabulary import CATEGORY_MEASURES, COUNTY, KEY

CURRENT_FIGURES_SCHEMA = (
    "county_fips_code STRING, release_year STRING, measure_name STRING, "
    "revision_id BIGINT, new_value DOUBLE, revised_at TIMESTAMP"
)
DAILY_SCHEMA = (
    "revised_day DATE, category STRING, "
    "revisions BIGINT, counties BIGINT, withdrawals BIGINT, late_revisions BIGINT"
)
DAILY_KEY = ("revised_day", "category")
MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def track_current_figures(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Upsert the latest valid revision per key, quarantine invalid ones, and return the table.

    The upsert compares revision timestamps and IDs, so the stream is stateless and a late-arriving
    revision never overwrites a newer one.
    """
    table = UpsertTable(
        spark,
        join_path(output_dir, "current_figures"),
        StructType.fromDDL(CURRENT_FIGURES_SCHEMA),
        keys=FIGURE_KEY,
        newest_by=["revised_at", "revision_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: quarantine_invalid(batch_df, output_dir, batch_id),
            lambda: table.upsert(
                get_latest_revisions(batch_df).select(*FIGURE_KEY, "newest.*"), batch_id
            ),
        )

    inbox.run(
        inbox.read(spark, SCHEMAS["measure_revisions"]),
        process_batch,
        output_dir,
        "current_figures",
    )
    return table.read()


def monitor_daily_volume(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Count revisions, counties, withdrawals and late arrivals per UTC day and category.

    Each revision is counted once, on its ``revised_at`` date, regardless of late or duplicate
    delivery. It is late if it arrives more than 24 hours after ``revised_at``. Return the stored
    counts.
    """
    schema = StructType.fromDDL(DAILY_SCHEMA)
    table = UpsertTable(
        spark, join_path(output_dir, "daily_revisions"), schema, DAILY_KEY, buckets=1
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.where("first_seen = last_seen").selectExpr(
            *DAILY_KEY,
            "bigint(revision_id IS NOT NULL) AS revisions",
            f"bigint({COUNTY} IS NOT NULL) AS counties",
            "bigint(is_withdrawal) AS withdrawals",
            "bigint(is_late) AS late_revisions",
        )
        totals = (
            increments.unionByName(table.read(before=batch_id))
            .groupBy(*DAILY_KEY)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in schema.names
                    if name not in DAILY_KEY
                ]
            )
        )
        table.upsert(totals, batch_id)

    revisions = inbox.read(spark, SCHEMAS["measure_revisions"])
    inbox.run(
        _aggregate_first_last_seen(revisions),
        process_batch,
        output_dir,
        "daily_revisions",
    )
    return table.read()


def _aggregate_first_last_seen(revisions: DataFrame) -> DataFrame:
    """Return the first and last batch time of each revision and each county, per day and category.

    An aggregation is used instead of ``dropDuplicates`` because partial aggregation combines
    duplicates before the shuffle, so a skewed county or revision cannot overload a task.
    """
    category_cases = " ".join(
        f"WHEN measure_name IN {measures} THEN '{category}'"
        for category, measures in CATEGORY_MEASURES.items()
    )
    revised_micros = "unix_micros(revised_at)"
    return (
        revisions.withColumns({"fault": rejection_reason(), "code": county_code(KEY)})
        .selectExpr(
            f"date_from_unix_date(int(floor({revised_micros} / {MICROS_PER_DAY}))) AS revised_day",
            f"CASE WHEN fault IS NOT NULL THEN 'invalid' {category_cases} END AS category",
            f"""stack(2, revision_id, NULL, new_value IS NULL,
                         unix_micros(received_at) - {revised_micros} > {MICROS_PER_DAY},
                         NULL, code, false, false)
                AS (revision_id, {COUNTY}, is_withdrawal, is_late)""",
            "current_timestamp() AS batch_time",
        )
        .groupBy(*DAILY_KEY, "revision_id", COUNTY, "is_withdrawal", "is_late")
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
