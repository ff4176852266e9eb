"""Incremental release ingestion: CSV lines into county rows, landed files into the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.plans.warehouse.fact import (
    FACT_TABLE,
    STREAM_BATCH_COLUMN,
    build_fact,
    require_layout,
)
from careatlas.plans.warehouse.panel import PANEL_KEY
from careatlas.plans.warehouse.staging import union_releases
from careatlas.session import map_concurrently
from careatlas.sources.archive import MEASURE_SLOTS, LineArchive, with_measure_slots
from careatlas.sources.files import join_path
from careatlas.sources.tables import SCHEMAS, table_path, write_table
from careatlas.sources.upserts import UpsertTable
from careatlas.streaming.inbox import Inbox
from careatlas.vocabulary import CATEGORIES, CATEGORY_MEASURES, KEY, RELEASE


def county_rows(archive: LineArchive) -> DataFrame:
    """Return one row per county and release, taking each category's measures from its last line.

    The last line is the one with the highest ``line_id``, so arrival order does not matter.
    """
    value_columns = ", ".join(f"value_{slot}" for slot in MEASURE_SLOTS)
    return (
        with_measure_slots(archive.county_lines())
        .groupBy(*PANEL_KEY)
        .agg(
            *[
                F.expr(
                    f"max_by(struct({value_columns}), line_id) FILTER (WHERE category = '{c}') AS {c}"
                )
                for c in CATEGORIES
            ],
            F.count("*").alias("line_count"),
        )
        .selectExpr(
            *PANEL_KEY,
            *[
                f"{category}.value_{slot} AS {measure}"
                for category, measures in CATEGORY_MEASURES.items()
                for slot, measure in enumerate(measures)
            ],
            " + ".join(f"int({c} IS NOT NULL)" for c in CATEGORIES)
            + " AS categories_seen",
            "line_count",
        )
    )


def upsert_county_rows(
    spark: SparkSession, manifest_df: DataFrame, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Upsert county rows as archived lines arrive, and return the stored table.

    ``manifest_df`` lists the source files. There is no watermark, because late lines are always
    accepted. The state holds one row per county and release, regardless of the number of lines.
    """
    counties = county_rows(
        LineArchive(manifest_df, inbox.read(spark, SCHEMAS["csv_lines"]))
    )
    table = UpsertTable(
        spark, join_path(output_dir, "county_rows"), counties.schema, PANEL_KEY
    )
    inbox.run(counties, table.upsert, output_dir, "county_rows")
    return table.read()


def append_to_fact(
    spark: SparkSession,
    landing: Inbox,
    schemas: Mapping[str, StructType],
    lookup: DataFrame,
    mart_dir: str,
) -> None:
    """Append the fact rows of newly landed files to the fact table, exactly once.

    ``schemas`` maps each raw table in the landing directory to its schema. Each table runs as a
    separate stream, so new releases can be added later. Each micro-batch writes its own
    subpartition under the release partition, which is overwritten on replay.
    """

    def ingest_table(table_name: str) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            fact_df = build_fact(union_releases([batch_df]), lookup)
            write_table(
                fact_df.withColumn(
                    STREAM_BATCH_COLUMN, F.lit(f"{table_name}-{batch_id}")
                ),
                mart_dir,
                FACT_TABLE,
                partition_by=[RELEASE, STREAM_BATCH_COLUMN],
                cluster_by=[KEY],
                keep_other_partitions=True,
            )

        inbox = replace(landing, folder=table_path(landing.folder, table_name))
        inbox.run(
            inbox.read(spark, schemas[table_name]), process_batch, mart_dir, table_name
        )

    require_layout(spark, mart_dir, streamed=True)
    map_concurrently(spark, ingest_table, schemas, at_once=len(schemas))
