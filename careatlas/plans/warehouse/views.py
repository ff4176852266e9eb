"""Expose stored tables as temporary views for SQL and notebooks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from careatlas.plans.warehouse.fact import FACT_TABLE, read_fact
from careatlas.plans.warehouse.staging import create_staging_view
from careatlas.sources.tables import RAW_PATTERN, read_table, list_table_names
from careatlas.sources.upserts import UpsertTable


def create_views(spark: SparkSession, base_dir: str) -> None:
    """Register a temporary view per table, plus the staging view if there are raw tables."""
    for name in list_table_names(spark, base_dir):
        df = (
            read_fact(spark, base_dir)
            if name == FACT_TABLE
            else read_table(spark, base_dir, name)
        )
        df.createOrReplaceTempView(f"`{name}`")
    for name, upsert_table in UpsertTable.all_in(spark, base_dir).items():
        upsert_table.read().createOrReplaceTempView(f"`{name}`")
    if raw_names := list_table_names(spark, base_dir, RAW_PATTERN):
        create_staging_view(map(spark.table, raw_names))
