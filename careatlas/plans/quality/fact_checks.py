"""Data quality checks on the fact table: grain, completeness and plausibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.joins import lookup_join, with_summary
from careatlas.plans.warehouse.areas import read_lookup
from careatlas.plans.warehouse.fact import build_fact
from careatlas.plans.warehouse.staging import union_releases
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import read_raw_tables, write_table
from careatlas.vocabulary import KEY, MEASURES, PERCENTAGES, PROVIDER_MEASURES, RELEASE

# Maps each check name to its failure condition. A row passes if the condition evaluates to null.
CHECKS = {
    "null_key": f"{KEY} IS NULL",
    "repeated_key": "rows_with_key > 1",
    "no_name": "county_name IS NULL",
    "no_population": "population IS NULL OR population <= 0",
    "no_supply_reported": f"coalesce({', '.join(PROVIDER_MEASURES)}) IS NULL",
    "negative_measure": f"least({', '.join(MEASURES)}) < 0",
    "percent_over_100": f"greatest({', '.join(PERCENTAGES)}) > 100",
    "seniors_exceed_population": "population_65plus > population",
    "beds_without_hospital": "hospital_beds > 0 AND short_term_gen_hospitals = 0",
}


def check_fact(fact: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write failing rows with their check name, and return row counts per release and check.

    Passing rows are never written: counts are derived from the failures and per-key row counts.
    """
    key_counts = materialize(
        fact.groupBy(RELEASE, KEY).agg(F.count("*").alias("rows_with_key"))
    )
    duplicate_keys = key_counts.where(f"{KEY} IS NOT NULL AND rows_with_key > 1")
    failed_checks = F.array(
        *[F.when(F.expr(condition), name) for name, condition in CHECKS.items()]
    )
    failures = (
        lookup_join(fact, duplicate_keys, [RELEASE, KEY])
        .select(
            *fact.columns, F.explode(F.array_compact(failed_checks)).alias("check_name")
        )
        .transform(write_table, output_dir, "fact_check_failures")
    )
    check_totals = (
        key_counts.groupBy(RELEASE)
        .agg(F.sum("rows_with_key").alias("total_rows"))
        .withColumn("check_name", F.explode(F.lit(list(CHECKS))))
    )
    group_keys = [RELEASE, "check_name"]
    return with_summary(
        check_totals, failures.groupBy(group_keys).count(), group_keys
    ).selectExpr(*group_keys, "coalesce(count, 0) AS failing_rows", "total_rows")


def fact_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the fact table before publishing, and write failing rows for inspection."""
    staged = union_releases(read_raw_tables(spark, data_dir).values())
    return check_fact(build_fact(staged, read_lookup(spark, data_dir)), output_dir)
