"""Diff incoming files against the raw tables that a reload would replace."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import county_code
from careatlas.functions.rates import finite
from careatlas.operators.frames import union_by_name
from careatlas.plans.warehouse.staging import union_releases
from careatlas.sources.archive import LineArchive, with_measure_slots
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import read_raw_tables, write_table
from careatlas.vocabulary import CATEGORY_MEASURES, COUNTY, KEY, MEASURES, RELEASE


def align_old_and_new_values(
    raw_tables: Iterable[DataFrame], archive: LineArchive
) -> DataFrame:
    """Return the maximum old and new value per county and measure for each release in both sources.

    Rows without a county code only indicate that their release exists; their values are nulled.
    """
    existing = union_releases(raw_tables, finite).selectExpr(
        RELEASE,
        KEY,
        "true AS is_stored",
        *[f"{name} AS old_{name}" for name in MEASURES],
    )
    incoming = with_measure_slots(archive.data_lines()).selectExpr(
        RELEASE,
        KEY,
        "true AS is_delivered",
        *[
            f"if(category = '{category}', value_{slot}, NULL) AS new_{name}"
            for category, names in CATEGORY_MEASURES.items()
            for slot, name in enumerate(names)
        ],
    )
    combined = union_by_name([existing, incoming])
    per_county = materialize(
        combined.groupBy(RELEASE, county_code(KEY).alias(COUNTY)).agg(
            *[
                F.expr(f"max({name}) AS {name}")
                for name in combined.drop(RELEASE, KEY).columns
            ]
        )
    )
    shared_releases = (
        per_county.groupBy(RELEASE)
        .agg(F.expr("max(is_stored) AND max(is_delivered) AS is_shared"))
        .where("is_shared")
    )
    stack_args = ", ".join(f"'{name}', old_{name}, new_{name}" for name in MEASURES)
    return (
        per_county.join(F.broadcast(shared_releases), RELEASE, "left_semi")
        .selectExpr(
            "*", f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, old, new)"
        )
        .selectExpr(
            RELEASE,
            COUNTY,
            "measure_name",
            f"if({COUNTY} IS NULL, NULL, old) AS old_value",
            f"if({COUNTY} IS NULL, NULL, new) AS new_value",
        )
    )


def summarize_differences(aligned_values: DataFrame) -> DataFrame:
    """Count unchanged, changed, added and removed county values per release and measure."""
    return aligned_values.groupBy(RELEASE, "measure_name").agg(
        F.expr("count_if(old_value = new_value) AS unchanged"),
        F.expr("count_if(old_value <> new_value) AS changed"),
        F.expr("count(new_value) FILTER (WHERE old_value IS NULL) AS only_new"),
        F.expr("count(old_value) FILTER (WHERE new_value IS NULL) AS only_old"),
        F.expr("max(abs(new_value - old_value)) AS largest_change"),
    )


def reissue_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize what a reload would change, and write the differing values for inspection."""
    raw_tables = read_raw_tables(spark, data_dir).values()
    aligned_values = align_old_and_new_values(
        raw_tables, LineArchive.read(spark, data_dir)
    )
    write_table(
        aligned_values.where("old_value IS DISTINCT FROM new_value"),
        output_dir,
        "reissue_changes",
    )
    return summarize_differences(aligned_values)
