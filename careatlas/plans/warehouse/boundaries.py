"""Harmonization of the panel to the latest county boundaries, so trends are comparable over time.

The yearly crosswalks are composed in reverse chronological order. This involves only the codes that
change, and the panel itself is joined and shuffled once, regardless of the number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import county_code
from careatlas.functions.rates import RESIDENTS_PER_RATE, provider_total
from careatlas.operators.frames import create_small_dataframe, union_by_name
from careatlas.operators.joins import null_safe_join
from careatlas.plans.warehouse.panel import read_figures
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import read_table, write_table
from careatlas.vocabulary import COUNTY, MEASURES, PERCENTAGES, RELEASE

AVERAGED_MEASURES = (*PERCENTAGES, "median_household_income")


def build_county_crosswalk(changes: DataFrame) -> DataFrame:
    """Compute the ``weight`` allocated from each ``old`` code to each ``new`` one per ``change_year``.

    Invalid records are dropped, duplicate mappings are resolved by the highest ``change_id``, and
    each old code's shares are normalized to sum to 1.
    """
    shares = (
        changes.where("population_share > 0 AND population_share <= 1")
        .withColumns(
            {"old": county_code("old_fips_code"), "new": county_code("new_fips_code")}
        )
        .dropna(subset=["change_year", "old", "new"])
        .groupBy("change_year", "old", "new")
        .agg(F.max_by("population_share", "change_id").alias("share"))
    )
    totals = shares.groupBy("change_year", "old").agg(F.sum("share").alias("total"))
    return null_safe_join(shares, totals, ["change_year", "old"], "inner").selectExpr(
        "change_year", "old", "new", "share / total AS weight"
    )


def remap_to_latest_boundaries(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Remap each row through all boundary changes after the first year of its release.

    Counts are allocated by weight and summed, preserving each release's totals. Percentages and
    income are averaged by allocated population, or by crosswalk weight alone if that population is
    zero or null. ``source_counties`` is the number of contributing rows. Values are not rounded.
    """
    crosswalk = materialize(crosswalk)
    years = sorted(
        year for (year,) in crosswalk.select("change_year").distinct().collect()
    )
    first_year = F.substring(RELEASE, 1, 4).try_cast("int")
    next_change_year = F.get(
        F.filter(F.lit(years).cast("array<int>"), lambda y: y > first_year), 0
    )

    def build_weighted_agg_expr(name: str) -> str:
        if name not in AVERAGED_MEASURES:
            return f"sum(weight * {name})"
        mean_exprs = [
            f"try_divide(sum({weight} * {name}), sum({weight}) FILTER (WHERE {name} IS NOT NULL))"
            for weight in ("weight * population", "weight")
        ]
        return f"coalesce({', '.join(mean_exprs)})"

    composed_crosswalk = _compose_crosswalks(crosswalk, years).withColumnRenamed(
        "old", COUNTY
    )
    rate = F.expr(f"try_divide({RESIDENTS_PER_RATE} * providers, population)")
    return (
        panel.withColumn("since", next_change_year)
        .join(composed_crosswalk, ["since", COUNTY], "left")
        .fillna(1.0, "weight")
        .groupBy(F.coalesce("final", COUNTY).alias(COUNTY), RELEASE)
        .agg(
            F.count("*").alias("source_counties"),
            *[F.expr(build_weighted_agg_expr(name)).alias(name) for name in MEASURES],
        )
        .withColumn("providers", provider_total())
        .withColumn("providers_per_10k", rate)
    )


def _compose_crosswalks(crosswalk: DataFrame, years: list[int]) -> DataFrame:
    """Compute the cumulative ``weight`` from ``old`` to ``final`` codes for each ``since`` year."""
    schema = "since INT, old STRING, final STRING, weight DOUBLE"
    composed = [create_small_dataframe(crosswalk.sparkSession, [], schema)]
    for year in reversed(years):
        year_mappings = crosswalk.where(F.col("change_year") == year)
        later_mappings = composed[-1].drop("since")
        remapped = (
            year_mappings.join(
                later_mappings.toDF("new", "final", "later_weight"), "new", "left"
            )
            .groupBy("old", F.coalesce("final", "new").alias("final"))
            .agg(F.expr("sum(weight * coalesce(later_weight, 1)) AS weight"))
        )
        unchanged = later_mappings.join(
            year_mappings.select("old").distinct(), "old", "left_anti"
        )
        composed.append(
            materialize(remapped.union(unchanged).withColumn("since", F.lit(year)))
        )
    return union_by_name(composed)


def harmonize_county_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel on the latest county boundaries, applying splits, mergers and code changes."""
    crosswalk = build_county_crosswalk(read_table(spark, data_dir, "county_changes"))
    harmonized = remap_to_latest_boundaries(read_figures(spark, data_dir), crosswalk)
    return write_table(
        harmonized, output_dir, "harmonized_panel", partition_by=[RELEASE]
    )
