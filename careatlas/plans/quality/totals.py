"""Reconcile control totals across the raw tables, the fact table and the panel.

The fact table retains duplicate rows and negative sentinel values, and the lookup join can fan
them out. This silently distorts any dashboard that sums a fact column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import has_county_code, padded_key
from careatlas.functions.rates import VALUE_LIMIT, finite
from careatlas.plans.warehouse.areas import counties, read_lookup
from careatlas.plans.warehouse.staging import union_releases
from careatlas.sources.tables import read_raw_tables
from careatlas.vocabulary import COUNTY, KEY, MEASURES, PERCENTAGES, RELEASE

COUNT_MEASURES = [
    name for name in MEASURES if name not in (*PERCENTAGES, "median_household_income")
]


def reconcile_totals(raw_tables: Iterable[DataFrame], lookup: DataFrame) -> DataFrame:
    """Compare raw, fact and panel totals for each release and count measure.

    Neither the fact table nor the panel is built. One aggregation by code gives all three totals:
    the fact table repeats a code's rows per lookup match, and the panel keeps their maximum value.
    """
    agg_exprs = [
        f"""struct('{name}' AS measure_name,
                   sum({name}) FILTER (WHERE abs({name}) < {VALUE_LIMIT}) AS total,
                   max({name}) FILTER (WHERE {name} >= 0 AND {name} < {VALUE_LIMIT}) AS kept)"""
        for name in COUNT_MEASURES
    ]
    return (
        union_releases(raw_tables, finite, COUNT_MEASURES)
        .groupBy(
            RELEASE,
            padded_key(KEY).alias(COUNTY),
            has_county_code(KEY).alias("in_panel"),
        )
        .agg(F.array(*map(F.expr, agg_exprs)).alias("figures"))
        .join(counties(lookup), COUNTY, "left")
        .selectExpr("*", "inline(figures)")
        .groupBy(RELEASE, "measure_name")
        .agg(
            F.expr("sum(total) AS raw_total"),
            F.expr("sum(total * coalesce(listed_rows, 1)) AS fact_total"),
            F.expr("sum(kept) FILTER (WHERE in_panel) AS panel_total"),
        )
        .selectExpr(
            "*",
            "try_divide(100 * (fact_total - panel_total), panel_total) AS excess_pct",
        )
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much fact table totals exceed totals deduplicated by county."""
    return reconcile_totals(
        read_raw_tables(spark, data_dir).values(), read_lookup(spark, data_dir)
    )
