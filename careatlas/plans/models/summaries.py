"""Single-pass summary statistics that avoid a full sort."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import has_county_code, padded_key
from careatlas.functions.rates import finite
from careatlas.plans.revisions.feed import read_revisions
from careatlas.plans.warehouse.staging import union_releases
from careatlas.sources.tables import read_raw_tables
from careatlas.vocabulary import COUNTY, KEY, MEASURES, RELEASE

CLASS_BREAKS = (5, 20, 40, 50, 60, 80, 95)

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_class_breaks(raw_tables: Iterable[DataFrame]) -> DataFrame:
    """Estimate percentiles of finite, non-negative measure values, per release and for ``all``."""
    fractions = ", ".join(f"{percent / 100}D" for percent in CLASS_BREAKS)
    agg_exprs = [f"""struct(count({name}) AS value_count,
                   percentile_approx({name}, array({fractions}), {QUANTILE_ACCURACY}) AS estimates)
            AS {name}""" for name in MEASURES]
    return (
        union_releases(raw_tables, finite)
        .selectExpr(
            RELEASE, *[f"if({name} >= 0, {name}, NULL) AS {name}" for name in MEASURES]
        )
        .rollup(RELEASE)
        .agg(*map(F.expr, agg_exprs))
        .unpivot([RELEASE], list(MEASURES), "measure_name", "summary")
        .selectExpr("*", "posexplode(summary.estimates) AS (index, estimate)")
        .selectExpr(
            f"coalesce({RELEASE}, 'all') AS {RELEASE}",
            "measure_name",
            f"get(array{CLASS_BREAKS}, index) AS percentile",
            "summary.value_count",
            "estimate",
        )
    )


def find_most_revised_counties(revisions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the counties with the most records in the revision feed, including invalid records.

    The counts are exact. Partial aggregation shuffles one count per county per task, which costs
    no more than a frequent-items sketch of the accuracy needed here.
    """
    return (
        revisions.where(has_county_code(KEY))
        .groupBy(padded_key(KEY).alias(COUNTY))
        .agg(F.count("*").alias("delivery_estimate"))
        .orderBy(F.desc("delivery_estimate"), COUNTY)
        .limit(top_n)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's class breaks for the dashboard maps."""
    return compute_class_breaks(read_raw_tables(spark, data_dir).values())


def approx_most_revised_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 counties by record count in the revision feed."""
    return find_most_revised_counties(read_revisions(spark, data_dir))
