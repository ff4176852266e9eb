"""Reconcile raw rows with the area lookup, and backfill missing names and keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import (
    CODE_LENGTH,
    county_code,
    has_county_code,
    padded_key,
)
from careatlas.operators.frames import union_by_name
from careatlas.operators.fuzzy import find_fuzzy_matches
from careatlas.operators.joins import lookup_join
from careatlas.plans.warehouse.areas import (
    counties,
    get_county_listings,
    read_lookup,
    with_state_name,
)
from careatlas.plans.warehouse.staging import union_releases
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import read_raw_tables
from careatlas.vocabulary import COUNTY, KEY, RELEASE, STATE

NAME_COLUMNS = ("st_name", "st_name_abbrev", "cnty_name")


def reconcile_with_lookup(
    raw_tables: Iterable[DataFrame], lookup: DataFrame
) -> DataFrame:
    """Count the fact table's lookup join outcomes and the missing counties for each release.

    ``cut_match`` marks overlong keys that match only because the join truncates them. ``fact_rows``
    sums to the fact table's row count. Both sides are aggregated by county code before the join.
    """
    lookup_counts = (
        get_county_listings(lookup).groupBy(COUNTY).agg(F.count("*").alias("matches"))
    )
    outcome = (
        F.when(F.isnull(COUNTY), "null_key")
        .when(F.isnull("matches"), "unmatched")
        .when(F.col("is_cut"), "cut_match")
        .when(F.col("matches") > 1, "several_matches")
        .otherwise("matched")
    )
    code_counts = (
        union_releases(raw_tables, measures=())
        .groupBy(RELEASE, padded_key(KEY).alias(COUNTY))
        .agg(
            F.expr("count(*) AS all_rows"),
            F.expr(f"count_if(length({KEY}) > {CODE_LENGTH}) AS long_rows"),
        )
        .join(lookup_counts, COUNTY, "left")
    )
    outcome_counts = (
        code_counts.withColumn("cut_rows", F.expr("if(matches IS NULL, 0, long_rows)"))
        .selectExpr(
            "*",
            "stack(2, true, cut_rows, false, all_rows - cut_rows) AS (is_cut, rows)",
        )
        .where("rows > 0")
        .groupBy(RELEASE, outcome.alias("outcome"))
        .agg(
            F.expr("sum(rows) AS raw_rows"),
            F.expr(f"count({COUNTY}) AS county_codes"),
            F.expr("sum(rows * coalesce(matches, 1)) AS fact_rows"),
        )
    )
    absent_counts = (
        code_counts.groupBy(RELEASE)
        .agg(F.count("matches").alias("matched_codes"))
        .withColumn(
            "county_codes",
            lookup_counts.select(F.count("*")).scalar() - F.col("matched_codes"),
        )
        .where("county_codes > 0")
        .withColumns(
            {"outcome": F.lit("absent"), "raw_rows": F.lit(0), "fact_rows": F.lit(0)}
        )
        .drop("matched_codes")
    )
    return outcome_counts.unionByName(absent_counts)


def backfill_names(raw_tables: Iterable[DataFrame], lookup: DataFrame) -> DataFrame:
    """Fill null names in raw rows with the latest non-null value, falling back to the lookup."""
    raw_rows = union_releases(raw_tables, measures=(), texts=NAME_COLUMNS).withColumn(
        COUNTY, county_code(KEY)
    )
    release_names = (
        raw_rows.where(has_county_code(KEY))
        .groupBy(COUNTY, RELEASE)
        .agg(*[F.min(name).alias(name) for name in NAME_COLUMNS])
    )
    # Lookup rows get a null release, which sorts first and so has the lowest priority.
    lookup_names = with_state_name(counties(lookup), lookup).selectExpr(
        COUNTY, "state_name AS st_name", "county_name AS cnty_name"
    )
    latest_exprs = [
        F.expr(
            f"max_by({n}, struct({RELEASE})) FILTER (WHERE {n} IS NOT NULL) AS known_{n}"
        )
        for n in NAME_COLUMNS
    ]
    latest_names = materialize(
        union_by_name([release_names, lookup_names]).groupBy(COUNTY).agg(*latest_exprs)
    )
    filled_count = " + ".join(
        f"int({n} IS NULL AND known_{n} IS NOT NULL)" for n in NAME_COLUMNS
    )
    return lookup_join(raw_rows, latest_names, [COUNTY]).selectExpr(
        KEY,
        RELEASE,
        *[f"coalesce({name}, known_{name}) AS {name}" for name in NAME_COLUMNS],
        f"{filled_count} AS filled_columns",
    )


def recover_county_keys(
    raw_tables: Iterable[DataFrame], lookup: DataFrame
) -> DataFrame:
    """Recover missing or invalid keys by fuzzy matching county names within each state.

    Matching is case-insensitive with a maximum edit distance of two. The code is null unless
    exactly one county is the closest match.
    """
    invalid_key_rows = materialize(
        union_releases(raw_tables, measures=(), texts=["fips_st", "cnty_name"])
        .where(~has_county_code(KEY))
        .select(RELEASE, "fips_st", "cnty_name")
        .dropna()
        .distinct()
        .withColumn(STATE, F.expr("if(length(fips_st) = 1, '0' || fips_st, fips_st)"))
        .withColumn("sought", F.lower("cnty_name"))
    )
    candidates = materialize(_group_counties_by_name(lookup))
    candidate_count = (
        "sum(if(listed_twice IS NULL, codes, 0)) + count(DISTINCT listed_twice)"
    )
    best_matches = (
        find_fuzzy_matches(invalid_key_rows, candidates, [STATE])
        .join(candidates, [STATE, "known"])
        .groupBy(STATE, "sought", "edit_distance")
        .agg(F.expr(candidate_count).alias("codes"), F.min("code").alias("code"))
        .groupBy(STATE, "sought")
        .agg(F.min(F.struct("edit_distance", "codes", "code")).alias("nearest"))
    )
    return invalid_key_rows.join(best_matches, [STATE, "sought"], "left").selectExpr(
        RELEASE,
        "fips_st",
        "cnty_name",
        "nearest.edit_distance",
        "coalesce(nearest.codes, 0) AS candidate_codes",
        f"if(nearest.codes = 1, nearest.code, NULL) AS {COUNTY}",
    )


def _group_counties_by_name(lookup: DataFrame) -> DataFrame:
    """Return the county count (``codes``) and minimum ``code`` per state and ``known`` name.

    Grouping avoids join fan-out when many counties share a name. Counties with multiple names keep
    separate rows, identified by ``listed_twice``, so that they are not counted once per name.
    """
    names = (
        get_county_listings(lookup)
        .selectExpr(COUNTY, STATE, "lower(county_name) AS known")
        .dropna()
        .distinct()
    )
    multi_name_counties = names.groupBy(COUNTY, STATE).count().where("count > 1")
    return (
        names.join(materialize(multi_name_counties), [COUNTY, STATE], "left")
        .groupBy(
            STATE,
            "known",
            F.expr(f"if(count > 1, {COUNTY}, NULL)").alias("listed_twice"),
        )
        .agg(F.count("*").alias("codes"), F.min(COUNTY).alias("code"))
    )


def lookup_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with no lookup match, multiple matches or a match caused by key truncation."""
    raw_tables = read_raw_tables(spark, data_dir).values()
    return reconcile_with_lookup(raw_tables, read_lookup(spark, data_dir))


def geo_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill state and county names that are missing from a release."""
    return backfill_names(
        read_raw_tables(spark, data_dir).values(), read_lookup(spark, data_dir)
    )


def recover_keys_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing or malformed county keys from each row's state and county name."""
    return recover_county_keys(
        read_raw_tables(spark, data_dir).values(), read_lookup(spark, data_dir)
    )
