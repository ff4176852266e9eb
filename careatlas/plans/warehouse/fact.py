"""Primary care fact table: provider supply and population need for each staged row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.keys import get_key_variants, padded_key
from careatlas.functions.rates import (
    EXACT_SUM_TYPE,
    EXACT_TYPE,
    density,
    exact,
    provider_total,
)
from careatlas.operators.joins import lookup_join
from careatlas.plans.warehouse.areas import get_county_listings, read_lookup
from careatlas.plans.warehouse.staging import (
    create_staging_view,
    cast_decimals_to_doubles,
    find_missing_measures,
)
from careatlas.sources.files import glob_paths
from careatlas.sources.scratch import materialize, resolve_output_folder
from careatlas.sources.tables import (
    range_partition_and_sort,
    publish_table,
    read_raw_tables,
    read_table,
    table_path,
)
from careatlas.sources.versions import PublishedTable
from careatlas.vocabulary import (
    COUNTY,
    KEY,
    MEASURES,
    PROVIDER_MEASURES,
    RELEASE,
    STATE,
)

FACT_TABLE = "fact_primary_care"
TOTAL = "total_primary_care_providers"
RATIO = "primary_care_providers_per_10k"
STREAM_BATCH_COLUMN = "load"

LABEL_COLUMNS = (KEY, "county_name", STATE, RELEASE)
SAFETY_NET_MEASURES = (
    "fqhcs",
    "community_health_centers",
    "rural_health_clinics",
    "critical_access_hospitals",
)
# The published column order of the fact table.
FACT_COLUMNS = (
    *LABEL_COLUMNS,
    *PROVIDER_MEASURES,
    TOTAL,
    *SAFETY_NET_MEASURES,
    "population",
    "population_65plus",
    "pct_below_poverty",
    "pct_uninsured_under65",
    "unemployment_rate",
    "median_household_income",
    RATIO,
    "dentists_private_practice",
    "psychiatrists",
    "hospital_beds",
    "short_term_gen_hospitals",
)
DASHBOARD_COLUMNS = (
    *LABEL_COLUMNS,
    "population",
    RATIO,
    "pct_uninsured_under65",
    "pct_below_poverty",
    "fqhcs",
)

_TYPES = {
    **dict.fromkeys(LABEL_COLUMNS, "STRING"),
    TOTAL: EXACT_SUM_TYPE,
    RATIO: "DECIMAL(35, 2)",
}
FACT_TYPES = {name: _TYPES.get(name, EXACT_TYPE) for name in FACT_COLUMNS}


def build_fact(
    staged_df: DataFrame,
    lookup_df: DataFrame,
    max_rows_per_county: int | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Join staged rows to the county lookup and compute the provider total and ratio.

    The key is zero-padded for the join only. Unmatched rows are kept with a null name and state;
    a county that appears twice in the lookup produces two rows.

    ``max_rows_per_county`` is an optional upper bound on the row count per padded key.
    ``clustered`` range-partitions and sorts the rows for writing before computing derived columns.
    That step evaluates its input twice, so prefer passing measures as doubles; they are cast to
    decimals afterwards.
    """
    keyed_df = staged_df.withColumn(COUNTY, padded_key(KEY))
    listings_df = get_county_listings(lookup_df)
    if max_rows_per_county is not None:
        # The listings are sized, counted and joined; avoid rescanning the lookup of all areas.
        listings_df = materialize(listings_df)
    joined_df = lookup_join(
        keyed_df, listings_df, [COUNTY], most_per_key=max_rows_per_county
    )
    if clustered:
        joined_df = range_partition_and_sort(joined_df, [RELEASE, KEY])
    return (
        joined_df.withColumns({name: exact(name) for name in MEASURES})
        .withColumn(TOTAL, provider_total())
        .withColumn(RATIO, density(TOTAL, "population"))
        .selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in FACT_TYPES.items()
            ]
        )
    )


def write_fact(
    fact_df: DataFrame,
    mart_dir: str,
    keep_other_releases: bool = False,
    on_written: Callable[[DataFrame], None] | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Publish fact rows, partitioned by release and clustered by key; return the whole table.

    Set ``clustered`` to skip clustering when ``build_fact`` has already done it.
    """
    return publish_table(
        fact_df,
        mart_dir,
        FACT_TABLE,
        partition_by=[RELEASE],
        cluster_by=[] if clustered else [KEY],
        keep_other_partitions=keep_other_releases,
        on_written=on_written,
    )


def is_published(spark: SparkSession, mart_dir: str) -> bool:
    """Return whether ``write_fact`` has ever succeeded in ``mart_dir``."""
    return bool(PublishedTable(spark, table_path(mart_dir, FACT_TABLE)).folders())


def require_no_data_loss(
    spark: SparkSession, raw_tables: Sequence[DataFrame], mart_dir: str
) -> None:
    """Raise if rebuilding from these tables would empty the fact table or null out a measure."""
    unversioned_partitions = glob_paths(
        spark, table_path(mart_dir, FACT_TABLE), f"{RELEASE}=*"
    )
    if not unversioned_partitions and not is_published(spark, mart_dir):
        return
    existing_df = read_fact(spark, mart_dir)
    if all(df.isEmpty() for df in raw_tables) and not existing_df.isEmpty():
        raise ValueError(
            f"there are no rows to replace the fact table in {mart_dir} with"
        )
    if missing_measures := find_missing_measures(raw_tables):
        counts = existing_df.agg(*map(F.count, missing_measures)).first()
        if lost_measures := [
            name for name, count in zip(missing_measures, counts) if count
        ]:
            raise ValueError(
                f"the fact table in {mart_dir} would lose {', '.join(lost_measures)}"
            )


def require_layout(spark: SparkSession, mart_dir: str, streamed: bool) -> None:
    """Raise if a write would mix the batch and streaming layouts, which would hide rows.

    The streaming layout is plain Parquet, partitioned by release and then by micro-batch.
    """
    conflict_pattern = "*.parquet" if streamed else f"{STREAM_BATCH_COLUMN}=*"
    conflicts = glob_paths(
        spark, table_path(mart_dir, FACT_TABLE), f"{RELEASE}=*/{conflict_pattern}"
    )
    if streamed if is_published(spark, mart_dir) else conflicts:
        raise ValueError(
            f"the fact table in {mart_dir} {'is not' if streamed else 'is'} streamed"
        )


def read_fact(
    spark: SparkSession,
    mart_dir: str,
    release: str | None = None,
    county_keys: Iterable[str] | None = None,
) -> DataFrame:
    """Read the fact table, optionally filtered by release and county keys.

    The release filter prunes partitions, and the county filter is pushed down to the Parquet
    statistics. County keys match with or without leading zeros.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in FACT_TYPES.items())
    fact_df = read_table(spark, mart_dir, FACT_TABLE, schema).selectExpr(*FACT_COLUMNS)
    if release is not None:
        fact_df = fact_df.where(F.col(RELEASE) == release)
    if county_keys is not None:
        fact_df = fact_df.where(
            F.col(KEY).isin([v for key in county_keys for v in get_key_variants(key)])
        )
    return fact_df


def fact_primary_care(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the staging view, overwrite the fact table from it and return that table."""
    raw_tables = list(read_raw_tables(spark, data_dir).values())
    mart_dir = resolve_output_folder(spark, output_dir)
    require_no_data_loss(spark, raw_tables, mart_dir)
    fact_df = build_fact(create_staging_view(raw_tables), read_lookup(spark, data_dir))
    return cast_decimals_to_doubles(write_fact(fact_df, mart_dir))


def mart_dashboard_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str = "2024-2025",
) -> DataFrame:
    """Write the fact table and return the county dashboard columns for one release."""
    mart_dir = resolve_output_folder(spark, output_dir)
    fact_primary_care(spark, data_dir, mart_dir)
    return cast_decimals_to_doubles(
        read_fact(spark, mart_dir, release).select(*DASHBOARD_COLUMNS)
    )
