"""Union the raw tables of all releases into one typed staging view, handling schema drift."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import exact, exact_sql
from careatlas.operators.frames import union_by_name
from careatlas.sources.tables import read_raw_tables
from careatlas.vocabulary import KEY, MEASURES, RELEASE

STAGING_VIEW = "staged_releases"


def union_releases(
    tables: Iterable[DataFrame],
    convert_measure: Callable[[str], Column] = exact,
    measures: Sequence[str] = MEASURES,
    texts: Sequence[str] = (),
) -> DataFrame:
    """Union raw tables by column name, selecting the key, ``texts``, ``measures`` and release.

    All rows are preserved and missing columns are filled with nulls. Measures are converted before
    the union, so a bigint column is never coerced to double to match another table.
    """
    columns = [
        *[F.expr(f"string({name}) AS {name}") for name in (KEY, *texts)],
        *[convert_measure(name).alias(name) for name in measures],
        F.expr(f"string({RELEASE}) AS {RELEASE}"),
    ]

    def align_schema(df: DataFrame) -> DataFrame:
        existing_cols = {name.lower() for name in df.columns}
        null_cols = [
            f"NULL AS {name}"
            for name in (*texts, *measures)
            if name not in existing_cols
        ]
        return df.selectExpr("*", *null_cols).select(columns)

    return union_by_name(map(align_schema, tables))


def build_staging_sql(columns_by_table: Mapping[str, Sequence[str]]) -> str:
    """Build the SQL equivalent of ``union_releases`` over named tables, for a persistent view."""

    def build_select(table_name: str, columns: Sequence[str]) -> str:
        existing_cols = {name.lower() for name in columns}
        measures = [
            f"{exact_sql(m if m in existing_cols else 'NULL')} AS {m}" for m in MEASURES
        ]
        select_exprs = [
            f"string({KEY}) AS {KEY}",
            *measures,
            f"string({RELEASE}) AS {RELEASE}",
        ]
        return f"SELECT {', '.join(select_exprs)} FROM {table_name}"

    return " UNION ALL ".join(
        build_select(*entry) for entry in columns_by_table.items()
    )


def find_missing_measures(tables: Iterable[DataFrame]) -> list[str]:
    """Return the measure columns that are missing from every table."""
    existing_cols = {name.lower() for df in tables for name in df.columns}
    return [name for name in MEASURES if name not in existing_cols]


def create_staging_view(
    tables: Iterable[DataFrame], view_name: str = STAGING_VIEW
) -> DataFrame:
    """Register the union of the releases as a temporary view, with measures as exact decimals."""
    staged_df = union_releases(tables)
    staged_df.createOrReplaceTempView(view_name)
    return staged_df


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that dashboards and notebooks expect."""
    return df.selectExpr(
        *[
            f"double({c}) AS {c}" if dtype.startswith("decimal") else c
            for c, dtype in df.dtypes
        ]
    )


def stage_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view over the raw tables and return its rows."""
    return cast_decimals_to_doubles(
        create_staging_view(read_raw_tables(spark, data_dir).values())
    )
