"""Resolve column positions from the headers of wide files with year-suffixed column names.

These functions take a file manifest: one row per release and category, with ``file_id``,
``release_year``, ``category``, ``year_suffixes`` and ``header_line``. The manifest grows by three
rows a year regardless of file size, so DataFrames derived from it are safe to broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.cells import split_cells, trim_whitespace_sql, unquote_sql
from careatlas.vocabulary import (
    KEY,
    MEASURE_VARIABLES,
    PLACE_CATEGORY,
    PLACE_COLUMNS,
    RELEASE,
    Variable,
)

DATED_NAME_PATTERN = r"(?s)^(.+)_([0-9]{2})\z"
CENTURY = 2000

_VARIABLES_TYPE = (
    "ARRAY<STRUCT<name: STRING, category: STRING, base_names: ARRAY<STRING>>>"
)


def resolve_file_layouts(
    manifest_df: DataFrame, variables: Sequence[Variable] = MEASURE_VARIABLES
) -> DataFrame:
    """Return one row per delivered file with the positions of the requested columns.

    Positions are 1-based and are null for columns missing from the header.

    * ``header_cells``, ``header_names``: the original cells and their trimmed, lowercase names.
    * ``key_position``: the position of the county key.
    * ``places``: ``name`` and ``position`` of each place column in the category.
    * ``variables``: for each variable in the category, its ``name``, all matching header columns
      in order of preference (``choices``), and the ``position``, ``data_year`` and ``suffix_rank``
      of the first match.
    """
    variable_specs = F.from_json(
        F.lit(json.dumps([asdict(v) for v in variables])), _VARIABLES_TYPE
    )
    place_names_sql = ", ".join(f"'{name}'" for name in PLACE_COLUMNS)
    choices_sql = f"""
        filter(
            flatten(transform(year_suffixes, (suffix, index) -> transform(v.base_names, base ->
                struct({_last_position_sql("lower(base || '_' || suffix)")} AS position,
                       {CENTURY} + try_cast(suffix AS INT) AS data_year,
                       index + 1 AS suffix_rank)))),
            choice -> choice.position IS NOT NULL)"""
    return (
        _split_headers(manifest_df)
        .withColumn("wanted", variable_specs)
        .selectExpr(
            "*",
            f"""transform(filter(wanted, v -> v.category = category),
                          v -> struct(v.name AS name, {choices_sql} AS choices)) AS offered""",
        )
        .selectExpr(
            "file_id",
            RELEASE,
            "category",
            "header_cells",
            "header_names",
            f"{_last_position_sql(repr(KEY))} AS key_position",
            f"""transform(filter(array({place_names_sql}), name -> category = '{PLACE_CATEGORY}'),
                          name -> struct(name AS name, {_last_position_sql("name")} AS position))
                AS places""",
            """transform(offered, v -> struct(v.name AS name,
                                              get(v.choices, 0).position AS position,
                                              get(v.choices, 0).data_year AS data_year,
                                              get(v.choices, 0).suffix_rank AS suffix_rank,
                                              v.choices AS choices)) AS variables""",
        )
    )


def explode_header_columns(manifest_df: DataFrame) -> DataFrame:
    """Return one row per delivered file and header name, with the position of its last occurrence.

    ``base_name`` and ``data_year`` are set for names of the form ``<base name>_<yy>``.
    """
    has_year_suffix = f"column_name RLIKE r'{DATED_NAME_PATTERN}'"
    return (
        _split_headers(manifest_df)
        .selectExpr(
            "file_id",
            RELEASE,
            "category",
            "posexplode(header_names) AS (index, column_name)",
        )
        .groupBy("file_id", RELEASE, "category", "column_name")
        .agg(F.expr("max(index) + 1 AS position"))
        .selectExpr(
            "*",
            f"if({has_year_suffix}, left(column_name, length(column_name) - 3), NULL) AS base_name",
            f"if({has_year_suffix}, {CENTURY} + int(right(column_name, 2)), NULL) AS data_year",
        )
    )


def _split_headers(manifest_df: DataFrame) -> DataFrame:
    return (
        manifest_df.where("header_line IS NOT NULL")
        .withColumn("quoted_cells", split_cells("header_line"))
        .selectExpr(
            "*", f"transform(quoted_cells, c -> {unquote_sql('c')}) AS header_cells"
        )
        .selectExpr(
            "*",
            f"transform(header_cells, c -> lower({trim_whitespace_sql('c')})) AS header_names",
        )
    )


def _last_position_sql(name_sql: str) -> str:
    """Build SQL for the position of a header name, using the last occurrence of duplicates."""
    return f"""
        CASE WHEN array_contains(header_names, {name_sql})
             THEN size(header_names) + 1 - int(array_position(reverse(header_names), {name_sql})) END"""
