"""Line archive: deliveries stored as two tables so that any source line can be audited later.

``release_files`` lists the files with their headers, and ``csv_lines`` holds the remaining lines
unparsed, numbered in file order. All files are parsed in a single scan, each using its own header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.cells import (
    NUMBER_PATTERN,
    WHITE_SPACE,
    cell_at,
    cell_text,
    is_blank,
    number,
    split_cells,
    replace_quoted_commas,
)
from careatlas.functions.keys import has_county_code, normal_key, padded_key
from careatlas.operators.frames import computed_once
from careatlas.operators.kernels import parse_numeric_cells
from careatlas.sources.headers import resolve_file_layouts
from careatlas.sources.tables import read_table_parallel, read_table
from careatlas.vocabulary import (
    CATEGORY_MEASURES,
    COUNTY,
    KEY,
    MEASURE_VARIABLES,
    RELEASE,
    Variable,
)

MEASURE_SLOTS = range(max(map(len, CATEGORY_MEASURES.values())))


@dataclass(frozen=True)
class LineArchive:
    """File metadata and raw lines. ``lines`` may be a streaming DataFrame."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LineArchive:
        """Read the archive from ``data_dir``."""
        lines = read_table_parallel(spark, data_dir, "csv_lines")
        return cls(read_table(spark, data_dir, "release_files"), lines)

    def releases(self) -> list[str]:
        """Return the labels of releases with at least one delivered file, oldest first."""
        delivered_df = self.files.where("header_line IS NOT NULL").select(RELEASE)
        return sorted({row[RELEASE] for row in delivered_df.collect()})

    def usable_files(self) -> DataFrame:
        """Filter ``files`` to those with a key column and at least one data line."""
        keyed_df = resolve_file_layouts(self.files).where("key_position IS NOT NULL")
        non_empty_df = (
            self.lines.where(~is_blank("line_text")).select("file_id").distinct()
        )
        return self.files.join(keyed_df, "file_id", "left_semi").join(
            non_empty_df, "file_id", "left_semi"
        )

    def data_lines(
        self, variables: Sequence[Variable] = MEASURE_VARIABLES
    ) -> DataFrame:
        """Return the non-blank lines of files with a key column, parsed only up to the key.

        Each row includes its normalized key and the ``resolve_file_layouts`` columns of its file.
        """
        layouts_df = resolve_file_layouts(self.files, variables).where(
            "key_position IS NOT NULL"
        )
        keyed_df = (
            self.lines.where(~is_blank("line_text"))
            .join(F.broadcast(layouts_df), "file_id")
            .withColumn("first_cells", split_cells("line_text", needed="key_position"))
            .withColumn(KEY, cell_at("first_cells", "key_position"))
            .withColumn(KEY, cell_text(KEY))
            .withColumn(KEY, normal_key(KEY))
        )
        return computed_once(keyed_df, KEY)

    def county_lines(self) -> DataFrame:
        """Return the data lines with a valid county code, adding the padded code as a column."""
        lines = (
            self.data_lines()
            .where(has_county_code(KEY))
            .withColumn(COUNTY, padded_key(KEY))
        )
        return computed_once(lines, COUNTY)


def with_cells(lines: DataFrame) -> DataFrame:
    """Split each line into a ``cells`` array. This is expensive, so filter the lines first."""
    return computed_once(lines.withColumn("cells", split_cells("line_text")), "cells")


def read_cells(rows: DataFrame, cells: Mapping[str, Column]) -> DataFrame:
    """Parse each cell into a cleaned ``text<suffix>`` and a numeric ``value<suffix>`` column.

    Most cells are single digits, which take a fast path that skips cleaning and regex matching.
    """
    text_cols, value_cols = {}, {}
    for suffix in cells:
        cell, text = f"cell{suffix}", f"text{suffix}"
        is_digit = F.expr(
            f"octet_length({cell}) = 1 AND {cell} >= '0' AND {cell} <= '9'"
        )
        digit_value = F.expr(f"double(int({cell}))")
        text_cols[text] = F.when(is_digit, F.col(cell)).otherwise(cell_text(cell))
        value_cols[f"value{suffix}"] = F.when(is_digit, digit_value).otherwise(
            number(text)
        )
    raw_cols = {f"cell{suffix}": cell for suffix, cell in cells.items()}
    return rows.withColumns(raw_cols).withColumns(text_cols).withColumns(value_cols)


def line_numbers(line_col: str) -> Column:
    """Parse all cells of a line as numbers with a vectorized Arrow UDF, matching ``read_cells``."""
    # Arrow's regex engine never backtracks and does not support possessive quantifiers.
    pattern = NUMBER_PATTERN.replace("++", "+").replace("*+", "*")
    parse_udf = F.arrow_udf(
        lambda lines: parse_numeric_cells(lines, WHITE_SPACE, pattern), "ARRAY<DOUBLE>"
    )
    return parse_udf(replace_quoted_commas(line_col))


def with_measure_slots(
    lines: DataFrame, slots: Sequence[int] = MEASURE_SLOTS
) -> DataFrame:
    """Add ``text_<n>`` and ``value_<n>`` for the n-th variable of each data line's category."""
    cell_cols = {
        f"cell_{n}": cell_at("cells", f"get(variables, {n}).position") for n in slots
    }
    return (
        with_cells(lines)
        .withColumns(cell_cols)
        .withColumns({f"text_{n}": cell_text(f"cell_{n}") for n in slots})
        .withColumns({f"value_{n}": number(f"text_{n}") for n in slots})
    )


def explode_measure_cells(lines: DataFrame) -> DataFrame:
    """Explode lines to one row per resolved variable: ``measure_name``, ``text`` and ``value``."""
    return (
        with_cells(lines)
        .selectExpr("*", "inline(variables)")
        .where("position IS NOT NULL")
        .withColumnRenamed("name", "measure_name")
        .transform(read_cells, {"": cell_at("cells", "position")})
    )


def explode_all_cells(lines: DataFrame) -> DataFrame:
    """Explode lines to one row per cell, with its ``position``, ``text`` and ``value``."""
    return (
        with_cells(lines)
        .selectExpr("*", "posexplode(cells) AS (index, cell)")
        .withColumn("position", F.expr("index + 1"))
        .transform(read_cells, {"": F.col("cell")})
    )
