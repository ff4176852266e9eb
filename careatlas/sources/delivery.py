"""Read a data delivery: a directory of wide, Latin-1 encoded CSV files from the publisher.

A file path may also point to a directory of part files that each start with the same header.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.cells import (
    cell_text,
    extract_cells,
    is_blank,
    number,
    trim_whitespace,
)
from careatlas.functions.keys import normal_key
from careatlas.operators.frames import computed_once, create_small_dataframe
from careatlas.session import map_concurrently
from careatlas.sources.files import exists, join_path, literal_path, read_text
from careatlas.sources.headers import resolve_file_layouts
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import SCHEMAS
from careatlas.vocabulary import KEY, Release, Variable, default_year_suffixes

ENCODING = "ISO-8859-1"
MAX_CELLS_PER_LINE = 100_000

_PART = "_header_of"


@dataclass(frozen=True)
class SourceFile:
    """An expected source file and the 1-based positions of the requested columns in its header."""

    category: str
    path: str
    header_line: str = ""
    header_cells: int = 0
    key_position: int | None = None
    places: Mapping[str, int] = field(default_factory=dict)
    variables: Mapping[str, int] = field(default_factory=dict)
    unmatched: tuple[str, ...] = ()

    @property
    def positions(self) -> dict[str, int]:
        """Positions of the requested columns by name, starting with the key column."""
        return {KEY: self.key_position, **self.places, **self.variables}


def read_release_list(spark: SparkSession, path: str) -> list[Release]:
    """Read a JSON list of releases with ``label``, ``files`` and optional ``year_suffixes``."""
    releases = []
    for entry in json.loads(read_text(spark, path)):
        suffixes = entry.pop("year_suffixes", None) or default_year_suffixes(
            entry["label"]
        )
        releases.append(Release(year_suffixes=suffixes, **entry))
    return releases


def read_variable_list(spark: SparkSession, path: str) -> list[Variable]:
    """Read a JSON list of variables, each with ``name``, ``category`` and ``base_names``."""
    return [Variable(**entry) for entry in json.loads(read_text(spark, path))]


def list_files(
    spark: SparkSession, releases: Sequence[Release], input_dir: str
) -> DataFrame:
    """Build a delivery's file manifest, reading only headers. Missing files get a null header."""
    expected_files = [
        (release.label, category, path, release.suffixes(category))
        for release in releases
        for category, path in release.files.items()
    ]
    paths = [join_path(input_dir, path) for _, _, path, _ in expected_files]
    headers = map_concurrently(spark, lambda path: _read_first_line(spark, path), paths)
    rows = [
        (i, *file, header)
        for i, (file, header) in enumerate(zip(expected_files, headers), start=1)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["release_files"])


def inspect_release(
    spark: SparkSession, release: Release, input_dir: str, variables: Sequence[Variable]
) -> list[SourceFile]:
    """Resolve the requested columns against the header of each file in a release."""
    manifest_df = list_files(spark, [release], input_dir)
    headers = {file.category: file.header_line for file in manifest_df.collect()}
    layouts = {
        layout.category: layout
        for layout in resolve_file_layouts(manifest_df, variables).collect()
    }

    def build_source_file(category: str) -> SourceFile:
        path = join_path(input_dir, release.files[category])
        if category not in layouts:
            return SourceFile(category, path)
        layout = layouts[category]
        return SourceFile(
            category,
            path,
            header_line=headers[category],
            header_cells=len(layout.header_cells),
            key_position=layout.key_position,
            places={
                place.name: place.position for place in layout.places if place.position
            },
            variables={v.name: v.position for v in layout.variables if v.position},
            unmatched=tuple(v.name for v in layout.variables if not v.position),
        )

    return [build_source_file(category) for category in release.files]


def scan_file(
    spark: SparkSession, file: SourceFile, multi_line: bool = False
) -> DataFrame:
    """Parse a file once and materialize its cleaned key, place and matched variable columns.

    Each non-blank line after the header produces one row. Columns are selected by position because
    header names may collide. ``multi_line`` allows line breaks inside quotes, but makes the file
    unsplittable, so it is read by a single task.
    """
    if multi_line:
        return materialize(_clean_cells(_read_csv_cells(spark, file), file))

    # A text scan cannot identify the first line of a part file. Tag every line that matches the
    # header with its file path, drop one per part file and keep the remaining duplicates as data.
    raw_bytes = F.col("value").cast("binary")
    lines_df = spark.read.text(literal_path(file.path)).select(
        F.decode(raw_bytes, ENCODING).alias("line"),
        F.when(
            raw_bytes == file.header_line.encode(ENCODING), F.col("_metadata.file_path")
        ).alias(_PART),
    )
    non_blank_df = computed_once(lines_df, "line").where(~is_blank("line"))
    parsed_df = materialize(
        _clean_cells(_extract_line_cells(non_blank_df, file), file, _PART)
    )
    data_df = parsed_df.where(F.isnull(_PART))
    headers_df = parsed_df.where(F.isnotnull(_PART))
    duplicate_count = headers_df.agg(
        F.count("*") - F.size(F.collect_set(_PART))
    ).first()[0]
    return (
        data_df.union(headers_df.limit(duplicate_count)) if duplicate_count else data_df
    ).drop(_PART)


def _extract_line_cells(lines_df: DataFrame, file: SourceFile) -> DataFrame:
    """Extract the requested cells from each ``line``."""
    positions = sorted(set(file.positions.values()))
    columns = [
        cell_text(f"cells[{positions.index(pos)}]").alias(name)
        for name, pos in file.positions.items()
    ]
    cells_df = lines_df.select(extract_cells("line", positions).alias("cells"), _PART)
    return computed_once(cells_df, "cells").select(*columns, _PART)


def _read_csv_cells(spark: SparkSession, file: SourceFile) -> DataFrame:
    """Read the requested cells with Spark's CSV reader.

    The corrupt record column holds the raw text of short records and is used to drop blank lines.
    """
    cell_fields = [
        f"cell_{position} STRING" for position in range(1, file.header_cells + 2)
    ]
    records_df = spark.read.csv(
        literal_path(file.path),
        schema=", ".join([*cell_fields, "whole STRING"]),
        columnNameOfCorruptRecord="whole",
        header=True,
        encoding=ENCODING,
        escape='"',
        multiLine=True,
        maxColumns=MAX_CELLS_PER_LINE,
    )
    return records_df.where(~is_blank("whole").eqNullSafe(True)).select(
        *[
            trim_whitespace(f"cell_{position}").alias(name)
            for name, position in file.positions.items()
        ]
    )


def _clean_cells(
    cells_df: DataFrame, file: SourceFile, *passthrough_columns: str
) -> DataFrame:
    return cells_df.select(
        *passthrough_columns,
        normal_key(KEY).alias(KEY),
        *[F.expr(f"nullif({name}, '') AS {name}") for name in file.places],
        *[number(f"`{name}`").alias(name) for name in file.variables],
    )


def _read_first_line(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    first_row = spark.read.text(literal_path(path)).selectExpr("binary(value)").first()
    return bytes(first_row[0]).decode(ENCODING) if first_row else None
