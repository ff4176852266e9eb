"""Load a directory of delivered CSV files into the line archive used by the audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.frames import union_by_name
from careatlas.operators.joins import lookup_join
from careatlas.operators.scans import with_running_totals
from careatlas.sources.archive import LineArchive
from careatlas.sources.delivery import ENCODING, list_files
from careatlas.sources.files import join_path, literal_path
from careatlas.sources.scratch import materialize
from careatlas.sources.tables import write_table
from careatlas.vocabulary import Release

_SPLIT_KEYS = ["file_id", "part", "part_offset"]


def archive_delivery(
    spark: SparkSession, releases: Sequence[Release], input_dir: str, output_dir: str
) -> LineArchive:
    """Overwrite the archive in ``output_dir`` with the given releases, preserving blank lines.

    Lines are numbered in file order without a sort: they are counted per input split, and a
    running total of those counts gives each split's starting line number.
    """
    files = list_files(spark, releases, input_dir)
    delivered_files = (
        files.where("header_line IS NOT NULL").select("file_id", "file_path").collect()
    )
    if not delivered_files:
        raise FileNotFoundError(f"{input_dir} holds none of the listed files")
    file_dfs = [
        _read_lines(spark, file_id, join_path(input_dir, path))
        for file_id, path in delivered_files
    ]
    lines = materialize(union_by_name(file_dfs))
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        F.expr("count(*) AS lines"), F.expr("min(row) AS first_row")
    )
    line_offsets = with_running_totals(
        splits.withColumn("all", F.lit(True)), ["all"], _SPLIT_KEYS, ["lines"]
    )
    numbered_lines = (
        lookup_join(lines, line_offsets, _SPLIT_KEYS)
        .where("part_offset > 0 OR row > first_row")
        .selectExpr("lines_before + row - first_row AS line_id", "file_id", "line_text")
    )
    return LineArchive(
        write_table(files, output_dir, "release_files"),
        write_table(numbered_lines, output_dir, "csv_lines"),
    )


def _read_lines(spark: SparkSession, file_id: int, path: str) -> DataFrame:
    return spark.read.text(literal_path(path)).selectExpr(
        f"{file_id}L AS file_id",
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS part_offset",
        "monotonically_increasing_id() AS row",
        f"decode(binary(value), '{ENCODING}') AS line_text",
    )
