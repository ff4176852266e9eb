"""Detect renamed columns by comparing their values.

A rename appears as one dropped and one added column that hold the same text for each county.
Column histograms prune most candidate pairs. Matches for the rest are counted on arrays within each
task, which avoids generating a row per county and column pair.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.cells import cell_text_sql
from careatlas.operators.frames import union_by_name
from careatlas.operators.kernels import count_agreements
from careatlas.plans.intake.headers import pair_consecutive_files
from careatlas.session import rows_per_task, shuffles_sized_for
from careatlas.sources.archive import LineArchive, with_cells
from careatlas.sources.headers import explode_header_columns
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import KEY, RELEASE

FILE_PAIR_KEY = ["category", RELEASE]
SIDE_FILTERS = {"old": "NOT is_new", "new": "is_new"}
HISTOGRAM_BINS = 32

# A candidate is only two array entries, so a task can hold more candidates than rows.
CANDIDATES_PER_ROW = 5
# For task sizing, this many compared cells on a line count as one row.
CELLS_PER_ROW = 50

_CANDIDATE_KEY = ["pair", "old_slot", "new_slot"]


def match_renamed_columns(
    archive: LineArchive, min_compared: int = 10, min_percent: int = 70
) -> DataFrame:
    """Match dropped and added columns in consecutive files by value.

    Values must match for at least ``min_percent`` of the compared counties. Only columns with the
    same data year, or with none, are compared. A county is compared if both cells are populated
    and not both 0, since sparse columns match on zeros by chance.
    """
    columns = materialize(_find_unmatched_columns(archive))
    counties = _join_paired_file_values(archive, columns)
    candidates = materialize(
        _compute_match_bounds(counties, columns).where(
            f"100 * most_agreeing >= {min_percent} * greatest(least_compared, {min_compared})"
        )
    )
    return (
        _counted(counties, candidates)
        .where(
            f"compared >= {min_compared} AND 100 * agreeing >= {min_percent} * compared"
        )
        .join(candidates, _CANDIDATE_KEY)
        .select(*FILE_PAIR_KEY, "old_name", "new_name", "compared", "agreeing")
    )


def _find_unmatched_columns(archive: LineArchive) -> DataFrame:
    """Return columns unique to one file of a pair, for data years where both have such columns.

    ``slot`` is the zero-based index of each returned column within its file and pair.
    """
    name_window = Window.partitionBy(*FILE_PAIR_KEY, "column_name")
    year_window = Window.partitionBy(*FILE_PAIR_KEY, "data_year")
    file_window = Window.partitionBy(*FILE_PAIR_KEY, "is_new").orderBy("position")
    year_in_both_files = F.min("is_new").over(year_window) < F.max("is_new").over(
        year_window
    )
    return (
        pair_consecutive_files(archive.usable_files())
        .join(explode_header_columns(archive.files).drop(*FILE_PAIR_KEY), "file_id")
        .repartition(*FILE_PAIR_KEY)
        .withColumn("files_with_name", F.count("*").over(name_window))
        .where("files_with_name = 1")
        .withColumn("has_partner", year_in_both_files)
        .where("has_partner")
        .withColumn("slot", F.row_number().over(file_window) - 1)
        .fillna(0, "data_year")
        .select(
            *FILE_PAIR_KEY,
            "file_id",
            "is_new",
            "column_name",
            "position",
            "slot",
            "data_year",
        )
    )


def _join_paired_file_values(archive: LineArchive, columns: DataFrame) -> DataFrame:
    """Return the old and new cell texts, by slot, for each key present in both files of a pair.

    Duplicate keys use the last line in each file. Spark finds it by sorting all rows in a task, and
    an input split may hold millions, so lines are first repartitioned evenly into tasks of bounded
    size. This also spreads skewed keys. Cells are shuffled as one string, which is much smaller
    than an array, delimited by newlines since no line can contain one. The result is materialized.
    """
    file_positions = materialize(
        columns.groupBy("file_id", *FILE_PAIR_KEY, "is_new").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
    )
    line_weight = F.ceil(F.size("positions") / CELLS_PER_ROW)
    (weighted_row_count,) = (
        archive.lines.join(F.broadcast(file_positions), "file_id")
        .agg(F.sum(line_weight))
        .first()
    )
    cells_sql = "transform(positions, position -> get(cells, position - 1))"
    last_lines = (
        with_cells(archive.data_lines().where(f"{KEY} IS NOT NULL"))
        .select("file_id", KEY, "line_id", "cells")
        .join(F.broadcast(file_positions), "file_id")
        .selectExpr(
            *FILE_PAIR_KEY,
            KEY,
            "is_new",
            "line_id",
            rf"array_join({cells_sql}, '\n', '') AS packed",
        )
        .repartition("line_id")
        .groupBy(*FILE_PAIR_KEY, KEY)
        .agg(
            *[
                F.expr(
                    f"max_by(packed, line_id) FILTER (WHERE {side_filter}) AS {side}"
                )
                for side, side_filter in SIDE_FILTERS.items()
            ]
        )
        .dropna()
    )
    text_exprs = [
        rf"transform(split({side}, '\n'), cell -> {cell_text_sql('cell')}) AS {side}_texts"
        for side in SIDE_FILTERS
    ]
    with shuffles_sized_for(columns.sparkSession, weighted_row_count or 0):
        return materialize(last_lines.selectExpr(*FILE_PAIR_KEY, KEY, *text_exprs))


def _compute_match_bounds(counties: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute guaranteed bounds on the matching and compared county counts of each column pair.

    The histogram intersection is an upper bound on matches, and each column's populated and missing
    counts give a lower bound on compared counties. Header widths limit the number of pairs.
    """
    column_key = [*FILE_PAIR_KEY, "is_new", "data_year", "slot", "column_name"]
    is_missing = "text IS NULL OR text IN ('', '.')"
    profiles = materialize(
        counties.join(F.broadcast(columns), FILE_PAIR_KEY)
        .withColumn("text", F.expr("get(if(is_new, new_texts, old_texts), slot)"))
        .where("text IS DISTINCT FROM '0'")
        .groupBy(
            *column_key,
            F.expr(f"if({is_missing}, -1, pmod(hash(text), {HISTOGRAM_BINS})) AS bin"),
        )
        .count()
        .groupBy(*column_key)
        .agg(F.expr("map_from_entries(collect_list((bin, count))) AS counts"))
        .selectExpr(
            *column_key,
            f"transform(sequence(0, {HISTOGRAM_BINS - 1}), b -> coalesce(counts[b], 0)) AS bins",
            "aggregate(bins, 0L, (total, count) -> total + count) AS telling",
            "coalesce(counts[-1], 0) AS missing",
        )
    )
    old_profiles, new_profiles = (
        profiles.where(side_filter).select(
            *FILE_PAIR_KEY, "data_year", F.struct("*").alias(side)
        )
        for side, side_filter in SIDE_FILTERS.items()
    )
    intersection_sql = "zip_with(old.bins, new.bins, (a, b) -> least(a, b))"
    return old_profiles.join(new_profiles, [*FILE_PAIR_KEY, "data_year"]).selectExpr(
        *FILE_PAIR_KEY,
        f"xxhash64({', '.join(FILE_PAIR_KEY)}) AS pair",
        *[f"{side}.slot AS {side}_slot" for side in SIDE_FILTERS],
        *[f"{side}.column_name AS {side}_name" for side in SIDE_FILTERS],
        f"aggregate({intersection_sql}, 0L, (total, count) -> total + count) AS most_agreeing",
        "greatest(old.telling - new.missing, new.telling - old.missing) AS least_compared",
    )


def _counted(counties: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute exact match counts, sending the candidates to executors in size-bounded batches."""
    batch_size = CANDIDATES_PER_ROW * rows_per_task(counties.sparkSession)
    num_batches = max(1, math.ceil(candidates.count() / batch_size))
    paired_texts = counties.select(
        F.xxhash64(*FILE_PAIR_KEY).alias("pair"), "old_texts", "new_texts"
    )
    schema = ", ".join(
        f"{name} BIGINT" for name in (*_CANDIDATE_KEY, "compared", "agreeing")
    )

    def count_batch_matches(batch_id: int) -> DataFrame:
        batch = candidates.where(
            F.pmod(F.hash(*_CANDIDATE_KEY), F.lit(num_batches)) == batch_id
        )
        pairs, *slots = map(np.asarray, batch.select(_CANDIDATE_KEY).toArrow().columns)
        slots_by_pair = {
            int(pair): np.array(slots)[:, pairs == pair] for pair in np.unique(pairs)
        }
        return paired_texts.mapInArrow(partial(count_agreements, slots_by_pair), schema)

    return (
        union_by_name(map(count_batch_matches, range(num_batches)))
        .groupBy(_CANDIDATE_KEY)
        .agg(F.sum("compared").alias("compared"), F.sum("agreeing").alias("agreeing"))
    )


def renamed_column_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns that a release renamed, such as place columns ingest no longer resolves."""
    return match_renamed_columns(LineArchive.read(spark, data_dir))
