"""Fuzzy join on strings within an edit distance of two, without a cross join.

Each reference string is split into eight segments. Two edits affect at most two segments, so the
other six appear unchanged in the query string, shifted by at most two characters. Both sides emit a
signature for every pair of excluded segments, and only strings that share a signature are compared.
There are no false negatives, and the number of signatures does not grow with string length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
NUM_SEGMENTS = 8

# Pairs of (query length minus reference length, offset of the substring between the two edits).
_ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def find_fuzzy_matches(
    query_df: DataFrame, reference_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return all query and reference string pairs in the same group that are within two edits.

    Both inputs contain ``group_cols``. The strings are in the ``sought`` column of ``query_df`` and
    the ``known`` column of ``reference_df``. The result has one row per distinct pair, with its
    ``edit_distance``.
    """
    query_signatures = _build_signatures(query_df, group_cols, "sought", _ALIGNMENTS)
    reference_signatures = _build_signatures(
        reference_df, group_cols, "known", [(0, 0)]
    )
    return (
        query_signatures.join(
            reference_signatures.hint("merge"), ["signature", *group_cols]
        )
        .withColumn("edit_distance", F.levenshtein("sought", "known", MAX_EDITS))
        .where("edit_distance >= 0")
        .select(*group_cols, "sought", "known", "edit_distance")
        .distinct()
    )


def _build_signatures(
    df: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    alignments: Sequence[tuple[int, int]],
) -> DataFrame:
    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * known_length DIV {NUM_SEGMENTS})"

    def inline_sql(pairs: Sequence[tuple[int, int]]) -> str:
        return f"inline(array({', '.join(f'struct({a}, {b})' for a, b in pairs)}))"

    middle_start = offset_sql("first_spoiled + 1")
    prefix = f"left({text_col}, {offset_sql('first_spoiled')})"
    middle_length = f"{offset_sql('last_spoiled')} - {middle_start}"
    middle = f"substring({text_col}, {middle_start} + shift + 1, {middle_length})"
    suffix = f"substring({text_col}, {offset_sql('last_spoiled + 1')} + growth + 1)"
    excluded_segments = list(combinations(range(NUM_SEGMENTS), MAX_EDITS))
    return (
        df.select(*group_cols, text_col)
        .distinct()
        .selectExpr("*", f"{inline_sql(alignments)} AS (growth, shift)")
        .selectExpr("*", f"length({text_col}) - growth AS known_length")
        .where("known_length >= 0")
        .selectExpr(
            "*", f"{inline_sql(excluded_segments)} AS (first_spoiled, last_spoiled)"
        )
        .selectExpr(
            *group_cols,
            text_col,
            f"xxhash64(known_length, first_spoiled, last_spoiled, {prefix}, {middle}, {suffix})"
            " AS signature",
        )
    )
