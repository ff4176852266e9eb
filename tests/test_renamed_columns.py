"""Hundreds of renamed low-cardinality columns are matched exactly, without per-county row expansion."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.intake import renames
from careatlas.session import ROWS_PER_TASK, setting
from careatlas.sources.archive import LineArchive
from careatlas.sources.tables import SCHEMAS

COUNTIES, COLUMNS = 200, 300


def test_matches_many_renamed_low_cardinality_columns(spark, monkeypatch):
    rng = np.random.default_rng(0)
    distributions = rng.dirichlet([0.7] * 4, COLUMNS)
    old = np.array(
        [rng.choice(4, COUNTIES, p=probabilities) for probabilities in distributions]
    ).T
    # -1 stands for a missing cell.
    new = np.where(rng.random(old.shape) < 0.2, rng.integers(-1, 4, old.shape), old)

    files, lines = [], []
    for file_id, (stem, values) in enumerate((("old", old), ("new", new))):
        header = ",".join(["fips_st_cnty", *(f"{stem}{n}_20" for n in range(COLUMNS))])
        files.append((file_id, f"202{file_id}", "hp", stem, ["20"], header))
        csv_lines = [
            ",".join(map(str, [key, *row])) for key, row in enumerate(values.tolist())
        ]
        lines += [(file_id, line.replace("-1", ".")) for line in csv_lines]
    archive = LineArchive(
        create_small_dataframe(spark, files, SCHEMAS["release_files"]),
        create_small_dataframe(
            spark, [(n, *line) for n, line in enumerate(lines)], SCHEMAS["csv_lines"]
        ),
    )

    a, b = old[:, :, None], new[:, None, :]
    is_comparable = (b >= 0) & ((a != 0) | (b != 0))
    num_compared = is_comparable.sum(axis=0)
    num_matching = (is_comparable & (a == b)).sum(axis=0)
    expected = [
        (
            "hp",
            "2021",
            f"old{i}_20",
            f"new{j}_20",
            num_compared[i, j],
            num_matching[i, j],
        )
        for i, j in np.argwhere(
            (num_compared >= 10) & (100 * num_matching >= 70 * num_compared)
        )
    ]

    candidate_counts = []
    original_counted = renames._counted

    def spy(counties, candidates):
        candidate_counts.append(candidates.count())
        return original_counted(counties, candidates)

    monkeypatch.setattr(renames, "_counted", spy)
    with setting(spark, ROWS_PER_TASK, 1000):
        actual = renames.match_renamed_columns(archive).collect()
    assert len(expected) > COLUMNS / 2 and sorted(actual) == sorted(expected)
    assert 1000 * renames.CANDIDATES_PER_ROW < candidate_counts[0] < COLUMNS**2 / 4


def test_keeps_last_line_per_key_with_bounded_task_size(spark):
    files = [
        (n, f"202{n}", "hp", str(n), ["20"], f"fips_st_cnty,a{n},b{n},c{n}")
        for n in (0, 1)
    ]
    lines = [(0, "7,stale,stale,stale")] * 300
    lines += [(0, f'{key}," x,""{key}""",,\t{key} ') for key in range(1000)]
    lines += [(1, f'0{key},"x,""{key}"""') for key in range(1000)]
    archive = LineArchive(
        create_small_dataframe(spark, files, SCHEMAS["release_files"]),
        create_small_dataframe(
            spark, [(n, *line) for n, line in enumerate(lines)], SCHEMAS["csv_lines"]
        ),
    )
    with setting(spark, ROWS_PER_TASK, 100):
        counties = renames._join_paired_file_values(
            archive, renames._find_unmatched_columns(archive)
        )

    expected = [
        ("hp", "2021", str(key), [f'x,"{key}"', "", str(key)], [f'x,"{key}"', "", ""])
        for key in range(1000)
    ]
    task_row_counts = counties.groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in task_row_counts) <= 100
    assert sorted(counties.collect()) == sorted(expected)
