"""Tests that the long-format series uses bounded task sizes and a write-efficient row order."""

from __future__ import annotations

from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.intake import series
from careatlas.session import ROWS_PER_TASK, setting
from careatlas.sources.archive import LineArchive, explode_all_cells, line_numbers
from careatlas.sources.tables import SCHEMAS, write_table

COUNTIES, YEARS = 600, (20, 21, 22)
COLUMN_NAMES = [f"v{n}_{year}" for n in range(6) for year in YEARS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("series"))
    files = [
        (1, "2023", "hp", "hp.csv", ["22"], ",".join(["fips_st_cnty", *COLUMN_NAMES]))
    ]
    cells = ",".join(map(str, range(len(COLUMN_NAMES))))
    lines = [(key, 1, f"{key},{cells}") for key in range(COUNTIES)]
    for name, rows in (("release_files", files), ("csv_lines", lines)):
        write_table(create_small_dataframe(spark, rows, SCHEMAS[name]), path, name)
    return path


def test_unpivoted_rows_are_contiguous_by_county_and_year(spark, folder):
    rows = series.get_latest_values(LineArchive.read(spark, folder)).collect()
    groups = list(groupby((row.county_fips_code, row.data_year) for row in rows))
    assert len(groups) == COUNTIES * len(YEARS)


def test_series_write_respects_rows_per_task_limit(spark, folder):
    # A high openCostInBytes keeps Spark from packing these tiny files into one task.
    with setting(spark, ROWS_PER_TASK, 60), setting(
        spark, "spark.sql.files.openCostInBytes", "1g"
    ):
        series_df = series.variable_time_series(spark, folder)
    counties_per_file_df = series_df.groupBy(F.input_file_name()).agg(
        F.count_distinct("county_fips_code")
    )
    assert max(county_count for _, county_count in counties_per_file_df.collect()) <= 60

    assert series_df.count() == COUNTIES * len(COLUMN_NAMES)
    predicate = "category = 'hp' AND base_name = 'v1' AND source_release = '2023' AND data_year = 2021"
    expected = [
        (f"{key:05}", "hp", "v1", 2021, 4.0, "2023", 1) for key in range(COUNTIES)
    ]
    assert sorted(series_df.where(predicate).collect()) == expected


def test_batch_numeric_parsing_matches_per_cell_parsing(spark):
    # Synthetic cell values, mostly deliberate edge cases.
    cells = [
        "",
        ".",
        "0",
        "-0",
        "+7",
        "+-7",
        "5.",
        ".5",
        "5.e1",
        "7E-2",
        "7e",
        "7d",
        "nan",
        "inf",
    ]
    cells += [
        "1e999",
        "1e-999",
        "4.9e-324",
        "9007199254740993",
        "9" * 400,
        "0x1",
        "\xb2",
        "<11",
    ]
    cells += [
        " 3\t",
        "\xa04\x85",
        "1 2",
        '""',
        '" 8 "',
        '"12,345"',
        '"1,2,3"',
        '"""5"""',
        ' "5"',
    ]
    lines = [(f"{a},{b}",) for a, b in product(cells, cells)]
    parsed_df = create_small_dataframe(spark, lines, "line_text STRING").withColumn(
        "numbers", line_numbers("line_text")
    )
    for row in explode_all_cells(parsed_df).collect():
        assert len(row.numbers) == 2
        assert repr(row.numbers[row.position - 1]) == repr(row.value), row
