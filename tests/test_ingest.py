"""Test ingestion of CSV files into landing tables. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace

import pytest

from careatlas.plans.intake.archiving import archive_delivery
from careatlas.plans.intake.audits import category_coverage
from careatlas.plans.warehouse.ingest import (
    Delivery,
    ingest,
    merge_release,
    read_landed,
)
from careatlas.session import setting
from careatlas.sources.delivery import inspect_release, scan_file
from careatlas.sources.tables import read_table
from careatlas.vocabulary import (
    KEY,
    MEASURE_VARIABLES,
    RELEASE,
    Release,
    Variable,
    release_name,
)
from tests.csv_files import write_delivery_from_archive, write_release
from tests.helpers import assert_matches_sql, assert_same_rows


def test_ingest_matches_reference_sql(spark, odd_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    reports = ingest(spark, write_delivery_from_archive(odd_dir, tmp_path), landing_dir)
    landed_releases = [report.release for report in reports if report.has_rows]
    assert_matches_sql(
        read_landed(spark, landing_dir, landed_releases), "landed_rows", odd_dir
    )
    assert [file.status for file in reports[-1].files] == ["no_key", "empty", "missing"]
    assert not (tmp_path / "landing" / "raw_2025_2026.parquet").exists()


def test_ingest_writes_matched_columns_and_receipt(spark, tmp_path):
    delivery = write_release(
        tmp_path,
        hp="NP_NPI_22, Fips_St_Cnty ,np_npi_23,cnty_name,NP_NPI_23\n"
        '1,01001,2,"Doña, ""Ana""",3\n\xa0\n',
        hf="fips_st_cnty,stgh_23\n",
        pop="fips_st_cnty,popn_est_21,medn_hhi_saipe_19\n1001, 900 ,5\n1003,.\n",
    )
    for _ in range(2):
        ingest(
            spark,
            delivery,
            str(tmp_path / "landing"),
            publish_dir=str(tmp_path / "bucket"),
        )

    for subdir in ("landing", "bucket"):
        landed_df = read_table(spark, str(tmp_path / subdir), "raw_2023_2024")
        assert landed_df.columns == [
            KEY,
            "cnty_name",
            "nurse_practitioners",
            "population",
            RELEASE,
        ]
        assert_same_rows(
            landed_df.collect(),
            [
                ("1001", 'Doña, "Ana"', 3.0, 900.0, "2023-2024"),
                ("1003", None, None, None, "2023-2024"),
            ],
        )
    receipt = json.loads(
        (tmp_path / "landing" / "receipts" / "2023_2024.json").read_text()
    )
    assert (receipt["row_count"], receipt["column_count"]) == (2, 5)
    file_stats = [(file["status"], file["data_lines"]) for file in receipt["files"]]
    assert file_stats == [("usable", 1), ("empty", 0), ("usable", 2)]
    assert "median_household_income" in receipt["files"][2]["unmatched"]


def test_wide_file_scan_projects_only_required_columns(spark, tmp_path, plans):
    header = ["fips_st_cnty", *(f"other_{n}_23" for n in range(1798)), "np_npi_23"]
    line = ",".join(map(str, range(1800)))
    delivery = write_release(tmp_path, hp=f"{','.join(header)}\r\n{line}\r\n")
    (file,) = inspect_release(
        spark, delivery.releases[0], delivery.input_dir, MEASURE_VARIABLES
    )
    scanned_df = scan_file(spark, file)
    (scan_plan,) = plans()
    assert (
        scan_plan.count("FileScan") == scan_plan.count("split(") == 1
        and "Exchange" not in scan_plan
    )
    assert scanned_df.columns == [KEY, "nurse_practitioners"]
    assert_same_rows(scanned_df.collect(), [("0", 1799.0)])


def test_supports_custom_variables_and_multiline_fields(spark, tmp_path):
    base_delivery = write_release(
        tmp_path, pop='fips_st_cnty,remarks,born_22,births_21\n7,"a\nb",4,5\n'
    )
    variables = [Variable("births", "pop", ("births", "born"))]
    delivery = Delivery(
        base_delivery.input_dir, base_delivery.releases, variables, multi_line=True
    )
    merged = merge_release(spark, delivery, delivery.releases[0])
    assert_same_rows(merged.rows.collect(), [("7", 4.0, "2023-2024")])


def test_keeps_rows_of_blank_cells_and_skips_blank_lines(spark, tmp_path):
    delivery = write_release(
        tmp_path, pop='fips_st_cnty,popn_est_23\n ,\n" "\n \t\n\xa0 \n\n'
    )
    merged_df = merge_release(spark, delivery, delivery.releases[0]).rows
    assert_same_rows(merged_df.collect(), [(None, None, "2023-2024")] * 2)


@pytest.mark.parametrize("multi_line", [False, True])
def test_ingests_all_non_blank_lines(spark, tmp_path, multi_line):
    header = "x_23,fips_st_cnty,popn_est_23,remarks"
    lines = [
        header,
        "\xa0,,,real remark",
        "\x1a",
        "#N/A,1001,900",
        " \xa0\t",
        "\xa0,,,",
        header,
    ]
    delivery = replace(
        write_release(tmp_path, pop="\n".join(lines)), multi_line=multi_line
    )
    rows = (
        merge_release(spark, delivery, delivery.releases[0])
        .rows.drop(RELEASE)
        .collect()
    )
    assert_same_rows(
        rows, [*[(None, None)] * 3, ("1001", 900.0), ("fips_st_cnty", None)]
    )

    archive_delivery(
        spark, delivery.releases, delivery.input_dir, str(tmp_path / "archive")
    )
    coverage = category_coverage(spark, str(tmp_path / "archive")).collect()
    assert sum(row.merged_rows for row in coverage) == len(rows)


def test_merge_cross_joins_rows_with_null_keys(spark, tmp_path, tiny_tasks):
    delivery = write_release(
        tmp_path,
        hp="fips_st_cnty,np_npi_23\n" + "".join(f",{n}\n" for n in range(40)),
        pop="fips_st_cnty,popn_est_23\n,1\n,2\n5,3\n",
    )
    merged_df = merge_release(spark, delivery, delivery.releases[0]).rows.drop(
        "release_year"
    )
    expected = [
        (None, float(n), float(population)) for n in range(40) for population in (1, 2)
    ]
    assert_same_rows(merged_df.collect(), [*expected, ("5", None, 3.0)])


def test_archiving_keeps_every_line_in_file_order(spark, tmp_path):
    lines = ["", "fips_st_cnty,x", *(f'{n},"é\xa0{n}"' for n in range(300)), " "]
    content = "\n".join(["fips_st_cnty,x", *lines, ""]).encode("latin-1")
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    files = {"hp": "plain.csv", "hf": "absent.csv", "pop": "packed.csv.gz"}
    release = Release("2023-2024", ["23"], files)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        archive = archive_delivery(
            spark, [release], str(tmp_path), str(tmp_path / "archive")
        )

    headers = dict(archive.files.select("category", "header_line").collect())
    assert headers == {"hp": "fips_st_cnty,x", "hf": None, "pop": "fips_st_cnty,x"}
    archived_rows = sorted(archive.lines.collect())
    assert len({row.line_id for row in archived_rows}) == len(archived_rows)
    expected = [(file_id, line) for file_id in (1, 3) for line in lines]
    assert [(row.file_id, row.line_text) for row in archived_rows] == expected


@pytest.mark.parametrize("label", ["", "../2023", "2023/2024"])
def test_release_name_prevents_path_traversal(label):
    with pytest.raises(ValueError, match="cannot name a table"):
        release_name(label)
