"""Tests that the side tables written alongside job results account for every row."""

from __future__ import annotations

from careatlas.plans.intake.extracts import extract_chosen_variables
from careatlas.plans.intake.quarantine import quarantine_bad_lines
from careatlas.plans.quality.fact_checks import fact_quality_checks
from careatlas.plans.quality.reissues import reissue_diff
from careatlas.plans.warehouse.panel import county_panel
from careatlas.sources.tables import read_table
from careatlas.vocabulary import Variable
from tests.helpers import assert_same_rows, run_reference_sql


def test_every_data_line_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    quarantined = quarantine_bad_lines(spark, odd_dir, str(tmp_path)).collect()
    accepted = spark.read.parquet(
        f"{tmp_path}/checked_lines.parquet/outcome=accepted"
    ).collect()
    expected_line_ids = run_reference_sql("data_lines", odd_dir)["line_id"].to_pylist()
    assert sorted(row.line_id for row in quarantined + accepted) == sorted(
        expected_line_ids
    )
    assert len({(row.file_id, row.fips_st_cnty) for row in accepted}) == len(accepted)


def test_rows_without_county_code_are_quarantined(spark, odd_dir, tmp_path):
    county_panel(spark, odd_dir, str(tmp_path))
    keys = run_reference_sql("raw_rows", odd_dir)["fips_st_cnty"].to_pylist()
    quarantined_df = read_table(spark, str(tmp_path), "rows_without_county").select(
        "fips_st_cnty"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [(key,) for key in keys if not 0 < len(key or "") <= 5],
    )


def test_failure_table_matches_quality_check_counts(spark, odd_dir, tmp_path):
    summary_df = fact_quality_checks(spark, odd_dir, str(tmp_path)).where(
        "failing_rows > 0"
    )
    failures_df = read_table(spark, str(tmp_path), "fact_check_failures")
    failure_counts_df = failures_df.groupBy("release_year", "check_name").count()
    assert_same_rows(
        failure_counts_df.collect(), summary_df.drop("total_rows").collect()
    )


def test_reissue_diff_records_every_change(spark, odd_dir, tmp_path):
    summary = reissue_diff(spark, odd_dir, str(tmp_path)).collect()
    changes_df = read_table(spark, str(tmp_path), "reissue_changes")
    assert changes_df.count() == sum(
        row.changed + row.only_new + row.only_old for row in summary
    )


def test_variable_missing_from_all_releases_is_logged_and_null(spark, odd_dir, caplog):
    variables = [Variable("midwives", "hp", ("cnm",))]
    result_df = extract_chosen_variables(spark, odd_dir, variables=variables)
    assert (
        result_df.where("midwives IS NULL").count()
        == run_reference_sql("landed_rows", odd_dir).num_rows
    )
    assert "2023-2024 has no column for midwives" in caplog.text
