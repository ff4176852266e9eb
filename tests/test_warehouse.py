"""Tests for loading, staging, the fact table and the restartable flows."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.warehouse import ingest
from careatlas.plans.warehouse.areas import read_lookup
from careatlas.plans.warehouse.fact import fact_primary_care, read_fact
from careatlas.plans.warehouse.flows import (
    rebuild_fact,
    refresh_warehouse,
    reload_release,
)
from careatlas.plans.warehouse.load import load_release
from careatlas.plans.warehouse.staging import (
    STAGING_VIEW,
    cast_decimals_to_doubles,
    stage_releases,
)
from careatlas.sources.tables import write_table
from careatlas.sources.versions import PublishedTable
from careatlas.vocabulary import MEASURES
from tests.csv_files import write_delivery_from_archive, write_release
from tests.helpers import assert_matches_sql, physical_plan


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def get_published_dir(spark, table_path):
    (published_dir,) = PublishedTable(spark, str(table_path)).folders()
    return Path(published_dir)


def test_load_overwrites_existing_schema_and_preserves_rows_and_types(
    spark, odd_dir, tmp_path
):
    write_table(
        create_small_dataframe(spark, [(1,)], "earlier INT"),
        str(tmp_path),
        "raw_2024_2025",
    )
    load_release(spark, "2024-2025", odd_dir, str(tmp_path))
    name = "raw_2024_2025.parquet"
    paths = [f"{odd_dir}/{name}", get_published_dir(spark, tmp_path / name)]
    landed_pdf, loaded_pdf = (
        pd.read_parquet(path, dtype_backend="pyarrow") for path in paths
    )
    assert landed_pdf.dtypes.equals(loaded_pdf.dtypes)
    expected, actual = (
        sorted(map(repr, pdf.to_numpy().tolist())) for pdf in (landed_pdf, loaded_pdf)
    )
    assert expected == actual


def test_corrupt_release_leaves_existing_table_intact(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    write_table(spark.range(10), str(landing_dir), "raw_2024_2025")
    load_release(spark, "2024-2025", str(landing_dir), str(warehouse_dir))
    initial_mtimes = get_data_file_mtimes(warehouse_dir)
    # Add a corrupt part file, named so that the schema is still inferred from a valid one.
    (landing_dir / "raw_2024_2025.parquet" / "part-99999.parquet").write_text(
        "cut off in transit"
    )
    with pytest.raises(Py4JJavaError):
        load_release(spark, "2024-2025", str(landing_dir), str(warehouse_dir))
    with pytest.raises(ValueError, match="landing folder"):
        load_release(spark, "2024-2025", str(warehouse_dir), warehouse_dir.as_uri())
    assert get_data_file_mtimes(warehouse_dir) == initial_mtimes


def test_staging_view_uses_decimals_and_pushes_down_filters(spark, odd_dir, capsys):
    stage_releases(spark, odd_dir)
    staging_df = spark.table(STAGING_VIEW)
    assert spark.catalog.getTable(STAGING_VIEW).isTemporary
    assert {dict(staging_df.dtypes)[measure] for measure in MEASURES} == {
        "decimal(26,9)"
    }
    plan = physical_plan(
        staging_df.where("fips_st_cnty = '1001'").select("fqhcs"), capsys
    )
    assert plan.count("EqualTo(fips_st_cnty,1001)") == 3
    assert plan.count("ReadSchema: struct<fips_st_cnty:string,fqhcs:double>") == 3


def test_reading_one_release_prunes_other_partitions(spark, odd_dir, tmp_path, capsys):
    fact_df = fact_primary_care(spark, odd_dir, str(tmp_path))
    latest_df = fact_df.where("release_year = '2024-2025'")
    expected_count = latest_df.where("fips_st_cnty IN ('1004', '01004')").count()
    table_dir = get_published_dir(spark, tmp_path / "fact_primary_care.parquet")
    other_release_files = get_data_file_mtimes(table_dir / "release_year=2022-2023")
    assert other_release_files
    for path in other_release_files:
        path.write_text("made unreadable for the test")
    county_df = read_fact(spark, str(tmp_path), "2024-2025", ["1004"])
    assert county_df.count() == expected_count > 0
    assert "PushedFilters: [In(fips_st_cnty, [01004,1004])]" in physical_plan(
        county_df, capsys
    )


def test_fact_files_have_sorted_non_overlapping_key_ranges(
    spark, odd_dir, tmp_path, tiny_tasks
):
    fact_primary_care(spark, odd_dir, str(tmp_path))
    table_dir = get_published_dir(spark, tmp_path / "fact_primary_care.parquet")
    paths = get_data_file_mtimes(table_dir / "release_year=2023-2024")
    keys_per_file = sorted(
        list(pd.read_parquet(path).fips_st_cnty.dropna()) for path in paths
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and keys == sorted(keys)


def test_rebuild_overwrites_entire_fact_table(spark, odd_dir, tmp_path):
    mart_dir = str(tmp_path / "mart")
    lookup_df = read_lookup(spark, odd_dir)
    rebuild_fact(
        spark,
        write_release(tmp_path, "1999-2000", hp="fips_st_cnty\n1\n"),
        lookup_df,
        mart_dir,
    )
    fact_df = rebuild_fact(
        spark, write_delivery_from_archive(odd_dir, tmp_path), lookup_df, mart_dir
    )
    assert_matches_sql(cast_decimals_to_doubles(fact_df), "fact_from_files", odd_dir)


def test_reload_rewrites_only_target_release_partition(spark, odd_dir, tmp_path):
    mart_dir = tmp_path / "mart"
    lookup_df = read_lookup(spark, odd_dir)
    fact_primary_care(spark, odd_dir, str(mart_dir))
    initial_mtimes = get_data_file_mtimes(mart_dir)

    reload_release(
        spark,
        write_release(tmp_path, hp="no key\n1\n"),
        "2023-2024",
        lookup_df,
        str(mart_dir),
    )
    assert get_data_file_mtimes(mart_dir) == initial_mtimes

    for _ in range(2):
        reload_release(
            spark,
            write_delivery_from_archive(odd_dir, tmp_path),
            "2023-2024",
            lookup_df,
            str(mart_dir),
        )
    retained_mtimes = {
        path: mtime
        for path, mtime in initial_mtimes.items()
        if "2023-2024" not in path.parent.name
    }
    active_files = {
        Path(urlparse(uri).path) for uri in read_fact(spark, str(mart_dir)).inputFiles()
    }
    assert {
        (path, get_data_file_mtimes(mart_dir)[path]) for path in active_files
    } & initial_mtimes.items() == retained_mtimes.items()
    superseded_dirs = PublishedTable(
        spark, str(mart_dir / "fact_primary_care.parquet")
    ).superseded()
    assert {
        p for d in superseded_dirs for p in get_data_file_mtimes(Path(d))
    } == get_data_file_mtimes(mart_dir).keys() - active_files
    fact_df = cast_decimals_to_doubles(read_fact(spark, str(mart_dir)))
    assert_matches_sql(fact_df, "fact_after_reissue", odd_dir)


def test_interrupted_refresh_resumes_without_loading_partial_release(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    args = (
        spark,
        write_delivery_from_archive(odd_dir, tmp_path),
        str(landing_dir),
        str(warehouse_dir),
        "january",
    )

    def interrupt(report):
        raise InterruptedError(report.release)

    with pytest.raises(InterruptedError, match="2021-2022"):
        refresh_warehouse(*args, on_landed=interrupt, releases_at_once=1)
    assert not warehouse_dir.exists()
    first_release_mtimes = get_data_file_mtimes(landing_dir)
    # Simulate the partial output of a run interrupted during the second release.
    write_table(spark.range(3), str(landing_dir), "raw_2022_2023")
    (landing_dir / "receipts" / "2022_2023.json").write_text('{"run_id": "janu')

    assert_matches_sql(refresh_warehouse(*args), "refresh_summary", odd_dir)
    assert first_release_mtimes.items() <= get_data_file_mtimes(landing_dir).items()


def test_resumed_run_reingests_table_corrupted_by_another_run(
    spark, tmp_path, monkeypatch
):
    delivery = write_release(tmp_path, pop="fips_st_cnty\n1\n2\n")
    args = (spark, delivery, str(tmp_path / "landing"), str(tmp_path / "warehouse"))
    refresh_warehouse(*args, "january")

    def write_partial_and_crash(df, output_dir, table_name):
        write_table(df.limit(1), output_dir, table_name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "write_table", write_partial_and_crash)
        refresh_warehouse(*args, "february")
    assert refresh_warehouse(*args, "january").first().row_count == 2
