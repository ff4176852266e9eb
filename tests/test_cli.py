"""End-to-end CLI tests, from CSV ingestion to reporting."""

from __future__ import annotations

import shlex
import shutil
from pathlib import Path

import pytest

from careatlas.cli import main
from careatlas.jobs import JOBS
from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.warehouse.fact import FACT_COLUMNS, RATIO, read_fact
from careatlas.sources.tables import SCHEMAS, read_table, write_table
from careatlas.vocabulary import default_year_suffixes
from tests.helpers import assert_matches_sql

EXAMPLES = Path(__file__).parents[1] / "examples"
POPULATION = {"2022-2023": 800, "2023-2024": 900, "2024-2025": 950}


@pytest.fixture
def careatlas(spark, tmp_path):
    """Write sample CSV files and return a CLI runner that expands placeholders.

    ``@name`` expands to a directory under ``tmp_path``, ``DELIVERY`` to the CSV input
    options and ``VARIABLES`` to the variable config option.
    """
    for release, population in POPULATION.items():
        (tmp_path / release).mkdir()
        csv_text = f"fips_st_cnty,popn_est_{release[2:4]}\n01001,{population}\n"
        (tmp_path / release / "population.csv").write_text(csv_text)
    placeholders = {
        "DELIVERY": [
            "--releases",
            str(EXAMPLES / "releases.json"),
            "--input",
            str(tmp_path),
        ],
        "VARIABLES": ["--variables", str(EXAMPLES / "variables.json")],
    }

    def expand_token(token):
        return (
            [str(tmp_path / token[1:])]
            if token.startswith("@")
            else placeholders.get(token, [token])
        )

    return lambda command: main(
        [arg for token in shlex.split(command) for arg in expand_token(token)]
    )


def test_jobs_command_prints_one_line_per_job(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)


def test_default_year_suffixes_prefer_release_year_then_nearest():
    assert default_year_suffixes("2023-2024") == ["23", "22", "24", "21"]
    assert default_year_suffixes("2000-2001") == ["00", "99", "01", "98"]


def test_refresh_archive_and_report(spark, careatlas, tmp_path):
    careatlas(
        "refresh DELIVERY VARIABLES --landing @landing --warehouse @tables --run-id a"
    )
    careatlas("archive DELIVERY --output @tables")
    careatlas("run county_access_trend --data @tables --output @reports")
    careatlas("run file_intake_report --data @tables --output @reports")

    reports_dir = str(tmp_path / "reports")
    trend_df = read_table(spark, reports_dir, "county_access_trend")
    changes = dict(trend_df.select("release_year", "population_change").collect())
    assert changes == {"2022-2023": None, "2023-2024": 100, "2024-2025": 50}
    status_counts_df = (
        read_table(spark, reports_dir, "file_intake_report").groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {"usable": 3, "missing": 6}


def test_fact_table_is_consistent_across_load_modes_and_queryable(
    spark, careatlas, tmp_path, capsys
):
    lookup_df = create_small_dataframe(
        spark, [("01001", "Elm", "01", "050")], SCHEMAS["fips_codes_all"]
    )
    write_table(lookup_df, str(tmp_path / "tables"), "fips_codes_all")
    careatlas("rebuild DELIVERY --data @tables --output @reloaded")
    (tmp_path / "2023-2024" / "professions.csv").write_text(
        "fips_st_cnty,np_npi_22\n1001,9\n"
    )
    careatlas("reload 2023-2024 DELIVERY --data @tables --output @reloaded")

    careatlas("ingest DELIVERY --landing @landing --publish @bucket")
    careatlas(f"load {' '.join(POPULATION)} --landing @bucket --warehouse @tables")
    careatlas("run fact_primary_care --data @tables --output @built")
    careatlas("follow fact --inbox @landing --data @tables --output @streamed")

    with pytest.raises(ValueError, match="is not streamed"):
        careatlas("follow fact --inbox @landing --data @tables --output @built")
    with pytest.raises(ValueError, match="is streamed"):
        careatlas("reload 2023-2024 DELIVERY --data @tables --output @streamed")

    for mart in ("reloaded", "built", "streamed"):
        fact_df = read_fact(spark, str(tmp_path / mart)).select(
            "county_name", "population", RATIO
        )
        assert sorted(fact_df.collect()) == [
            ("Elm", 800, 0),
            ("Elm", 900, 100),
            ("Elm", 950, 0),
        ]

    query = """SELECT sum(s.population + f.population)
               FROM staged_releases s JOIN fact_primary_care f USING (release_year)"""
    careatlas(f"sql '{query}' --tables @tables @built")
    assert str(2 * sum(POPULATION.values())) in capsys.readouterr().out
    assert tuple(spark.table("fact_primary_care").columns) == FACT_COLUMNS


def test_publish_register_and_list_superseded_versions(
    spark, careatlas, odd_dir, tmp_path, capsys
):
    careatlas(f"publish --data {odd_dir} --output @mart")
    careatlas(f"register --schema by_command --data {odd_dir} --warehouse @mart")
    capsys.readouterr()
    careatlas("superseded --tables @mart")
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "fact_primary_care.parquet/versions/" in superseded_path
    assert (
        spark.table("by_command.fact").count()
        == spark.read.parquet(superseded_path).count()
        > 0
    )

    write_table(
        create_small_dataframe(spark, [], "fips_st_cnty STRING"),
        str(tmp_path / "bad"),
        "raw_1",
    )
    shutil.copy(f"{odd_dir}/fips_codes_all.parquet", tmp_path / "bad")
    with pytest.raises(SystemExit, match="refused"):
        careatlas("publish --data @bad --output @mart")


def test_rebuild_fails_on_missing_input_directory(careatlas, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the listed files"):
        careatlas(f"rebuild DELIVERY --input @mistyped --data {odd_dir} --output @mart")
    assert not (tmp_path / "mart").exists()


@pytest.mark.parametrize(
    "stream", ["county-rows", "current-figures", "daily-revisions"]
)
def test_streaming_table_is_queryable_by_name(
    spark, careatlas, odd_dir, tmp_path, stream
):
    source = "csv_lines" if stream == "county-rows" else "measure_revisions"
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_dir}/{source}.parquet", tmp_path / "inbox")
    table = stream.replace("-", "_")
    careatlas(f"follow {stream} --inbox @inbox --data {odd_dir} --output @kept")
    careatlas(f"sql 'SELECT count(*) FROM {table}' --tables @kept")
    assert_matches_sql(spark.table(table), table, odd_dir)
