"""The rebuild merges the files once and produces the same fact table as a step-by-step build.

The malformed keys and numbers are synthetic test data.
"""

from __future__ import annotations

import pandas as pd
import pytest

from careatlas.functions.keys import padded_key
from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.warehouse import ingest
from careatlas.plans.warehouse.fact import build_fact
from careatlas.plans.warehouse.flows import rebuild_fact
from careatlas.plans.warehouse.staging import union_releases
from careatlas.session import ROWS_PER_TASK, setting
from careatlas.sources.delivery import scan_file
from careatlas.sources.tables import SCHEMAS
from careatlas.vocabulary import KEY
from tests.csv_files import write_release
from tests.helpers import assert_same_rows, with_read_counter

AREAS = [
    ("01001", "Ash", "01", "050"),
    ("01001", "Ash County", "01", "050"),
    ("01003", "Birch Town", "01", "061"),
    ("12345", "Cedar", "12", "050"),
    (None, "Nowhere", None, "050"),
]


@pytest.fixture
def lookup(spark):
    return create_small_dataframe(spark, AREAS, SCHEMAS["fips_codes_all"])


def make_population_csv(keys):
    return "fips_st_cnty,popn_est_23\n" + "".join(f"{key},900\n" for key in keys)


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_rebuild_matches_stepwise_build_on_malformed_lines(
    spark, lookup, tmp_path, tiny_tasks, rows_per_task
):
    delivery = write_release(
        tmp_path,
        hp="fips_st_cnty,np_npi_23\n1001,0.1234567895\n01001,1e17\n,3\n,4\n123456,-2\n\nx,.\n",
        hf="fips_st_cnty,stgh_23\n",
        pop="fips_st_cnty,popn_est_23\n1001,7\n1001,7\n,0\n1003,\n123456,3\n",
    )
    with setting(spark, ROWS_PER_TASK, rows_per_task):
        fact = rebuild_fact(spark, delivery, lookup, str(tmp_path / "mart"))
    merged = ingest.merge_release(spark, delivery, delivery.releases[0])
    expected = build_fact(union_releases([merged.rows]), lookup)
    assert fact.dtypes == expected.dtypes and fact.count() == 13
    assert_same_rows(fact.collect(), expected.collect())


def test_empty_delivery_produces_empty_fact(spark, lookup, tmp_path, tiny_tasks):
    delivery = write_release(tmp_path, hp="no key\n1\n", pop=make_population_csv([]))
    assert rebuild_fact(spark, delivery, lookup, str(tmp_path / "mart")).isEmpty()


def test_merge_and_lookup_are_computed_once(
    spark, lookup, tmp_path, tiny_tasks, monkeypatch
):
    line_reads = []

    def scan_with_read_counter(*args):
        lines, reads = with_read_counter(scan_file(*args))
        line_reads.append(reads)
        return lines

    monkeypatch.setattr(ingest, "scan_file", scan_with_read_counter)
    tracked_lookup, lookup_reads = with_read_counter(lookup)
    delivery = write_release(
        tmp_path, hp="fips_st_cnty\n1001\n", pop=make_population_csv([1001])
    )
    rebuild_fact(spark, delivery, tracked_lookup, str(tmp_path / "mart"))
    # Each line is read twice: once for the key counts and once for the merge.
    assert [reads.value for reads in line_reads] == [2, 2]
    assert lookup_reads.value == len(AREAS)


def test_keys_truncated_to_same_county_are_salted(
    spark, lookup, tmp_path, tiny_tasks, plans
):
    delivery = write_release(
        tmp_path, pop=make_population_csv(f"12345{n}" for n in range(40))
    )
    merged = ingest.merge_release(
        spark, delivery, delivery.releases[0], padded_key(KEY)
    )
    fact = rebuild_fact(spark, delivery, lookup, str(tmp_path / "mart"))
    assert fact.where("county_name = 'Cedar'").count() == merged.most_per_key == 40
    assert "_cell" in plans()[-1]


def test_rows_are_range_partitioned_before_decimal_cast(
    spark, lookup, tmp_path, tiny_tasks, plans
):
    delivery = write_release(tmp_path, pop=make_population_csv(range(200, 0, -1)))
    rebuild_fact(spark, delivery, lookup, str(tmp_path / "mart"))
    after_shuffle, before_shuffle = plans()[-1].split("Exchange rangepartitioning")
    assert "decimal" in after_shuffle and "decimal" not in before_shuffle

    paths = (tmp_path / "mart").rglob("part-*.parquet")
    keys_per_file = sorted(list(pd.read_parquet(path)[KEY]) for path in paths)
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and keys == sorted(map(str, range(1, 201)))
