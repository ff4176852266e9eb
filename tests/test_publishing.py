"""Published tables survive failed writes, and clients can query the warehouse by catalog name."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.warehouse.catalog import Warehouse
from careatlas.plans.warehouse.fact import FACT_TABLE, TOTAL, read_fact
from careatlas.plans.warehouse.flows import rebuild_fact, reload_release
from careatlas.plans.warehouse.publishing import publish_fact
from careatlas.sources.tables import (
    SCHEMAS,
    publish_table,
    read_table,
    table_path,
    write_table,
)
from careatlas.sources.versions import PublishedTable
from careatlas.vocabulary import MEASURE_VARIABLES, MEASURES
from tests.csv_files import write_release


def release(spark, release_year, num_rows):
    """Build a raw release DataFrame with every measure set to 1."""
    measures = [f"1D AS {name}" for name in MEASURES]
    return spark.range(num_rows).selectExpr(
        "string(id) AS fips_st_cnty", *measures, f"'{release_year}' AS release_year"
    )


def inject_read_failure(df):
    """Add a simulated failure that is raised only when the row with key "7" is evaluated."""
    fault = F.when(F.col("fips_st_cnty") == "7", F.raise_error("the disk has failed"))
    return df.withColumn("fqhcs", fault.otherwise(F.col("fqhcs")))


@pytest.fixture
def lookup(spark):
    return create_small_dataframe(
        spark, [("00001", "Elm", "01", "050")], SCHEMAS["fips_codes_all"]
    )


def test_publish_is_atomic_for_readers(spark, lookup, tmp_path):
    mart_dir, observed_counts = str(tmp_path), []
    first = release(spark, "2022-2023", 3)
    second = release(spark, "2023-2024", 9)
    assert publish_fact([first], lookup, mart_dir) == ("published", None)
    snapshot_df = read_fact(spark, mart_dir)

    for invalid_df, outcome, reason in (
        (inject_read_failure(second), "failed", "the disk has failed"),
        (second.where("false"), "refused", "no row"),
        (second.drop("psychiatrists"), "refused", "psychiatrists"),
    ):
        attempt = publish_fact([invalid_df], lookup, mart_dir)
        assert attempt.outcome == outcome and reason in attempt.reason
        assert read_fact(spark, mart_dir).count() == 3

    def record_counts(written_df):
        observed_counts.append((written_df.count(), read_fact(spark, mart_dir).count()))

    assert (
        publish_fact([second], lookup, mart_dir, on_written=record_counts).outcome
        == "published"
    )
    assert observed_counts == [(9, 3)] and (
        snapshot_df.count(),
        read_fact(spark, mart_dir).count(),
    ) == (3, 9)
    (previous_version,) = PublishedTable(
        spark, table_path(mart_dir, FACT_TABLE)
    ).superseded()
    assert all(previous_version in path for path in snapshot_df.inputFiles())


def test_rebuild_rejects_empty_fact_or_missing_measure(spark, lookup, tmp_path):
    mart_dir = str(tmp_path / "mart")
    population_csv = "fips_st_cnty,popn_est_23\n1,900\n"
    valid_delivery = write_release(
        tmp_path, hp="fips_st_cnty,np_npi_23\n1,9\n", pop=population_csv
    )
    rebuild_fact(spark, valid_delivery, lookup, mart_dir)

    partial_delivery = replace(valid_delivery, variables=MEASURE_VARIABLES[6:])
    for delivery, reason in (
        (partial_delivery, "needs variables for primary_care_mds"),
        (write_release(tmp_path, "2024-2025", hp="no key\n1\n"), "no rows"),
        (
            write_release(tmp_path, "2025-2026", pop=population_csv),
            "would lose nurse_practitioners",
        ),
    ):
        with pytest.raises(ValueError, match=reason):
            rebuild_fact(spark, delivery, lookup, mart_dir)
    with pytest.raises(ValueError, match="needs variables"):
        reload_release(spark, partial_delivery, "2023-2024", lookup, mart_dir)
    assert read_fact(spark, mart_dir).select(TOTAL).collect() == [(9,)]


def test_failed_write_leaves_unversioned_table_readable(spark, tmp_path):
    write_table(release(spark, "1", 3), str(tmp_path), "landed")
    with pytest.raises(PySparkException, match="the disk has failed"):
        write_table(
            inject_read_failure(release(spark, "1", 9)), str(tmp_path), "landed"
        )
    assert read_table(spark, str(tmp_path), "landed").count() == 3


def test_first_publish_of_unversioned_table_preserves_other_partitions(spark, tmp_path):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "part STRING, value INT")

    base_dir = str(tmp_path / "odd [name]")
    write_table(make_df(("a b", 1), (None, 1), ("c", 1)), base_dir, "table", ["part"])
    publish_table(
        make_df(("c", 2)), base_dir, "table", ["part"], keep_other_partitions=True
    )
    stored = read_table(spark, base_dir, "table").select("part", "value")
    assert sorted(stored.collect(), key=str) == [("a b", 1), ("c", 2), (None, 1)]


def test_catalog_names_resolve_after_reloads_failures_and_schema_changes(
    spark, lookup, tmp_path, plans
):
    warehouse = Warehouse(spark, "lasting", str(tmp_path / "ware house"))

    def get_row_counts():
        client = spark.newSession()
        return [
            client.table(f"lasting.{name}").count()
            for name in ("raw_1", "staging", "fact")
        ]

    for _ in range(2):
        warehouse.register({"raw_1": release(spark, "1", 2)}, lookup)
    assert get_row_counts() == [2, 2, 2]
    warehouse.reload("raw_1", release(spark, "1", 5))
    assert get_row_counts() == [5, 5, 2] and spark.table("lasting.staging").count() == 5
    with pytest.raises(PySparkException, match="the disk has failed"):
        warehouse.reload("raw_1", inject_read_failure(release(spark, "1", 9)))
    assert get_row_counts() == [5, 5, 2]

    warehouse.reload("raw_1", release(spark, "1", 4).drop("fqhcs"))
    warehouse.reload("raw_2", release(spark, "2", 3))
    warehouse.rebuild_fact()
    assert get_row_counts() == [4, 7, 7]
    release_df = spark.newSession().table("lasting.fact").where("release_year = '2'")
    assert release_df.count() == 3
    assert "PartitionFilters: [isnotnull(release_year" in plans(release_df)[-1]
