"""Tests for upserts and for merging revisions in any order."""

from __future__ import annotations

from pyspark.sql.types import StructType

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.revisions.feed import (
    QUARANTINE_TABLE,
    split_by_arrival_time,
    read_revisions,
    filter_valid_revisions,
)
from careatlas.plans.revisions.merge import RevisedPanel, merge_revisions
from careatlas.plans.warehouse.areas import read_lookup
from careatlas.plans.warehouse.panel import read_panel
from careatlas.sources.tables import read_table
from careatlas.sources.upserts import UpsertTable
from tests.helpers import assert_matches_sql

SCHEMA = "key STRING, value INT"


def test_upsert_handles_replays_compaction_and_incomplete_writes(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], buckets=1, max_folders=2)
    assert table.read().isEmpty()
    batches = [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3}, {}, {"b": 5}]
    expected = {}
    for version, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(create_small_dataframe(spark, batch.items(), SCHEMA), version)
        assert dict(table.read(before=version).collect()) == expected
        expected |= batch
    next_version = table.next_version()
    incomplete_dir = tmp_path / f"version={next_version}" / "bucket=0"
    create_small_dataframe(spark, [("a", 99)], SCHEMA).write.parquet(
        str(incomplete_dir)
    )

    assert (table.next_version(), table.last_batch()) == (next_version, 4)
    assert (
        table.read().count() == len(expected)
        and dict(table.read().collect()) == expected
    )
    assert len(table.read().inputFiles()) <= 2
    assert not any((tmp_path / f"version={version}").exists() for version in range(5))
    assert str(incomplete_dir) in table.superseded()


def test_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    schema = "county STRING, release STRING, value INT"
    layout = {"partition_by": ["release"], "buckets": 4, "max_folders": 2}
    table = UpsertTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        ["county", "release"],
        **layout,
    )
    table.replace(
        create_small_dataframe(
            spark, [(str(n), r, 0) for n in range(40) for r in "ab"], schema
        )
    )
    initial_files = set(table.read().inputFiles())
    for value in range(1, 4):
        batch_df = create_small_dataframe(spark, [("7", "a", value)], schema)
        affected_df = table.read(touched_by=batch_df)
        assert affected_df.collect() == [("7", "a", value - 1)]
        assert len({path.split("/")[-2] for path in affected_df.inputFiles()}) == 1
        table.upsert(batch_df)
    assert (
        len(initial_files) == 8
        and len(initial_files & set(table.read().inputFiles())) == 7
    )


def test_replace_retains_versions_from_previous_runs(spark, tmp_path):
    for value in range(3):
        table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])
        table.replace(create_small_dataframe(spark, [("a", value)], SCHEMA))
    assert table.read().collect() == [("a", 2)] and len(table.superseded()) == 2


def test_apply_handles_out_of_order_and_replayed_batches(spark, odd_dir, tmp_path):
    revisions_df = read_revisions(spark, odd_dir)
    lookup_df = read_lookup(spark, odd_dir)
    batches = split_by_arrival_time(revisions_df, 3)
    RevisedPanel(spark, str(tmp_path)).start_from(read_panel(spark, odd_dir))
    for batch_id in (2, 1, 2, 0):
        revised_panel = RevisedPanel(spark, str(tmp_path))
        revised_panel.apply(batches[batch_id], lookup_df, batch_id)
    assert_matches_sql(revised_panel.read(), "merge_revisions", odd_dir)

    quarantined_rows = read_table(spark, str(tmp_path), QUARANTINE_TABLE).collect()
    assert (
        len(quarantined_rows)
        == revisions_df.count() - filter_valid_revisions(revisions_df).count()
    )
    expected_reasons = {
        "no_county_code",
        "no_release",
        "unknown_measure",
        "value_out_of_range",
    }
    assert {row.reason for row in quarantined_rows} == expected_reasons


def test_merge_recovers_from_interrupted_run_and_includes_new_release(
    spark, odd_dir, tmp_path
):
    partial_panel = RevisedPanel(spark, str(tmp_path))
    partial_panel.start_from(
        read_panel(spark, odd_dir).where("release_year < '2024-2025'")
    )
    first_batch_df = split_by_arrival_time(read_revisions(spark, odd_dir), 2)[0]
    partial_panel.apply(first_batch_df, read_lookup(spark, odd_dir), 2)
    assert_matches_sql(
        merge_revisions(spark, odd_dir, str(tmp_path)), "merge_revisions", odd_dir
    )

    revisions_df = read_revisions(spark, odd_dir)
    quarantined_df = read_table(spark, str(tmp_path), QUARANTINE_TABLE)
    assert (
        quarantined_df.count()
        == revisions_df.count() - filter_valid_revisions(revisions_df).count()
    )
