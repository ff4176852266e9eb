"""Tests that streams match batch results, even when a crash replays a written micro-batch."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from careatlas.plans.revisions.feed import (
    QUARANTINE_TABLE,
    read_revisions,
    filter_valid_revisions,
)
from careatlas.plans.warehouse.panel import read_figures
from careatlas.sources.tables import read_table
from careatlas.sources.upserts import UpsertTable
from careatlas.streaming.alerts import monitor_shortages
from careatlas.streaming.inbox import Inbox
from careatlas.streaming.releases import upsert_county_rows
from careatlas.streaming.revisions import monitor_daily_volume, track_current_figures
from tests.helpers import assert_matches_sql

NUM_INPUT_FILES = 3


class CrashingInbox(Inbox):
    """Inbox that fails after writing a micro-batch but before committing it to the checkpoint."""

    def run(self, stream_df, write_batch, output_dir, job):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        super().run(stream_df, write_and_crash, output_dir, job)


def write_input_file(table, input_dir, file_index):
    input_dir.mkdir(parents=True, exist_ok=True)
    rows_per_file = -(-table.num_rows // NUM_INPUT_FILES)
    pq.write_table(
        table.slice(file_index * rows_per_file, rows_per_file),
        input_dir / f"{file_index}.parquet",
    )


def run_stream_with_crash(table, input_dir, job):
    write_input_file(table, input_dir, 0)
    job(Inbox(str(input_dir)))
    write_input_file(table, input_dir, 1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(CrashingInbox(str(input_dir)))
    write_input_file(table, input_dir, 2)
    return job(Inbox(str(input_dir), files_per_batch=1))


@pytest.fixture
def feed(odd_dir):
    """Return the revisions in arrival order, followed by duplicates of the first 40."""
    table = pq.read_table(f"{odd_dir}/measure_revisions.parquet")
    table = table.sort_by([("received_at", "ascending"), ("revision_id", "ascending")])
    return table.take([*range(table.num_rows), *range(40)])


def test_county_rows(spark, odd_dir, tmp_path):
    files_df = read_table(spark, odd_dir, "release_files")
    result_df = run_stream_with_crash(
        pq.read_table(f"{odd_dir}/csv_lines.parquet").sort_by("line_text"),
        tmp_path / "inbox",
        lambda inbox: upsert_county_rows(spark, files_df, inbox, str(tmp_path)),
    )
    assert_matches_sql(result_df, "county_rows", odd_dir)


def test_current_figures(spark, odd_dir, feed, tmp_path):
    input_dir = tmp_path / "measure_revisions.parquet"
    result_df = run_stream_with_crash(
        feed,
        input_dir,
        lambda inbox: track_current_figures(spark, inbox, str(tmp_path)),
    )
    assert_matches_sql(result_df, "current_figures", odd_dir)
    valid_count = filter_valid_revisions(read_revisions(spark, str(tmp_path))).count()
    assert (
        read_table(spark, str(tmp_path), QUARANTINE_TABLE).count()
        == feed.num_rows - valid_count
    )


def test_daily_revisions(spark, odd_dir, feed, tmp_path):
    result_df = run_stream_with_crash(
        feed,
        tmp_path / "inbox",
        lambda inbox: monitor_daily_volume(spark, inbox, str(tmp_path)),
    )
    assert_matches_sql(result_df, "daily_revisions", odd_dir)


def test_shortage_alerts_with_county_split_across_tasks(
    spark, odd_dir, feed, tmp_path, tiny_tasks
):
    panel_df = read_figures(spark, odd_dir)
    result_df = run_stream_with_crash(
        feed,
        tmp_path / "inbox",
        lambda inbox: monitor_shortages(spark, panel_df, inbox, str(tmp_path)),
    )
    assert_matches_sql(result_df, "shortage_alerts", odd_dir)


def test_alerts_for_release_added_later_match_fresh_stream(
    spark, odd_dir, feed, tmp_path, monkeypatch
):
    panel_df = read_figures(spark, odd_dir)
    input_dir = tmp_path / "inbox"
    prior_releases_df = panel_df.where("release_year < '2024-2025'")

    def run_monitor(counties_df, inbox_cls=Inbox):
        return monitor_shortages(
            spark, counties_df, inbox_cls(str(input_dir), 1), str(tmp_path)
        )

    def crash(*args):
        raise InterruptedError

    write_input_file(feed, input_dir, 0)
    run_monitor(prior_releases_df)
    write_input_file(feed, input_dir, 1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_monitor(prior_releases_df, CrashingInbox)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", crash)
        run_monitor(panel_df)
    write_input_file(feed, input_dir, 2)
    alerts_df = run_monitor(panel_df)
    assert alerts_df.where("release_year = '2024-2025'").count() > 0
    assert_matches_sql(alerts_df, "shortage_alerts", odd_dir)
