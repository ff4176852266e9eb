"""Test that one scan of a micro-batch yields alerts, pending revisions and updated values."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from careatlas.operators.frames import create_small_dataframe
from careatlas.session import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK, setting
from careatlas.sources.tables import SCHEMAS, read_table
from careatlas.streaming.alerts import PENDING_REVISIONS_TABLE, monitor_shortages
from careatlas.streaming.inbox import Inbox
from careatlas.vocabulary import COUNTY
from tests.helpers import assert_same_rows, with_read_counter, make_panel


def make_revision(revision_id, key, measure, value, revised_on=None):
    revised_at, received_at = (
        datetime(2025, 1, d, tzinfo=UTC)
        for d in (revised_on or revision_id, revision_id)
    )
    return revision_id, key, "2024-2025", measure, value, revised_at, received_at, None


def collect_alerts(spark, work_dir, revisions, inbox_cls=Inbox):
    measures = {"population": 1500.0, "primary_care_mds": 2.0}
    panel_df = make_panel(
        spark, [{COUNTY: code, **measures} for code in ("01001", "01003")]
    )
    inbox = inbox_cls(str(work_dir / "inbox"))
    revisions_df = create_small_dataframe(
        spark, revisions, SCHEMAS["measure_revisions"]
    )
    revisions_df.write.mode("append").parquet(inbox.folder)
    alerts_df = monitor_shortages(spark, panel_df, inbox, str(work_dir))
    return alerts_df.select("revision_id", "alert", "providers", "population").collect()


@pytest.mark.parametrize("rows_per_task", [DEFAULT_ROWS_PER_TASK, 3])
def test_handles_duplicates_nulls_and_unknown_counties(spark, tmp_path, rows_per_task):
    # Synthetic data: duplicates, retractions, a null key, an unknown county and a late revision.
    first_batch = [
        *[make_revision(2, "1001", "population", 2500.0)] * 3,
        make_revision(3, "1001", "nurse_practitioners", 1.0),
        make_revision(4, "1001", "primary_care_mds", None),
        *[make_revision(5, "9999", "population", None)] * 2,
        make_revision(6, "9999", "primary_care_dos", 4.0, revised_on=1),
        make_revision(7, None, "population", 1.0),
    ]
    second_batch = [
        make_revision(4, "1001", "primary_care_mds", None),
        make_revision(8, "1001", "population", 10.0, revised_on=1),
        *[make_revision(9, "1001", "population", None)] * 2,
    ]
    with setting(spark, ROWS_PER_TASK, rows_per_task):
        for revisions in (first_batch, [], second_batch):
            alerts = collect_alerts(spark, tmp_path, revisions)
    assert_same_rows(
        alerts,
        [
            (2, "entered", 2.0, 2500.0),
            (3, "left", 3.0, 2500.0),
            (4, "entered", 1.0, 2500.0),
            (9, "left", 1.0, None),
        ],
    )
    pending_df = read_table(spark, str(tmp_path), PENDING_REVISIONS_TABLE).selectExpr(
        "revision_id",
        COUNTY,
        "measure_name",
        "new_value",
        "day(revised_at)",
        "day(received_at)",
    )
    assert set(map(tuple, pending_df.collect())) == {
        (5, "09999", "population", None, 5, 5),
        (6, "09999", "primary_care_dos", 4.0, 1, 6),
    }


def test_batch_is_scanned_once_for_keys_and_once_for_timeline(spark, tmp_path):
    batch_read_counts = []

    class CountingInbox(Inbox):
        def run(self, stream, write_batch, output_dir, job):
            def write_batch_and_count_reads(batch_df, batch):
                counted_df, read_counter = with_read_counter(batch_df)
                write_batch(counted_df, batch)
                batch_read_counts.append(read_counter.value)

            super().run(stream, write_batch_and_count_reads, output_dir, job)

    alerts = collect_alerts(
        spark, tmp_path, [make_revision(1, "1003", "population", 2001.0)], CountingInbox
    )
    assert_same_rows(alerts, [(1, "entered", 2.0, 2001.0)])
    assert batch_read_counts == [2]
