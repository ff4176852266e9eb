"""Tests that intermediate data uses the shared directory, and never a local path on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from careatlas.session import run_concurrently
from careatlas.sources.files import exists
from careatlas.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from careatlas.sources.tables import write_table


def make_session_without_shared_dir(master, warehouse_dir):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
    )


def test_materialize_writes_to_configured_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_temporary_steps_deletes_only_intermediate_files_created_in_scope(spark):
    def check_exists(files):
        return [exists(spark, path) for path in files]

    retained_files = materialize(spark.range(3)).inputFiles()
    with temporary_steps(spark):
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        retained_files += write_table(intermediate_df, None, "result").inputFiles()
        temp_files = intermediate_df.inputFiles()
    assert (
        all(check_exists(retained_files))
        and temp_files
        and not any(check_exists(temp_files))
    )


def test_cluster_with_local_warehouse_requires_shared_dir():
    for master, warehouse_dir in (
        ("local[2]", "file:/tables"),
        ("yarn", "hdfs://cluster/tables"),
    ):
        session = make_session_without_shared_dir(master, warehouse_dir)
        assert new_scratch_path(session, "step").startswith(warehouse_dir)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(
            make_session_without_shared_dir("yarn", "file:/tables"), "step"
        )
