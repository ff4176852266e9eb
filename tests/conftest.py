"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrame

from careatlas.session import ROWS_PER_TASK, session_builder, setting
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample dataset, which has about a thousand counties."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a few dozen counties covering data quality edge cases and return the directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(spark):
    """Force large-data code paths on small inputs: salted joins, sliced groups, tiled graphs."""
    with (
        setting(spark, ROWS_PER_TASK, 5),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture
def plans(spark, monkeypatch):
    """Return a function listing the plans of DataFrames written during the test or passed to it."""
    written_plans, stdout_lock = [], Lock()
    df_class = type(spark.range(0))
    original_writer = df_class.write.fget

    def capture_plan(df: DataFrame) -> str:
        with stdout_lock, redirect_stdout(io.StringIO()) as buffer:
            df.explain()
        return buffer.getvalue()

    def recording_writer(df: DataFrame):
        written_plans.append(capture_plan(df))
        return original_writer(df)

    monkeypatch.setattr(df_class, "write", property(recording_writer))
    return lambda *dfs: [*written_plans, *map(capture_plan, dfs)]
