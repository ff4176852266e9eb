"""Salting spreads skewed keys across partitions without losing rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from careatlas.llm.frames import (
    NUM_SALTS,
    replicate_for_salts,
    salt,
    with_group_aggregates,
)
from careatlas.operators.frames import create_small_dataframe
from careatlas.session import setting

GROUP_SIZES = {"hot": 900, None: 300, "pair": 2, "lone": 1}


@pytest.fixture
def rows(spark, tiny_tasks):
    members = [
        (key, member) for key, size in GROUP_SIZES.items() for member in range(size)
    ]
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield create_small_dataframe(spark, members, "key STRING, member INT")


def largest_task_share(df, key):
    key_partitions = df.select("key", F.spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for row_key, partition_id in key_partitions if row_key == key
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


def test_adds_full_group_aggregates_to_each_row(rows):
    result_df = with_group_aggregates(
        rows, "key", "member", having="size > 1", size=F.count("*")
    )
    assert result_df.columns == ["key", "member", "size"]
    expected = {(key, size): size for key, size in GROUP_SIZES.items() if size > 1}
    assert Counter((row.key, row.size) for row in result_df.collect()) == expected
    assert largest_task_share(result_df, "hot") < 0.4
    assert largest_task_share(result_df, None) < 0.4


def count_generated_rows(plan):
    node_row_count = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "Generate"
        else 0
    )
    children = plan.children()
    return node_row_count + sum(
        count_generated_rows(children.apply(n)) for n in range(children.size())
    )


def test_replicates_aggregates_only_for_used_salts(rows):
    result_df = with_group_aggregates(rows, "member", "key", size=F.count("*"))
    assert len(result_df.collect()) == sum(GROUP_SIZES.values())
    num_salted_keys = rows.select("member", salt("key")).distinct().count()
    assert (
        count_generated_rows(result_df._jdf.queryExecution().executedPlan())
        == num_salted_keys
    )


def test_replicates_lookup_rows_only_for_used_salts(spark, rows):
    lookup_rows = [("hot", 1), ("hot", 2), ("lone", 3), ("unasked", 4)]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key STRING, partner INT")
    salted_df = rows.withColumn("salt", salt("member"))
    replicated_df = replicate_for_salts(salted_df, lookup_df, "key")
    assert Counter(row.key for row in replicated_df.collect()) == {
        "hot": 2 * NUM_SALTS,
        "lone": 1,
    }
    joined_df = salted_df.join(replicated_df, ["key", "salt"]).drop("salt")
    assert sorted(joined_df.collect()) == sorted(rows.join(lookup_df, "key").collect())
    assert largest_task_share(joined_df, "hot") < 0.4
