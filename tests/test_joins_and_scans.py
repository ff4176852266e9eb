"""Salted joins and sliced scans match plain joins and windows, and spread skewed keys over tasks."""

from __future__ import annotations

import statistics
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from careatlas.operators import joins
from careatlas.operators.distributions import compute_group_medians, with_distribution
from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.joins import balanced_join, lookup_join
from careatlas.operators.scans import OrderedGroups, Scan
from careatlas.plans.spatial.borders import NEIGHBOR, expand_to_neighborhoods
from careatlas.session import broadcast_threshold, setting
from careatlas.vocabulary import COUNTY
from tests.helpers import assert_same_rows, physical_plan

ROWS_PER_KEY = {
    "hot": (200, 3, 0),
    None: (12, 9, 7),
    "right only": (0, 40, 2),
    "plain": (1, 1, 1),
    "left only": (1, 0, 0),
}


def make_join_input(spark, index):
    rows = [
        (key, n // 2)
        for key, counts in ROWS_PER_KEY.items()
        for n in range(counts[index])
    ]
    return rows, create_small_dataframe(spark, rows, f"key STRING, value_{index} INT")


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["full", "left"])
def test_salted_join_returns_each_combination_once(spark, tiny_tasks, how):
    input_rows, dfs = zip(*(make_join_input(spark, index) for index in range(3)))
    expected = [
        (key, *values)
        for key, counts in ROWS_PER_KEY.items()
        if how == "full" or counts[0]
        for values in product(
            *[[v for k, v in rows if k == key] or [None] for rows in input_rows]
        )
    ]
    joined = balanced_join(dfs, ["key"], how)
    assert_same_rows(joined.rows.collect(), expected)
    assert joined.output_rows == len(expected)
    assert largest_partition_share(joined.rows.where("key = 'hot'")) < 0.4


def test_unskewed_and_null_keys_bypass_grid_join(spark, tiny_tasks, monkeypatch, plans):
    rows = [*[(None,)] * 50, *[("hot",)] * 50, ("plain",)]
    left = create_small_dataframe(spark, rows, "key STRING")
    right = create_small_dataframe(
        spark, [("hot", 1), ("plain", 2)], "key STRING, listed INT"
    )
    without_hot_key = lookup_join(
        left.where("key IS DISTINCT FROM 'hot'"), right, ["key"]
    )
    assert "_cell" not in "".join(plans(without_hot_key))

    salted_keys = []
    original_grid_join = joins._grid_join

    def spy(dfs, *args):
        salted_keys.extend(row.key for df in dfs for row in df.collect())
        return original_grid_join(dfs, *args)

    monkeypatch.setattr(joins, "_grid_join", spy)
    expected = [*[(None, None)] * 50, *[("hot", 1)] * 50, ("plain", 2)]
    assert_same_rows(lookup_join(left, right, ["key"]).collect(), expected)
    assert salted_keys == ["hot"] * 51


def test_duplicate_rows_are_spread_across_partitions(spark, tiny_tasks):
    duplicates = create_small_dataframe(
        spark, [("hot", 7)] * 400, "key STRING, listed INT"
    ).coalesce(1)
    joined = lookup_join(
        create_small_dataframe(spark, [("hot",)], "key STRING"), duplicates, ["key"]
    )
    assert_same_rows(joined.collect(), [("hot", 7)] * 400)
    assert largest_partition_share(joined) < 0.4


def test_skewed_value_is_ranked_across_partitions(spark, tiny_tasks):
    rows = [("all", value) for value in (*[0.0] * 300, 1.5, None)]
    df = create_small_dataframe(spark, rows, "name STRING, value DOUBLE").coalesce(1)
    ranked = with_distribution(df, ["name"], "value").select(
        "value", "rows_before", "rows_total"
    )
    assert_same_rows(ranked.collect(), [*[(0.0, 0, 301)] * 300, (1.5, 300, 301)])
    assert largest_partition_share(ranked) < 0.4


def test_county_with_many_neighbors_is_spread_across_partitions(spark, tiny_tasks):
    neighbors = [f"{number:05d}" for number in range(1, 301)]
    pairs = [("00000", neighbor, 10) for neighbor in neighbors]
    borders = create_small_dataframe(
        spark, pairs, "low STRING, high STRING, road_km INT"
    ).coalesce(1)
    hub = create_small_dataframe(spark, [("00000",)], f"{COUNTY} STRING")
    expanded = (
        expand_to_neighborhoods(hub, borders)
        .where("NOT is_own")
        .select(COUNTY, NEIGHBOR)
    )
    assert_same_rows(
        expanded.collect(), [(neighbor, "00000") for neighbor in neighbors]
    )
    assert largest_partition_share(expanded) < 0.4


def test_lookup_is_broadcast_only_within_threshold(spark, capsys):
    df = make_join_input(spark, 0)[1]
    lookup = make_join_input(spark, 1)[1]
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(df, lookup, ["key"]), capsys
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1kb"):
        assert broadcast_threshold(spark) == 1024
        assert "Broadcast" not in physical_plan(
            lookup_join(df, lookup, ["key"]), capsys
        )


def test_sliced_scans_match_single_pass(spark, tiny_tasks):
    rng = Random(3)
    groups = {
        name: [rng.choice([None, *range(50)]) for _ in range(size)]
        for name, size in {"large": 300, None: 60, "small": 3}.items()
    }
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = create_small_dataframe(spark, rows, "name STRING, at INT, value INT")
    ordered = OrderedGroups.of(df, ["name"], ["at"])
    scanned = ordered.scan(
        sum_before=Scan("sum", "value", "before"),
        max_before=Scan("max", "value", "before"),
        min_after=Scan("min", "value", "after"),
        total=Scan("sum", "value", "all"),
    ).rows()

    def compute_expected_row(name, position, value):
        before = [v for v in groups[name][:position] if v is not None]
        after = [v for v in groups[name][position + 1 :] if v is not None]
        total = sum(before) + (value or 0) + sum(after)
        extremes = max(before, default=None), min(after, default=None)
        return name, position, value, sum(before), *extremes, total

    assert_same_rows(scanned.collect(), [compute_expected_row(*row) for row in rows])
    assert largest_partition_share(ordered.sliced.where("name = 'large'")) < 0.4


def test_medians_are_exact_for_even_odd_and_tied_values(spark, tiny_tasks):
    groups = {
        "even": range(40),
        "odd": [5, 1, 9],
        "tied": [0] * 30 + [*range(1, 31)],
        None: [7],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_small_dataframe(
        spark, [*rows, ("odd", None), ("empty", None)], "name STRING, value DOUBLE"
    )
    expected = [
        (name, float(statistics.median(values)), len(values))
        for name, values in groups.items()
    ]
    assert_same_rows(compute_group_medians(df, ["name"], "value").collect(), expected)
