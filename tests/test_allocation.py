"""Test that bulk provider allocation matches a sequential reference implementation."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from careatlas.operators.allocation import fill_lowest_first
from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.access.gaps import allocate_new_providers, allocate_posts
from tests.brute_force import allocate_units_sequentially
from tests.helpers import assert_same_rows, run_reference_sql, make_panel


def test_allocate_new_providers(spark, data_dir):
    panel_rows = run_reference_sql("county_panel", data_dir).to_pylist()
    latest_release = max(row["release_year"] for row in panel_rows)
    counties_by_state = defaultdict(dict)
    for row in panel_rows:
        if (
            row["release_year"] == latest_release
            and row["population"]
            and row["state_fips_code"]
        ):
            supply = row["providers"], row["population"]
            counties_by_state[row["state_fips_code"]][row["county_fips_code"]] = supply
    expected = []
    for state, counties in counties_by_state.items():
        allocations = allocate_units_sequentially(
            counties, int(sum(providers for providers, _ in counties.values()) // 20)
        )
        expected += [
            (
                code,
                state,
                providers,
                allocations[code],
                10_000 * (providers + allocations[code]) / population,
            )
            for code, (providers, population) in counties.items()
        ]
    assert_same_rows(allocate_new_providers(spark, data_dir).collect(), expected)


def test_allocation_handles_ties_and_skew_across_budgets(spark, tiny_tasks):
    rng = Random(8)
    budgets = {f"pool {budget}": budget for budget in (0, 1, 7, 30, 31, 500)}
    initial_units = [0, 0, 1, 2.5, 40]
    sizes = [10, 20, 30]
    pools = {
        pool: {
            f"r{n:02}": (rng.choice(initial_units), rng.choice(sizes))
            for n in range(29)
        }
        | {"giant": (3, 900)}
        for pool in budgets
    }
    rows = [
        (pool, recipient, *pools[pool][recipient])
        for pool in pools
        for recipient in pools[pool]
    ]
    actual_df = fill_lowest_first(
        create_small_dataframe(
            spark, rows, "pool STRING, recipient STRING, held DOUBLE, size DOUBLE"
        ),
        create_small_dataframe(spark, budgets.items(), "pool STRING, budget BIGINT"),
    )
    expected = [
        (pool, *allocation)
        for pool in pools
        for allocation in allocate_units_sequentially(
            pools[pool], budgets[pool]
        ).items()
    ]
    assert_same_rows(actual_df.select("pool", "recipient", "units").collect(), expected)


def test_allocation_scales_to_very_large_budgets(spark):
    common_fields = {"state_fips_code": "01", "population": 1000}
    counties = [
        {"county_fips_code": code, "primary_care_mds": providers, **common_fields}
        for code, providers in {"01001": 0, "01002": 0, "01003": 2e13 + 20}.items()
    ]
    actual_df = allocate_posts(make_panel(spark, counties)).select(
        "county_fips_code", "new_posts"
    )
    assert dict(actual_df.collect()) == {
        "01001": 5 * 10**11 + 1,
        "01002": 5 * 10**11,
        "01003": 0,
    }
