"""The need index limits shuffling and matches a reference implementation on edge cases."""

from __future__ import annotations

from collections import Counter

import pytest

from careatlas.operators.distributions import with_distribution
from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.access.rankings import score_need
from careatlas.session import setting
from tests.helpers import assert_same_rows, with_read_counter, make_panel

COLUMNS = (
    "county_fips_code",
    "release_year",
    "population",
    "pct_below_poverty",
    "pct_uninsured_under65",
    "unemployment_rate",
    "population_65plus",
    "median_household_income",
)
# Synthetic test data: ties, a skewed value, null and duplicate keys, and invalid rows.
COUNTIES = [
    *[
        (f"{n:05d}", "a", 100.0, n % 3.0, n / 2, 4.0, 9.0 + n, 500.0 - n // 2)
        for n in range(9)
    ],
    *[("00020", "a", 50.0, 7.0, 1.0, 5.0, 5.0, 400.0)] * 2,
    (None, "a", 100.0, -0.0, 9.0, 4.0, 0.0, 0.0),
    ("00001", None, 100.0, 1.0, 1.0, 1.0, 1.0, 2.0),
    ("00002", None, 100.0, 2.0, 2.0, 2.0, 2.0, 1.0),
    ("00001", "alone", 100.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("00030", "a", 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("00031", "a", 100.0, None, 1.0, 1.0, 1.0, 1.0),
]


def compute_need_scores(spark, counties):
    return score_need(
        make_panel(spark, [dict(zip(COLUMNS, county)) for county in counties])
    )


def compute_expected_scores(counties):
    valid_rows = [
        (code, release, (*rates, seniors / population, -income))
        for code, release, population, *rates, seniors, income in counties
        if population > 0 and None not in rates
    ]
    points = Counter()
    for code, release, indicators in valid_rows:
        peers = [
            values for _, peer_release, values in valid_rows if peer_release == release
        ]
        points[code, release] += sum(
            b < a for values in peers for a, b in zip(indicators, values)
        )
    for (code, release), total in points.items():
        peers = [
            value
            for (_, peer_release), value in points.items()
            if peer_release == release
        ]
        score = 100 * total / (5 * (len(peers) - 1)) if len(peers) > 1 else 0.0
        yield code, release, 0.0, score, 1 + sum(
            value > total for value in peers
        ), score >= 60


@pytest.mark.parametrize("counties", [COUNTIES, []])
def test_scores_match_reference_on_edge_cases(spark, counties):
    assert_same_rows(
        compute_need_scores(spark, counties).collect(),
        compute_expected_scores(counties),
    )


def test_scores_match_reference_with_slicing_and_salting(spark, tiny_tasks):
    assert_same_rows(
        compute_need_scores(spark, COUNTIES).collect(),
        compute_expected_scores(COUNTIES),
    )


def test_low_cardinality_indicators_are_ranked_without_shuffle(spark, plans):
    counties = [
        (f"{n:05d}", "a", 900.0, n % 2.0, 1.0, n % 3.0, n / 1, n / 1)
        for n in range(200)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1kb"):
        assert_same_rows(
            compute_need_scores(spark, counties).collect(),
            compute_expected_scores(counties),
        )
    (agg_plan,) = [plan for plan in plans() if "sum(rows_before" in plan]
    assert agg_plan.count("BroadcastHashJoin") == agg_plan.count("SortMergeJoin") == 1


@pytest.mark.parametrize("parts", [("few", None), (None, "many")])
def test_distribution_preserves_rows_with_null_split_key(spark, parts):
    small_group, large_group = parts
    expected = [
        *[(small_group, 1.0, 0)] * 3,
        *[(large_group, float(n), n) for n in range(100)],
    ]
    df = create_small_dataframe(
        spark, [row[:2] for row in expected], "name STRING, value DOUBLE"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1kb"):
        ranked = with_distribution(df, ["name"], "value", split_by="name")
        assert_same_rows(
            ranked.select("name", "value", "rows_before").collect(), expected
        )


def test_rows_are_read_once_for_histogram_and_once_for_ranking(spark):
    df = create_small_dataframe(
        spark, [("a", 1.0), ("a", 1.0), ("a", 2.0)], "name STRING, value DOUBLE"
    )
    tracked_df, reads = with_read_counter(df)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        ranked = with_distribution(tracked_df, ["name"], "value")
        assert sorted(row.rows_before for row in ranked.collect()) == [0, 0, 2]
    assert reads.value == 2 * df.count()
