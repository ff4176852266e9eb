"""Test reports on a few synthetic counties against manually calculated results."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.access.equity import measure_inequality
from careatlas.plans.access.gaps import compute_shortfall
from careatlas.plans.access.rankings import rank_by_density
from careatlas.plans.access.states import roll_up_access
from careatlas.plans.access.trends import find_shortage_spells
from careatlas.plans.quality.totals import reconcile_totals
from careatlas.plans.revisions.bias import compare_with_corrections
from careatlas.plans.spatial.designation import screen_counties
from careatlas.plans.warehouse.boundaries import (
    build_county_crosswalk,
    remap_to_latest_boundaries,
)
from careatlas.sources.tables import SCHEMAS
from careatlas.vocabulary import COUNTY, RELEASE, STATE
from tests.helpers import assert_same_rows, make_panel


@pytest.fixture
def four_counties(spark):
    """Return a panel of four counties with 5, 20, 20 and 2.5 providers per 10,000 residents."""
    columns = (COUNTY, STATE, "population", "primary_care_mds", "pct_below_poverty")
    counties = [
        ("a", "01", 2000.0, 1.0, 30.0),
        ("b", "01", 3000.0, 6.0, 10.0),
        ("c", "02", 1000.0, 2.0, None),
        ("d", "02", 4000.0, 1.0, 9.0),
    ]
    return make_panel(spark, [dict(zip(columns, row)) for row in counties])


def test_rates_are_population_weighted_excluding_nulls(four_counties):
    rollup_df = roll_up_access(four_counties).select(
        STATE, "providers_per_10k", "pct_below_poverty"
    )
    assert_same_rows(
        rollup_df.collect(), [("01", 14.0, 18.0), ("02", 6.0, 9.0), (None, 10.0, 14.0)]
    )


def test_equal_densities_share_a_rank(four_counties):
    columns = (
        COUNTY,
        "national_rank",
        "state_rank",
        "national_percentile",
        "state_median",
    )
    assert sorted(rank_by_density(four_counties).select(*columns).collect()) == [
        ("a", 2, 1, 50, 12.5),
        ("b", 3, 2, 100, 12.5),
        ("c", 3, 2, 100, 11.25),
        ("d", 1, 1, 25, 11.25),
    ]


def test_inequality_reports_gini_and_providers_to_move(four_counties):
    inequality_df = measure_inequality(four_counties).select(
        STATE, "gini", "providers_to_move"
    )
    # National Gini: the six weighted pairwise differences (9, 3, 2, 0, 21 and 7 thousand)
    # are summed and divided by 10 providers * 10,000 residents.
    assert_same_rows(
        inequality_df.collect(),
        [("01", 9 / 35, 1.8), ("02", 7 / 15, 1.4), (None, 0.42, 4.0)],
    )


def test_shortfall_reports_unserved_residents_and_clinicians_needed(four_counties):
    shortfall_df = compute_shortfall(four_counties).select(
        COUNTY, "unserved_residents", "clinicians_needed"
    )
    assert sorted(shortfall_df.collect()) == [("a", 1000, 1), ("d", 3000, 3)]


def test_missing_release_ends_shortage_spell(spark):
    providers = {("a", "1"): 3.0, ("a", "2"): 2.0, ("a", "4"): 9.0, ("b", "3"): 10.0}
    rows = [
        {
            COUNTY: county,
            RELEASE: release,
            "population": 10_000.0,
            "primary_care_mds": count,
        }
        for (county, release), count in providers.items()
    ]
    spells_df = find_shortage_spells(make_panel(spark, rows))
    assert sorted(spells_df.collect()) == [
        ("a", "1", "2", 2, 2, False),
        ("a", "4", "4", 1, 9, True),
    ]


def test_control_totals_reflect_duplicates_join_fanout_and_sentinels(spark):
    rows = [("1001", 2.0), ("01001", 3.0), ("1003", 5.0), ("1005", -9.0), (None, 7.0)]
    raw_df = create_small_dataframe(spark, rows, "fips_st_cnty STRING, fqhcs DOUBLE")
    lookup_rows = [("01001", "Elm", "01", "050")] * 2 + [
        ("01003", "Oak", "01", "061")
    ] * 3
    totals_df = reconcile_totals(
        [raw_df.selectExpr("*", "'2024-2025' AS release_year")],
        create_small_dataframe(spark, lookup_rows, SCHEMAS["fips_codes_all"]),
    )
    # The fact table double-counts Elm's 2 + 3. The panel keeps 3 for Elm and 5 for Oak.
    reported_df = totals_df.where("raw_total IS NOT NULL")
    assert reported_df.collect() == [("2024-2025", "fqhcs", 8, 13, 8, 62.5)]


def test_revision_bias_uses_latest_correction_per_value(spark):
    published = {"1": 10.0, "2": 20.0, "3": 20.0, "4": 7.0, "5": None, "6": 99.0}
    panel_df = make_panel(
        spark, [{COUNTY: k.zfill(5), "fqhcs": v} for k, v in published.items()]
    )
    changes = [
        ("1", 2, 16.0),
        ("1", 1, 1.0),
        ("2", 1, 18.0),
        ("3", 1, 20.0),
        ("4", 1, None),
    ]
    changes += [("5", 1, 3.0), ("6", 1, -1.0), ("7", 1, 5.0)]
    revisions = [
        (n, key, "2024-2025", "fqhcs", value, *[datetime(2025, 1, day, tzinfo=UTC)] * 2)
        for n, (key, day, value) in enumerate(changes)
    ]
    revisions_df = create_small_dataframe(
        spark, revisions, SCHEMAS["measure_revisions"]
    )
    bias_df = compare_with_corrections(panel_df, revisions_df)
    # Each outcome occurs once. The published total of 10 + 20 + 20 is revised by +6 and -2.
    assert bias_df.collect() == [("2024-2025", "fqhcs", 5, 1, 1, 1, 1, 1, 8.0, 16.0)]


def test_shortage_screening_uses_ratio_need_and_neighbors(spark):
    columns = (COUNTY, "population", "primary_care_mds", "pct_below_poverty")
    counties = [
        ("spare", 2000.0, 1.0, 5.0),
        ("near", 7000.0, 2.0, 5.0),
        ("far", 10_000.0, 2.0, 5.0),
        ("poor", 3000.0, 1.0, 30.0),
        ("fine", 3499.0, 1.0, 5.0),
        ("none", 100.0, 0.0, None),
        ("unreported", 9000.0, None, 5.0),
    ]
    panel_df = make_panel(
        spark, [dict(zip(columns, row), primary_care_dos=0.0) for row in counties]
    )
    roads = [("near", "spare", 40), ("far", "spare", 41), ("fine", "poor", 5)]
    borders_df = create_small_dataframe(
        spark, roads, "low STRING, high STRING, road_km INT"
    )
    screened_df = screen_counties(panel_df, borders_df)
    assert sorted(
        screened_df.select(COUNTY, "degree", "physicians_needed", "eligible").collect()
    ) == [
        ("far", 2, 1, True),
        ("near", 4, 1, False),
        ("none", 1, 1, True),
        ("poor", 4, 1, True),
    ]


@pytest.mark.parametrize("has_changes", [True, False])
def test_remaps_measures_across_county_splits_swaps_and_mergers(spark, has_changes):
    columns = (COUNTY, RELEASE, "population", "fqhcs", "pct_below_poverty")
    counties = [
        ("00001", "2022-2023", 400.0, 4.0, 10.0),
        ("00002", "2022-2023", 100.0, None, 30.0),
        ("00001", "2023-2024", 0.0, 1.0, 10.0),
        ("00003", "2023-2024", None, 2.0, 20.0),
    ]
    changes = [
        (1, "1", "3", 2023, 0.9),
        (2, "00001", "3", 2023, 0.1),
        (3, "1", "2", 2023, 0.3),
        (4, "1", "2", 2023, 30.0),
        (5, "2", "1", 2023, 1.0),
        (6, "3", "1", 2025, 1.0),
        (7, "1", "9", 2022, 1.0),
    ]
    crosswalk = build_county_crosswalk(
        create_small_dataframe(spark, changes * has_changes, SCHEMAS["county_changes"])
    )
    panel_df = make_panel(spark, [dict(zip(columns, row)) for row in counties])
    actual_df = remap_to_latest_boundaries(panel_df, crosswalk).select(
        *columns, "source_counties"
    )
    # In 2023, county 1 splits into 3 (25%) and 2 (75%), and 2 becomes 1. In 2025, 3 merges into 1.
    expected = [
        ("00001", "2022-2023", 200.0, 1.0, 20.0, 2),
        ("00002", "2022-2023", 300.0, 3.0, 10.0, 1),
        ("00001", "2023-2024", 0.0, 3.0, 15.0, 2),
    ]
    assert_same_rows(
        actual_df.collect(),
        expected if has_changes else [(*row, 1) for row in counties],
    )
