"""Test spatial jobs that SQL cannot express against brute-force results on the same tables."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from careatlas.operators.frames import create_small_dataframe
from careatlas.plans.spatial.borders import read_borders
from careatlas.plans.spatial.neighborhoods import smooth_density_map
from careatlas.plans.spatial.reach import (
    HOSPITALS,
    SERVICES,
    choose_sites,
    distance_to_nearest_care,
    hospital_dependence,
    site_new_health_centers,
)
from careatlas.plans.spatial.service_areas import (
    design_service_areas,
    form_service_areas,
)
from tests import brute_force
from tests.helpers import assert_same_rows, run_reference_sql, make_panel


@pytest.fixture
def releases(data_dir):
    """Return the panel rows keyed by release, then by county FIPS code."""
    rows_by_release = defaultdict(dict)
    for row in run_reference_sql("county_panel", data_dir).to_pylist():
        rows_by_release[row["release_year"]][row["county_fips_code"]] = row
    return rows_by_release


@pytest.fixture
def borders(data_dir):
    edges = zip(
        *pq.read_table(f"{data_dir}/county_borders.parquet").to_pydict().values()
    )
    return [(a, b, km) for a, b, km in edges if b is not None and a != b]


def filter_borders_within(counties, borders):
    return [(a, b) for a, b, _ in borders if a in counties and b in counties]


def test_distance_to_nearest_care(spark, data_dir, releases, borders):
    roads = [road for road in borders if (road[2] or 0) > 0]
    expected = []
    for release, counties in releases.items():
        for service in SERVICES:
            provider_counties = [code for code, row in counties.items() if row[service]]
            routes = brute_force.find_shortest_routes(provider_counties, roads)
            expected += [
                (c, release, service, *routes.get(c, (None, None))) for c in counties
            ]
    assert_same_rows(distance_to_nearest_care(spark, data_dir).collect(), expected)


def test_hospital_dependence(spark, data_dir, releases, borders):
    roads = [road for road in borders if (road[2] or 0) > 0]
    expected = []
    for release, counties in releases.items():
        catchments = defaultdict(list)
        provider_counties = [code for code, row in counties.items() if row[HOSPITALS]]
        for code, (km, nearest) in brute_force.find_shortest_routes(
            provider_counties, roads
        ).items():
            if code in counties:
                catchments[nearest].append((km, counties[code]["population"] or 0.0))
        for code, catchment in catchments.items():
            total_population = sum(population for _, population in catchment)
            external_population = sum(population for km, population in catchment if km)
            hospitals = counties[code][HOSPITALS]
            beds = counties[code]["hospital_beds"]
            beds_per_1000 = (
                1000 * beds / total_population
                if total_population and beds is not None
                else None
            )
            catchment_stats = (
                len(catchment),
                total_population,
                external_population,
                max(catchment)[0],
            )
            expected.append((code, release, *catchment_stats, hospitals, beds_per_1000))
    assert_same_rows(hospital_dependence(spark, data_dir).collect(), expected)


def test_smooth_density_map(spark, data_dir, releases, borders):
    expected = []
    for release, counties in releases.items():
        densities = {code: row["density"] for code, row in counties.items()}
        smoothed = brute_force.solve_smoothing(
            densities, filter_borders_within(counties, borders)
        )
        expected += [
            (code, release, densities[code], smoothed[code]) for code in counties
        ]
    assert_same_rows(smooth_density_map(spark, data_dir).collect(), expected)


def test_site_new_health_centers(spark, data_dir, releases, borders):
    counties = releases[max(releases)]
    neighbors = brute_force.build_adjacency(filter_borders_within(counties, borders))
    coverage = {code: {code, *neighbors[code]} for code in counties}
    uncovered = {
        code: row["population"] or 0.0
        for code, row in counties.items()
        if not any(counties[other]["fqhcs"] for other in coverage[code])
    }
    expected, remaining = [], sum(uncovered.values())
    for rank, (site, gain) in enumerate(
        brute_force.greedy_cover(coverage, uncovered, 25), start=1
    ):
        remaining -= gain
        expected.append((rank, site, gain, remaining))
    assert_same_rows(site_new_health_centers(spark, data_dir).collect(), expected)


def test_no_site_is_chosen_when_all_counties_are_covered(spark, odd_dir):
    panel_df = make_panel(
        spark, [{"county_fips_code": "01001", "population": 900, "fqhcs": 1}]
    )
    assert choose_sites(panel_df, read_borders(spark, odd_dir)).isEmpty()


def test_service_areas_are_contiguous_and_meet_min_population(
    spark, data_dir, releases, borders
):
    counties = releases[max(releases)]
    rows = design_service_areas(spark, data_dir).collect()
    assert sorted(row.county_fips_code for row in rows) == sorted(counties)

    states = {code: row["state_fips_code"] for code, row in counties.items()}
    edges = [
        (a, b)
        for a, b in filter_borders_within(counties, borders)
        if states[a] and states[a] == states[b]
    ]
    area_by_county = {row.county_fips_code: row.service_area for row in rows}
    components = brute_force.label_components(
        [(a, b) for a, b in edges if area_by_county[a] == area_by_county[b]]
    )
    assert area_by_county == {code: components.get(code, code) for code in counties}

    population_by_area = defaultdict(float)
    for code, row in counties.items():
        population_by_area[area_by_county[code]] += row["population"] or 0
    mergeable_areas = {
        area_by_county[code]
        for a, b in edges
        if area_by_county[a] != area_by_county[b]
        for code in (a, b)
    }
    for row in rows:
        assert row.area_population == population_by_area[row.service_area]
        assert row.is_sufficient == (row.area_population >= 100_000)
        assert row.is_sufficient or row.service_area not in mergeable_areas
    assert sum(row.area_need_spread**2 for row in rows) < sum(
        row.need**2 for row in rows
    )


def test_chain_of_similar_counties_forms_small_areas_with_uniform_poverty(spark):
    codes = [f"01{number:03}" for number in range(120)]
    common_fields = {"state_fips_code": "01", "population": 60_000}
    counties = [
        {
            "county_fips_code": code,
            "pct_below_poverty": 30 if code < "01061" else 5,
            **common_fields,
        }
        for code in codes
    ]
    roads = [(*pair, 30) for pair in pairwise(codes)]
    borders_df = create_small_dataframe(
        spark, roads, "low STRING, high STRING, road_km INT"
    )
    rows = form_service_areas(make_panel(spark, counties), borders_df).collect()
    assert all(row.is_sufficient and row.area_need_spread < 1e-9 for row in rows)
    assert max(row.area_counties for row in rows) <= 6
