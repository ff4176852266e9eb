"""Changes between releases are attributed to the correct cause. The data errors are synthetic."""

from __future__ import annotations

import pytest

from careatlas.plans.access.trends import decompose_density_change
from careatlas.plans.quality.shifts import detect_measure_shifts
from careatlas.vocabulary import PROVIDER_MEASURES
from tests.helpers import make_panel

EARLIER_RELEASE = {"release_year": "2023-2024"}


def test_distinguishes_lost_rescaled_and_frozen_measures(spark):
    rows = []
    for n in range(1, 21):
        county = {"county_fips_code": f"{n:05}", "hospital_beds": 10 * n}
        rows += [
            {
                **county,
                **EARLIER_RELEASE,
                "fqhcs": 1,
                "pct_below_poverty": n,
                "population": 900,
            },
            {**county, "pct_below_poverty": n / 100, "population": 900 + n},
        ]
    classified = detect_measure_shifts(make_panel(spark, rows)).where(
        "verdict <> 'unknown'"
    )
    assert dict(classified.select("measure_name", "verdict").collect()) == {
        "fqhcs": "lost",
        "pct_below_poverty": "rescaled",
        "hospital_beds": "frozen",
        "population": "plausible",
    }


def test_density_change_decomposes_into_supply_population_and_reporting_effects(spark):
    baseline = {"population": 10_000, **dict.fromkeys(PROVIDER_MEASURES, 5)}
    changes = {
        "01": {"primary_care_mds": 8},
        "02": {"population": 20_000},
        "03": {"primary_care_mds": None},
    }
    rows = [
        {
            "county_fips_code": f"{state}001",
            "state_fips_code": state,
            **baseline,
            **overrides,
        }
        for state, change in changes.items()
        for overrides in (EARLIER_RELEASE, change)
    ]
    decomposed = decompose_density_change(make_panel(spark, rows)).where(
        "area_level = 'state'"
    )
    effects = {
        row.state_fips_code: (
            row.supply_effect,
            row.population_effect,
            row.reporting_effect,
        )
        for row in decomposed.collect()
    }
    expected = {"01": (3, 0, 0), "02": (0, -10, 0), "03": (0, 0, -5)}
    assert effects == {
        state: pytest.approx(values) for state, values in expected.items()
    }
