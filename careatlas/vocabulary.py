"""Definitions shared by all jobs: key columns, categories, measures and releases."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

KEY = "fips_st_cnty"
COUNTY = "county_fips_code"
STATE = "state_fips_code"
RELEASE = "release_year"

# A release has one file each for health professions, health facilities and population.
CATEGORIES = ("hp", "hf", "pop")

# Text columns without a year suffix that identify the county, read from the professions file.
PLACE_CATEGORY = "hp"
PLACE_COLUMNS = ("st_name", "st_name_abbrev", "cnty_name", "fips_st", "fips_cnty")

# Values of ``summary_level`` in the area lookup.
STATE_LEVEL = "040"
COUNTY_LEVEL = "050"
SUBDIVISION_LEVEL = "061"

# A county has a primary care shortage below this many providers per 10,000 residents.
SHORTAGE_DENSITY = 10

# A county is high-poverty if at least this percentage of residents is below the poverty line.
HIGH_POVERTY_PERCENT = 20


@dataclass(frozen=True)
class Variable:
    """A numeric column to extract, published as ``<base name>_<yy>`` in its category's files.

    If the publisher has renamed the column, ``base_names`` lists all its names in priority order.
    """

    name: str
    category: str
    base_names: Sequence[str]

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"variable name {self.name!r} is not a lower-case identifier"
            )


@dataclass(frozen=True)
class Release:
    """An annual data release with its label, preferred data years and a file path per category.

    ``category_suffixes`` overrides the data year priority for individual categories.
    """

    label: str
    year_suffixes: Sequence[str]
    files: Mapping[str, str]
    category_suffixes: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def suffixes(self, category: str) -> list[str]:
        """Return the two-digit year suffixes to try for a category, in priority order."""
        return list(self.category_suffixes.get(category, self.year_suffixes))


# The 18 standard measures and the base names of their source columns.
MEASURE_VARIABLES = (
    Variable("primary_care_mds", "hp", ("md_nf_prim_care_pc_excl_rsdnt",)),
    Variable("primary_care_dos", "hp", ("do_nf_prim_care_pc_excl_rsdnt",)),
    Variable("nurse_practitioners", "hp", ("np_npi",)),
    Variable("physician_assistants", "hp", ("pa_npi",)),
    Variable("dentists_private_practice", "hp", ("dent_nf_prvprac",)),
    Variable("psychiatrists", "hp", ("md_nf_psych_all_pc",)),
    Variable("fqhcs", "hf", ("fedly_qualfd_hlth_ctr",)),
    Variable("community_health_centers", "hf", ("comn_hlth_ctr_grants_only",)),
    Variable("short_term_gen_hospitals", "hf", ("stgh",)),
    Variable("hospital_beds", "hf", ("stgh_hosp_beds",)),
    Variable("critical_access_hospitals", "hf", ("critcl_access_hosp",)),
    Variable("rural_health_clinics", "hf", ("rural_hlth_clincs",)),
    Variable("population", "pop", ("popn_est",)),
    Variable("population_65plus", "pop", ("popn_est_ge65",)),
    Variable("pct_below_poverty", "pop", ("pers_lt_fpl_pct",)),
    Variable("pct_uninsured_under65", "pop", ("pers_noins_lt65_pct",)),
    Variable("median_household_income", "pop", ("medn_hhi_saipe",)),
    Variable("unemployment_rate", "pop", ("unemply_rate_ge16",)),
)
MEASURES = tuple(variable.name for variable in MEASURE_VARIABLES)
CATEGORY_MEASURES = {
    category: tuple(v.name for v in MEASURE_VARIABLES if v.category == category)
    for category in CATEGORIES
}

# All measures are counts except these percentages and household income, which is in dollars.
PERCENTAGES = ("pct_below_poverty", "pct_uninsured_under65", "unemployment_rate")

# The clinicians who count as primary care providers.
PROVIDER_MEASURES = (
    "primary_care_mds",
    "primary_care_dos",
    "nurse_practitioners",
    "physician_assistants",
)

# The measures that provider density depends on.
DENSITY_MEASURES = (*PROVIDER_MEASURES, "population")


def release_name(label: str) -> str:
    """Normalize a release label such as ``2022-2023`` for use in table and directory names."""
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(f"release label {label!r} cannot name a table")
    return label.replace("-", "_")


def default_year_suffixes(label: str) -> list[str]:
    """Return the default year suffixes to try: the label's first year, then the nearest years."""
    year = int(label.split("-")[0])
    return [f"{(year + offset) % 100:02}" for offset in (0, -1, 1, -2)]
