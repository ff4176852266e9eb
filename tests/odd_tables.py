"""Small synthetic input tables with a high proportion of edge cases.

All test data is synthetic, including the corrupted keys, values and names.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from careatlas.plans.intake.extracts import EXTRA_VARIABLES
from careatlas.vocabulary import (
    CATEGORIES,
    KEY,
    MEASURE_VARIABLES,
    MEASURES,
    PLACE_COLUMNS,
    PROVIDER_MEASURES,
)

CODES = [
    *(f"01{number:03}" for number in range(1, 25)),
    *(f"43E{number:02}" for number in range(1, 13)),
    *("00000", "07001", "07002", "99001"),
]
BAD_KEYS = [None, "", "1001.0", "010011", " 1002", "43e01"]
NAMES = [
    "Doña Ana",
    "Dona Ana",
    "Elm",
    "Elms",
    'O"Hara, Upper',
    "Łąka 𝔸",
    "A",
    "",
    "Long" * 40,
]
INVALID_NUMERIC_VALUES = [
    None,
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -9.0,
    0.0,
    1e17,
]
INVALID_CSV_VALUES = [
    "",
    ".",
    " . ",
    *"NA nan inf <11 7d 12,345 1e999 1_0 ² + -9".split(),
]
RAW_RELEASES = ["2022-2023", "2023-2024", "2024-2025"]

TEXT = pa.string()
WHOLE = pa.int64()
TIME = pa.timestamp("us", "UTC")


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to a directory as Parquet and return its path."""
    rng = Random(seed)
    tables = {
        **_make_archive_tables(rng),
        **{
            f"raw_{release.replace('-', '_')}": _make_raw_table(rng, release)
            for release in RAW_RELEASES
        },
        "fips_codes_all": _make_lookup_table(rng),
        "county_borders": _make_borders_table(rng),
        "measure_revisions": _make_revisions_table(rng),
        "county_changes": _make_fips_changes_table(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rows: list[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def _random_fips_key(rng: Random, code: str) -> str:
    return rng.choice([code, code.lstrip("0") or "0"])


def _random_measure_value(rng: Random, measure: str) -> float:
    if measure == "population":
        populations = [3000, 8000, 10_000, 16_000, 100_000, rng.randint(900, 60_000)]
        return float(rng.choice(populations))
    if measure in ("population_65plus", "median_household_income"):
        return float(rng.randrange(500, 4000, 250))
    if measure.startswith(("pct_", "unemployment")):
        return rng.choice(
            [20.0, 12.5, 131.0, *(rng.randint(30, 300) / 10 for _ in range(9))]
        )
    if measure in PROVIDER_MEASURES:
        return rng.choice([0, 1, 2, 2.5, 4, 9, 21])
    return rng.choice([0] * 9 + [1, 3])


def _make_raw_table(rng: Random, release: str) -> pa.Table:
    is_latest = release == RAW_RELEASES[-1]
    place_columns = () if is_latest else PLACE_COLUMNS
    measures = sorted(
        set(MEASURES) - ({"dentists_private_practice"} if is_latest else set())
    )
    measure_types = {
        m: WHOLE if is_latest and m == "population" else pa.float64() for m in measures
    }

    def make_value(measure: str) -> float | None:
        if measure_types[measure] == WHOLE:
            return rng.choice(
                [None, 0, -9] + [int(_random_measure_value(rng, measure))] * 25
            )
        return (
            rng.choice(INVALID_NUMERIC_VALUES)
            if rng.random() < 0.08
            else _random_measure_value(rng, measure)
        )

    def make_row(key: str | None) -> tuple:
        name = rng.choice(NAMES)
        name_variants = [name, name.upper(), name[1:], f"x{name}yz", name[::-1]]
        place_values = {
            "cnty_name": rng.choice([None, *name_variants]),
            "fips_st": rng.choice(["1", "01", "43", "7", None]),
        }
        has_measures = rng.random() > 0.05
        return (
            key,
            *[
                place_values.get(column, rng.choice([None, None, "", "Émar", "Zed"]))
                for column in place_columns
            ],
            *[make_value(measure) if has_measures else None for measure in measures],
            release,
        )

    keys = [
        _random_fips_key(rng, code) for code in CODES + CODES[:4] if rng.random() < 0.9
    ]
    rows = [make_row(key) for key in keys + BAD_KEYS * 4]
    rows += rng.sample(rows, 5)
    return _table(
        rows,
        **dict.fromkeys([KEY, *place_columns], TEXT),
        **measure_types,
        release_year=TEXT,
    )


def _make_lookup_table(rng: Random) -> pa.Table:
    rows = [
        (f"{s}000", name, s, "040") for s in ("01", "43") for name in ("Zed", "Émar")
    ]
    for code in [*CODES[2:], *CODES[5:9], CODES[5], "55555", "1001", None]:
        state = rng.choice([(code or "01")[:2]] * 12 + [None])
        rows.append((code, rng.choice([*NAMES, None]), state, "050"))
        rows += [(code, rng.choice([*NAMES[:2], None]), state, "061")] * rng.randint(
            0, 2
        )
    rows += [rows[10]] * 6 + [
        (CODES[0], "Elm", "01", "50"),
        (CODES[1], "Elm", "01", None),
    ]
    columns = ("county_fips_code", "area_name", "state_fips_code", "summary_level")
    return _table(
        [*rows, ("00000", "Nowhere", None, "040")], **dict.fromkeys(columns, TEXT)
    )


def _make_borders_table(rng: Random) -> pa.Table:
    connected_codes = [*CODES[:18], "55555", *CODES[18:36]]
    pairs = [
        *zip(connected_codes, connected_codes[1:]),
        *((CODES[3], code) for code in rng.sample(connected_codes, 12)),
        *(rng.sample(connected_codes, 2) for _ in range(8)),
        *(("07001", "07002"), ("07001", "07001"), ("99001", None)),
    ]
    pairs += [(b, a) for a, b in pairs if b and rng.random() < 0.6]
    rows = [
        (*pair, rng.choice([10, 10, 10, 20, 20, 35, 0, -5, None])) for pair in pairs
    ]
    return _table(
        rows, county_fips_code=TEXT, neighbor_fips_code=TEXT, road_km=pa.int32()
    )


def _make_revisions_table(rng: Random) -> pa.Table:
    rows = []
    for revision_id in rng.sample(range(10_000), 700):
        code = rng.choice([CODES[0]] * 20 + CODES + ["77777"])
        measure = rng.choice([*MEASURES, *PROVIDER_MEASURES * 3, *["population"] * 15])
        value = (
            rng.choice(INVALID_NUMERIC_VALUES)
            if rng.random() < 0.2
            else _random_measure_value(rng, measure)
        )
        revised_at = datetime(
            2025, rng.choice([1, 3, 7, 12]), 31, rng.choice([0, 23]), tzinfo=UTC
        )
        delay = timedelta(hours=rng.choice([0, 1, 1, 24, 25, 2000]))
        rows.append(
            (
                revision_id,
                (
                    rng.choice(BAD_KEYS)
                    if rng.random() < 0.06
                    else _random_fips_key(rng, code)
                ),
                rng.choice([*RAW_RELEASES * 5, "2025-2026", None]),
                rng.choice([measure] * 30 + [None, "Population"]),
                value,
                revised_at,
                revised_at + delay,
                rng.choice([None, "typo"]),
            )
        )
    return _table(
        rows + rng.choices(rows, k=60) + rows[:1] * 30,
        revision_id=WHOLE,
        fips_st_cnty=TEXT,
        release_year=TEXT,
        measure_name=TEXT,
        new_value=pa.float64(),
        revised_at=TIME,
        received_at=TIME,
        note=TEXT,
    )


def _make_archive_tables(rng: Random) -> dict[str, pa.Table]:
    defects = {(21, "hf"): "missing", (22, "pop"): "empty", (25, "hp"): "no_key"}
    defects |= {(25, "hf"): "empty", (25, "pop"): "missing"}
    files, lines = [], [(99, "1001,7")]
    for year in range(21, 26):
        for category in CATEGORIES:
            file_id, defect = len(files) + 1, defects.get((year, category))
            columns = _make_header_names(rng, year, category)
            if defect == "no_key":
                columns.remove(KEY)
            fields = [
                _cell(rng, rng.choice([c, c.upper(), c.title()])) for c in columns
            ]
            header = ",".join(fields)
            files.append(
                (
                    file_id,
                    f"20{year}-20{year + 1}",
                    category,
                    f"release {year}/all+areas [csv]/County{category.upper()}.csv",
                    [str(year + offset) for offset in (0, -1, 1, 0, -2)],
                    None if defect == "missing" else header,
                )
            )
            file_lines = ["", " \t", "\xa0"] + (
                [] if defect == "empty" else _make_csv_lines(rng, columns)
            )
            lines += [(file_id, text) for text in file_lines]
    rng.shuffle(lines)
    return {
        "release_files": _table(
            files,
            file_id=WHOLE,
            release_year=TEXT,
            category=TEXT,
            file_path=TEXT,
            year_suffixes=pa.list_(TEXT),
            header_line=TEXT,
        ),
        "csv_lines": _table(
            [(3 * index, *line) for index, line in enumerate(lines)],
            line_id=WHOLE,
            file_id=WHOLE,
            line_text=TEXT,
        ),
    }


def _make_header_names(rng: Random, year: int, category: str) -> list[str]:
    variables = [
        v for v in (*MEASURE_VARIABLES, *EXTRA_VARIABLES) if v.category == category
    ]
    suffixed_columns = [
        f"{base}_{year + offset}"
        for variable in variables
        for base in variable.base_names
        for offset in (0, -1, 1, -3)
        if rng.random() < 0.7
    ]
    place_columns = [name if year < 24 else f"{name}_label" for name in PLACE_COLUMNS]
    columns = [
        KEY,
        *place_columns,
        *suffixed_columns,
        *rng.sample(suffixed_columns, 2),
        f"area_v{year}_20",
        "",
        'a "b", c',
    ]
    rng.shuffle(columns)
    return columns


def _cell(rng: Random, text: str) -> str:
    text = rng.choice(["{}"] * 12 + [" {}", "{}\t", "\xa0{}\x85"]).format(text)
    needs_quotes = "," in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _make_csv_lines(rng: Random, columns: list[str]) -> list[str]:
    def make_field_value(column: str, key: str) -> str:
        if column == KEY:
            return key
        if not column[-2:].isdigit():
            return rng.choice(
                [f"{column[:7]}é{key[-2:]}"] * 9 + ["", 'say "so", ' * 60, '"']
            )
        if rng.random() < 0.15:
            return rng.choice(INVALID_CSV_VALUES)
        if column.startswith("area_"):
            return key[-1:]
        number = rng.choice([0, 0, 1, 2, 7, 30, 4500])
        number_formats = ["{}"] * 8 + ["+{}", "0{}", "{}.", ".{}", "{}e0", "{}E-1"]
        return rng.choice(number_formats).format(number)

    codes = CODES + CODES[:3] + CODES[:1] * 4
    keys = [_random_fips_key(rng, code) for code in codes if rng.random() < 0.9]
    lines = []
    for key in [*keys, "", "", "1001.0", "0001001", "43e01"]:
        fields = [_cell(rng, make_field_value(column, key)) for column in columns]
        lines.append(
            ",".join(rng.choice([fields] * 12 + [fields[:9], [*fields, "", "x"]]))
        )
    return [*lines, *lines[:2], ",,,", '""']


def _make_fips_changes_table(rng: Random) -> pa.Table:
    def make_key() -> str | None:
        code = _random_fips_key(rng, rng.choice([*CODES, "55555"]))
        return rng.choice(BAD_KEYS) if rng.random() < 0.1 else code

    shares = [0.125, 0.25, 0.5, 1.0, 1.0, None, 0.0, -0.5, float("nan"), 40.0]
    changes = [
        (make_key(), make_key(), rng.choice([None, *range(2021, 2027)]))
        for _ in range(150)
    ]
    rows = [
        (n, *change, rng.choice(shares))
        for n, change in enumerate(changes + changes[:60])
    ]
    rng.shuffle(rows)
    return _table(
        rows,
        change_id=WHOLE,
        old_fips_code=TEXT,
        new_fips_code=TEXT,
        change_year=pa.int32(),
        population_share=pa.float64(),
    )
