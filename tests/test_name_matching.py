"""The fuzzy join returns exactly the same pairs as a brute-force comparison.

The misspelled names are synthetic test data.
"""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pyarrow.parquet as pq

from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.fuzzy import find_fuzzy_matches
from careatlas.plans.quality.places import recover_keys_by_name
from tests.brute_force import edit_distance
from tests.helpers import assert_same_rows, run_reference_sql

LETTERS = "abñ 𝔸"


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_fuzzy_join_matches_brute_force(spark):
    rng = Random(9)
    references = {
        "".join(rng.choices(LETTERS, k=length)) for length in [*range(26)] * 3
    }
    queries = {add_typos(rng, text) for text in sorted(references) * 12}
    actual = find_fuzzy_matches(
        create_small_dataframe(
            spark, [(1, text) for text in queries], "area INT, sought STRING"
        ),
        create_small_dataframe(
            spark,
            [(area, t) for t in references for area in (1, 2)],
            "area INT, known STRING",
        ),
        ["area"],
    )
    pairs = ((a, b) for a in queries for b in references if abs(len(a) - len(b)) <= 2)
    distances = [(1, a, b, edit_distance(a, b)) for a, b in pairs]
    assert_same_rows(actual.collect(), [row for row in distances if row[-1] <= 2])


def test_recover_keys_by_name(spark, data_dir):
    counties_by_state = defaultdict(set)
    lookup = pq.read_table(f"{data_dir}/fips_codes_all.parquet")
    for code, name, state, level in zip(*lookup.to_pydict().values()):
        if level == "050" and code is not None and name is not None:
            counties_by_state[state].add((name.lower(), code))
    expected = set()
    for row in run_reference_sql("raw_rows", data_dir).to_pylist():
        state, name = row["fips_st"], row["cnty_name"]
        if 1 <= len(row["fips_st_cnty"] or "") <= 5 or state is None or name is None:
            continue
        candidates = counties_by_state["0" + state if len(state) == 1 else state]
        distances = {
            (edit_distance(name.lower(), candidate), code)
            for candidate, code in candidates
        }
        min_distance = min(
            (distance for distance, _ in distances if distance <= 2), default=None
        )
        codes = [code for distance, code in distances if distance == min_distance]
        code = codes[0] if len(codes) == 1 else None
        expected.add((row["release_year"], state, name, min_distance, len(codes), code))
    assert_same_rows(recover_keys_by_name(spark, data_dir).collect(), expected)
