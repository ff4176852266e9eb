"""Test CSV parsing, key normalization and decimal rates. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from careatlas.functions.cells import cell_text, number, split_cells, unquote_sql
from careatlas.functions.keys import (
    county_code,
    get_key_variants,
    normal_key,
    padded_key,
)
from careatlas.functions.rates import density, exact, plausible
from careatlas.operators.frames import create_small_dataframe


def apply_column_function(spark, column_fn, values, data_type="STRING"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return dict(zip(values, (row[0] for row in df.select(column_fn("x")).collect())))


def test_number_parses_only_plain_finite_values(spark):
    valid = {
        "5": 5,
        "+5": 5,
        "05": 5,
        "5.": 5,
        ".5": 0.5,
        "5e0": 5,
        "1E-1": 0.1,
        "-9": -9,
    }
    invalid = ["", "5\n", None, *". NA nan inf 1e999 7d 1f 1,234 0x10 ² e5".split()]
    assert apply_column_function(spark, number, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_cell_text_unquotes_and_trims_unicode_whitespace(spark):
    expected = {
        '" 5\t"': "5",
        "\xa0Doña Ana\x85": "Doña Ana",
        '"a ""b"""': 'a "b"',
        '""': "",
        '5"': '5"',
    }
    assert apply_column_function(spark, cell_text, list(expected)) == expected


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = Random(1)

    def make_cell():
        return "".join(rng.choices('a,"" é', k=rng.randint(0, 4)))

    rows = [[make_cell() for _ in range(rng.randint(2, 6))] for _ in range(500)]
    rows.append(["1", 'a long, "quoted" remark ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = create_small_dataframe(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line STRING"
    )
    cells_df = lines_df.withColumn("cells", split_cells("line")).select(
        F.expr(f"transform(cells, c -> {unquote_sql('c')})")
    )
    assert [row[0] for row in cells_df.collect()] == rows


def test_strips_leading_zeros_only_from_all_digit_keys(spark):
    expected = {
        "01001": "1001",
        "00000": "0",
        "0X1": "0X1",
        "03017.0": "03017.0",
        "": None,
        None: None,
    }
    assert apply_column_function(spark, normal_key, list(expected)) == expected


def test_padded_key_truncates_long_keys_and_county_code_rejects_them(spark):
    keys = ["1001", "10001.0", "", None]
    assert list(apply_column_function(spark, padded_key, keys).values()) == [
        "01001",
        "10001",
        "00000",
        None,
    ]
    assert list(apply_column_function(spark, county_code, keys).values()) == [
        "01001",
        None,
        None,
        None,
    ]


def test_get_key_variants():
    assert (
        get_key_variants("101") == get_key_variants("00101") == ["00101", "0101", "101"]
    )
    assert get_key_variants("43E07") == ["43E07"]
    assert get_key_variants("1001.0") == ["1001.0"]


def test_exact_rounds_to_nine_decimal_places_and_nulls_unrepresentable_values(spark):
    valid = {-9.0: Decimal(-9), 0.1: Decimal("0.1")}
    valid |= {5e-10: Decimal("1e-9"), -5e-10: Decimal("-1e-9")}
    invalid = [float("nan"), float("inf"), 1e17, -1e17]
    assert apply_column_function(spark, exact, [*valid, *invalid], "DOUBLE") == {
        **valid,
        **dict.fromkeys(invalid),
    }
    max_integer = 10**17 - 1
    assert apply_column_function(spark, exact, [max_integer], "BIGINT") == {
        max_integer: Decimal(max_integer)
    }


def test_plausible_measures_are_finite_and_non_negative(spark):
    values = [0.0, 2.5, -1.0, float("nan"), float("inf"), 1e17]
    assert list(apply_column_function(spark, plausible, values, "DOUBLE").values()) == [
        0,
        2.5,
        *[None] * 4,
    ]


def test_density_matches_decimal_arithmetic_at_scale_nine(spark):
    def compute_expected_density(providers, population):
        if not population or population < 0:
            return None
        quotient = (Decimal(providers) / population).quantize(
            Decimal("1e-9"), ROUND_HALF_UP
        )
        return (quotient * 10_000).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = Random(2)
    pairs = [
        (rng.randint(-20, 3000) / 2, rng.randint(1, 900_000)) for _ in range(20_000)
    ]
    pairs += [
        (0.0, 10),
        (1.0, 0),
        (1.0, -9),
        (1.0, None),
        (1.0, 80_000),
        (-1.0, 80_000),
        (9e16, 1),
    ]
    df = create_small_dataframe(spark, pairs, "providers DOUBLE, population BIGINT")
    actual = [row[0] for row in df.select(density("providers", "population")).collect()]
    assert actual == [compute_expected_density(*pair) for pair in pairs[:-1]] + [
        Decimal("9e20")
    ]
