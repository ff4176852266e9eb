"""Expressions for exact decimal measures, provider totals and per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careatlas.vocabulary import PROVIDER_MEASURES

# 17 integer and 9 fractional digits. Summing four values gives DECIMAL(29, 9), the widest dividend
# for which Spark's decimal division still keeps a scale of 9.
EXACT_TYPE = "DECIMAL(26, 9)"
EXACT_SUM_TYPE = "DECIMAL(29, 9)"
VALUE_LIMIT = 10**17

RESIDENTS_PER_RATE = 10_000


def exact_sql(measure: str) -> str:
    """Return the SQL expression for ``exact``."""
    return f"try_cast({measure} AS {EXACT_TYPE})"


def exact(measure: str) -> Column:
    """Cast a measure to a decimal with scale 9; null for NaN, infinities and magnitudes >= 1e17."""
    return F.expr(exact_sql(measure))


def plausible(measure: str) -> Column:
    """Cast a measure to double, returning null outside the range [0, 1e17).

    This nulls out negative missing-value sentinels, infinities and NaN, which Spark treats as
    greater than any other number.
    """
    return F.expr(
        f"CASE WHEN {measure} >= 0 AND {measure} < {VALUE_LIMIT} THEN double({measure}) END"
    )


def finite(measure: str) -> Column:
    """Cast a measure to double, returning null if it is NaN or infinite."""
    return F.expr(
        f"CASE WHEN abs(double({measure})) < double('Infinity') THEN double({measure}) END"
    )


def provider_total() -> Column:
    """Sum the four provider measures, treating nulls as 0."""
    return F.expr(
        " + ".join(f"coalesce({measure}, 0)" for measure in PROVIDER_MEASURES)
    )


def providers_fully_reported() -> Column:
    """Check whether all four provider measures are non-null."""
    return F.expr(
        " AND ".join(f"{measure} IS NOT NULL" for measure in PROVIDER_MEASURES)
    )


def density(providers: str, population: str) -> Column:
    """Compute providers per 10,000 residents to two decimal places; null unless population > 0.

    Uses decimal division with nine fractional digits before multiplying. Doubles would be off by
    0.01 in about one case in 2,000.
    """
    dividend, divisor = (
        f"CAST({name} AS {EXACT_SUM_TYPE})" for name in (providers, population)
    )
    rate_sql = f"round(try_divide({dividend}, {divisor}) * {RESIDENTS_PER_RATE}, 2)"
    return F.expr(f"CASE WHEN {population} > 0 THEN {rate_sql} END")


def per_10k(amount: str, population: str) -> Column:
    """Compute an unrounded rate per 10,000 residents."""
    return F.expr(f"try_divide({RESIDENTS_PER_RATE} * ({amount}), {population})")


def sum_or_zero(value: str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.expr(f"coalesce(sum({value}), 0)")


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the weighted mean of a group's non-null values, or null if there are none."""
    return F.expr(
        f"try_divide(sum({value} * {weight}), sum({weight}) FILTER (WHERE {value} IS NOT NULL))"
    )
