"""Allocate integer units by water-filling, without iterating over individual units.

A recipient claims its k-th additional unit at level ``(held + k) / size``, and the budget goes to
the lowest claims. With fractional units, the fill level for any budget has a closed form. Two such
levels bound the true cutoff. Claims below the lower bound are granted outright, and only the few
per recipient that fall between the bounds are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.operators.distributions import cumulative_distribution
from careatlas.operators.joins import with_summary
from careatlas.operators.scans import OrderedGroups, Scan


def fill_lowest_first(recipients: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the recipients with their allocated ``units``; ties go to the smaller recipient id.

    ``recipients`` has ``pool``, ``recipient``, ``held`` and a positive ``size``. ``budgets`` has
    ``pool`` and an integer ``budget``; it is broadcast, so the pools must be a small, fixed set.
    """

    def build_fill_level_sql(amount: str) -> str:
        return f"min(({amount} + held_before + held) / (size_before + size))"

    level_distribution = cumulative_distribution(
        recipients.withColumn("level", F.expr("held / size")),
        ["pool"],
        "level",
        held="sum(held)",
        size="sum(size)",
    )
    # Rounding up to whole units adds less than one unit per recipient.
    bounds = (
        with_summary(level_distribution, budgets, ["pool"])
        .groupBy("pool", "budget")
        .agg(
            F.expr(
                f"{build_fill_level_sql('greatest(budget - rows_total, 0)')} AS low"
            ),
            F.expr(f"{build_fill_level_sql('budget')} AS high"),
        )
    )
    claims = (
        with_summary(recipients, bounds, ["pool"])
        .withColumn("certain", F.expr("greatest(floor(low * size - held), 0)"))
        .withColumn("possible", F.expr("greatest(ceil(high * size - held), 0)"))
        .withColumn("k", F.explode(F.sequence("certain", "possible")))
        .selectExpr(
            *recipients.columns,
            "budget",
            "k",
            "(held + k) / size AS level",
            "if(k = certain, certain, 0) AS granted",
        )
    )
    return (
        OrderedGroups.of(claims, ["pool"], ["level", "recipient", "k"])
        .scan(
            lower_claims=Scan("sum", "1", "before"),
            all_granted=Scan("sum", "granted", "all"),
        )
        .rows()
        .groupBy(*recipients.columns)
        .agg(
            F.expr(
                "sum(granted) + count_if(all_granted + lower_claims < budget) AS units"
            )
        )
    )
