"""Provider shortfalls, safety-net gaps and allocation of new clinicians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.functions.rates import per_10k
from careatlas.operators.allocation import fill_lowest_first
from careatlas.plans.warehouse.fact import SAFETY_NET_MEASURES
from careatlas.plans.warehouse.panel import PANEL_KEY, filter_latest_release, read_panel
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, RELEASE, STATE

# Discipline -> (clinician count column, target residents per clinician).
DISCIPLINES = {
    "primary_care": ("providers", 1_000),
    "dental": ("dentists_private_practice", 5_000),
    "mental_health": ("psychiatrists", 30_000),
}


def compute_shortfall(panel: DataFrame) -> DataFrame:
    """Compute the clinicians needed, rounded up, for each county and discipline below target."""
    stack_args = [
        f"'{name}', {supply_col}, {target}"
        for name, (supply_col, target) in DISCIPLINES.items()
    ]
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (discipline, supply, target)"
    return (
        panel.selectExpr("*", stack_sql)
        .withColumn("unserved_residents", F.expr("population - supply * target"))
        .where("unserved_residents > 0")
        .selectExpr(
            *PANEL_KEY,
            "discipline",
            STATE,
            "population",
            "supply",
            "unserved_residents",
            "ceil(unserved_residents / target) AS clinicians_needed",
        )
    )


def rank_safety_net_gaps(panel: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank counties with no safety-net facility by uninsured residents, highest first.

    Returns the ``top_n`` counties per release and state. A null facility count means unknown, not
    0. Spark applies the limit within each task before the shuffle, so large states cause no skew.
    """
    uninsured = F.expr("(population - population_65plus) * pct_uninsured_under65 / 100")
    rank_window = Window.partitionBy(RELEASE, STATE).orderBy(
        F.desc("uninsured_residents"), COUNTY
    )
    return (
        panel.where(" AND ".join(f"{facility} = 0" for facility in SAFETY_NET_MEASURES))
        .withColumn("uninsured_residents", uninsured)
        .where(f"{STATE} IS NOT NULL AND uninsured_residents > 0")
        .withColumn("priority", F.row_number().over(rank_window))
        .where(F.col("priority") <= top_n)
        .select(
            RELEASE,
            STATE,
            "priority",
            COUNTY,
            "county_name",
            "uninsured_residents",
            "density",
        )
    )


def allocate_posts(counties: DataFrame, providers_per_post: int = 20) -> DataFrame:
    """Greedily allocate each state's new posts, each to the county with the lowest current density.

    ``counties`` must contain the panel rows of a single release. A state gets one post for every
    ``providers_per_post`` existing providers.
    """
    recipients = materialize(
        counties.where(f"population > 0 AND {STATE} IS NOT NULL").selectExpr(
            f"{STATE} AS pool",
            f"{COUNTY} AS recipient",
            "providers AS held",
            "population AS size",
        )
    )
    budgets = recipients.groupBy("pool").agg(
        F.floor(F.sum("held") / providers_per_post).alias("budget")
    )
    return (
        fill_lowest_first(recipients, budgets)
        .withColumn("providers_per_10k_after", per_10k("held + units", "size"))
        .selectExpr(
            f"recipient AS {COUNTY}",
            f"pool AS {STATE}",
            "held AS providers",
            "units AS new_posts",
            "providers_per_10k_after",
        )
    )


def provider_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each county's clinician shortfall in primary, dental and mental health care."""
    return compute_shortfall(read_panel(spark, data_dir))


def top_safety_net_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's top five counties with no safety-net facility, by uninsured residents."""
    return rank_safety_net_gaps(read_panel(spark, data_dir))


def allocate_new_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a 5% increase in each state's providers, lowest-density counties first."""
    return allocate_posts(filter_latest_release(read_panel(spark, data_dir)))
