"""Clustering of counties into contiguous service areas of similar need and sufficient population.

Every county starts as its own area. In each pass, every undersized area proposes a merge with its
lowest-cost neighbor in the same state, then merges with that neighbor or with the areas that chose
it. This at least halves the number of such areas, and the next pass runs on the contracted graph.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.rates import per_10k
from careatlas.operators.components import connected_components
from careatlas.operators.frames import union_by_name
from careatlas.operators.joins import lookup_join
from careatlas.plans.spatial.borders import NEIGHBOR, symmetrize_borders, read_borders
from careatlas.plans.warehouse.panel import PANEL_KEY, filter_latest_release, read_panel
from careatlas.sources.scratch import materialize
from careatlas.vocabulary import COUNTY, STATE

NEED_INDICATORS = ("pct_below_poverty", "pct_uninsured_under65", "unemployment_rate")

# Each of these adds one unit of merge cost: a need difference in standard deviations, a road
# distance, and a number of counties. The distance is also the default for a null road_km.
COST_UNIT_NEED = 0.5
COST_UNIT_KM = 50
COST_UNIT_COUNTIES = 4

# Penalize partners that already meet the minimum population so undersized areas prefer each other.
COST_OF_SUFFICIENT_PARTNER = 0.5


def form_service_areas(
    counties: DataFrame, borders: DataFrame, min_population: int = 100_000
) -> DataFrame:
    """Assign the panel rows of one release to areas, each identified by its smallest county code.

    An area stays below ``min_population``, with ``is_sufficient`` false, only if it has no neighbor
    left in its state or its state is null. ``need`` is the county's mean z-score for poverty,
    uninsurance and unemployment, and ``area_need_spread`` is its standard deviation in the area.
    """
    counties = counties.select(
        *PANEL_KEY, STATE, "population", "providers", *NEED_INDICATORS
    )
    members = _with_need_score(materialize(counties)).fillna(0, "population")
    members = members.withColumn("service_area", F.col(COUNTY))
    for merges in _iter_merge_passes(members, borders, min_population):
        members = _apply_merges(members, "service_area", merges)
    members = materialize(members)
    area_stats = members.groupBy("service_area").agg(
        F.count("*").alias("area_counties"),
        F.sum("population").alias("area_population"),
        per_10k("sum(providers)", "sum(population)").alias("area_providers_per_10k"),
        F.avg("need").alias("area_need"),
        F.stddev_pop("need").alias("area_need_spread"),
        (F.sum("population") >= min_population).alias("is_sufficient"),
    )
    assignments = members.select(*PANEL_KEY, STATE, "need", "service_area")
    return lookup_join(assignments, area_stats, ["service_area"])


def _with_need_score(counties: DataFrame) -> DataFrame:
    """Replace the indicators with their mean z-score, ``need``; a null indicator scores 0."""
    indicators = NEED_INDICATORS
    stat_exprs = [f"array(avg({name}), stddev_pop({name}))" for name in indicators]
    stats = counties.selectExpr(*stat_exprs).first()
    z_scores = [
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
        for name, (mean, stddev) in zip(indicators, stats)
        if stddev
    ]
    return counties.withColumn(
        "need", sum(z_scores, F.lit(0.0)) / len(indicators)
    ).drop(*indicators)


def _iter_merge_passes(
    counties: DataFrame, borders: DataFrame, min_population: int
) -> Iterator[DataFrame]:
    """Yield each pass's merges as a mapping from an area's ``old_name`` to its ``new_name``."""
    # All area and edge metrics are additive, so they can be summed when areas merge.
    areas = counties.selectExpr(
        "service_area", STATE, "1L AS counties", "population", "need"
    )
    edges = symmetrize_borders(borders).selectExpr(
        f"{COUNTY} AS service_area",
        f"{NEIGHBOR} AS partner",
        "1L AS borders",
        f"coalesce(road_km, {COST_UNIT_KM}) AS road_km",
    )
    # Break ties by hash. Using names would point all tied counties one way, forming a long chain.
    tie_breaker = (
        "xxhash64(least(service_area, partner), greatest(service_area, partner))"
    )
    while True:
        candidates = materialize(_compute_merge_costs(edges, areas, min_population))
        if candidates.isEmpty():
            return
        proposals = candidates.groupBy(STATE, "service_area", "population").agg(
            F.expr(f"min_by(partner, (cost, {tie_breaker}, partner)) AS partner")
        )
        components = connected_components(_select_merges(proposals, min_population))
        merges = materialize(
            components.selectExpr("node AS old_name", "component AS new_name")
        )
        yield merges

        areas = materialize(
            _apply_merges(areas, "service_area", merges)
            .groupBy("service_area", STATE)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("counties", "population", "need")
                ]
            )
        )
        edges = (
            _apply_merges(
                _apply_merges(candidates, "service_area", merges), "partner", merges
            )
            .where("service_area <> partner")
            .groupBy("service_area", "partner")
            .agg(*[F.sum(name).alias(name) for name in ("borders", "road_km")])
        )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    return (
        df.join(merges.withColumnRenamed("old_name", column), column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )


def _compute_merge_costs(
    edges: DataFrame, areas: DataFrame, min_population: int
) -> DataFrame:
    """Compute the merge ``cost`` of each edge from an undersized area to a partner in its state.

    The cost is low if the need scores are similar and the merged area is compact: few counties,
    short roads, and many shared borders.
    """
    partners = areas.selectExpr(
        "service_area AS partner", STATE, "struct(counties, population, need) AS other"
    )
    cost_expr = f"""
        abs(need / counties - other.need / other.counties) / {COST_UNIT_NEED}
        + if(other.population >= {min_population}, {COST_OF_SUFFICIENT_PARTNER}, 0)
        + road_km / borders / {COST_UNIT_KM}
        + (counties + other.counties) / {COST_UNIT_COUNTIES}
        + 1 / borders"""
    return (
        edges.join(areas.where(F.col("population") < min_population), "service_area")
        .join(partners, ["partner", STATE])
        .select(
            *edges.columns,
            STATE,
            "population",
            F.round(F.expr(cost_expr), 9).alias("cost"),
        )
    )


def _select_merges(proposals: DataFrame, min_population: int) -> DataFrame:
    """Return the accepted merge proposals as edges. Accepting all would form long chains of areas.

    An area's own proposal is dropped if its incoming proposals would bring it to ``min_population``
    and at least one of them is guaranteed to be accepted.
    """

    def with_incoming_total(
        areas: DataFrame, value_expr: str, total_col: str
    ) -> DataFrame:
        area_key = [STATE, "service_area"]
        incoming = areas.selectExpr(
            STATE, "partner AS service_area", f"{value_expr} AS {total_col}"
        )
        passthrough_aggs = [
            F.max(name).alias(name) for name in areas.columns if name not in area_key
        ]
        return (
            union_by_name([areas, incoming])
            .groupBy(area_key)
            .agg(*passthrough_aggs, F.sum(total_col).alias(total_col))
        )

    remains_undersized = F.expr(
        f"population + coalesce(newcomers, 0) < {min_population}"
    )
    return (
        with_incoming_total(proposals, "population", "newcomers")
        .withColumn("is_sure", remains_undersized)
        .where("partner IS NOT NULL")
        .transform(with_incoming_total, "int(is_sure)", "sure_guests")
        .where("partner IS NOT NULL AND (is_sure OR sure_guests = 0)")
        .select(
            STATE,
            F.least("service_area", "partner"),
            F.greatest("service_area", "partner"),
        )
        .toDF("layer", "low", "high")
        .distinct()
    )


def design_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each state into compact service areas of similar need, using the latest release."""
    counties = filter_latest_release(read_panel(spark, data_dir))
    return form_service_areas(counties, read_borders(spark, data_dir))
