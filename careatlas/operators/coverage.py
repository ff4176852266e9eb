"""Greedy maximum coverage, selecting multiple sites per pass over the data.

Selecting a site can only lower the marginal gains of other sites. Sites can therefore be picked
from a shortlist of the current best for as long as they outrank the best site outside it. The
result is identical to recomputing all gains after every pick.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from careatlas.sources.scratch import materialize

SHORTLIST_SITES = 256
MAX_OVERLAPS = 2**16


def greedy_cover(
    reach: DataFrame, max_sites: int, shortlist_size: int = SHORTLIST_SITES
) -> list[tuple[str, float]]:
    """Return the selected sites in order, each with its marginal gain in covered weight.

    ``reach`` has one row per ``site`` and uncovered ``target`` that it would cover, with the
    target's positive ``weight``. Ties go to the smaller site id.
    """
    selected: list[tuple[str, float]] = []
    while len(selected) < max_sites:
        if selected:
            covered = reach.where(
                F.col("site").isin([site for site, _ in selected])
            ).select("target")
            reach = reach.join(covered, "target", "left_anti")
        reach = materialize(reach)
        gains = reach.groupBy("site").agg(F.sum("weight").alias("gain"))
        ranking = gains.orderBy(F.desc("gain"), "site").take(shortlist_size + 1)
        if not ranking:
            break
        selected += islice(
            _iter_guaranteed_picks(reach, ranking, shortlist_size),
            max_sites - len(selected),
        )
    return selected


def _iter_guaranteed_picks(
    reach: DataFrame, ranking: list[Row], size: int
) -> Iterator[tuple[str, float]]:
    # Aggregate targets covered by the same set of shortlisted sites into one row. Halve the
    # shortlist if there are more than MAX_OVERLAPS rows; 16 sites can never exceed that limit.
    overlaps = (
        reach.where(F.col("site").isin([row.site for row in ranking[:size]]))
        .groupBy("target", "weight")
        .agg(F.sort_array(F.collect_list("site")).alias("sites"))
        .groupBy("sites")
        .agg(F.sum("weight").alias("weight"))
        .take(MAX_OVERLAPS + 1)
    )
    if len(overlaps) > MAX_OVERLAPS:
        yield from _iter_guaranteed_picks(reach, ranking, size // 2)
        return
    cutoff = (
        (-ranking[size].gain, ranking[size].site) if size < len(ranking) else (0.0, "")
    )
    best = (-ranking[0].gain, ranking[0].site)
    while best < cutoff:
        yield best[1], -best[0]
        overlaps = [overlap for overlap in overlaps if best[1] not in overlap.sites]
        gains: Counter[str] = Counter()
        for overlap in overlaps:
            gains.update(dict.fromkeys(overlap.sites, overlap.weight))
        best = min(((-gain, site) for site, gain in gains.items()), default=cutoff)
