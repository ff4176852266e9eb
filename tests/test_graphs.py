"""Test graph operators against brute-force results, including graphs partitioned into many tiles."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from careatlas.operators import coverage
from careatlas.operators.components import connected_components
from careatlas.operators.frames import create_small_dataframe
from careatlas.operators.kernels import tile_routes
from careatlas.operators.routes import find_nearest_sources
from careatlas.operators.smoothing import smooth_over_graph
from careatlas.operators.tiles import PartitionedTiles, Tiles
from careatlas.session import ROWS_PER_TASK, setting
from tests import brute_force
from tests.helpers import assert_same_rows

NODES = [f"n{number:03}" for number in range(130)]


@pytest.fixture(params=[8, 1000], ids=["split", "whole"])
def any_tiles(spark, request):
    with setting(spark, ROWS_PER_TASK, request.param):
        yield


def make_edges_df(spark, **edges_by_layer):
    rows = [(layer, *edge) for layer, edges in edges_by_layer.items() for edge in edges]
    return create_small_dataframe(
        spark, rows, "layer STRING, low STRING, high STRING, length INT"
    )


@pytest.fixture(scope="module")
def edges():
    """Return edges for a long chain, a hub with a third of all edges, and a separate component.

    The last node is isolated.
    """
    rng = Random(4)
    pairs = [
        *zip(NODES[:99], NODES[1:100]),
        *((node, NODES[110]) for node in NODES[60:110]),
        *zip(NODES[120:128], NODES[121:129]),
    ]
    return [(low, high, rng.choice([1, 1, 2, 5])) for low, high in pairs]


def test_hub_node_spans_multiple_tiles(spark, edges):
    with setting(spark, ROWS_PER_TASK, 8):
        tiles = Tiles.of(make_edges_df(spark, only=edges))
    hub = tiles.members.where(f"node = '{NODES[110]}'").first()
    assert hub.degree == 50 and hub.tile_count > 1


def test_connected_components_on_chains_with_shuffled_node_ids(spark, any_tiles):
    node_ids = [f"n{number}" for number in Random(5).sample(range(1000), 400)]
    chains = [node_ids[:300], node_ids[300:398], node_ids[398:]]
    chain_edges = [(*sorted(pair), 1) for chain in chains for pair in pairwise(chain)]
    edges_by_layer = {
        "long": chain_edges,
        "broken": chain_edges[:40] + chain_edges[41:60],
    }
    expected = [
        (layer, *label)
        for layer, layer_edges in edges_by_layer.items()
        for label in brute_force.label_components(layer_edges).items()
    ]
    assert_same_rows(
        connected_components(make_edges_df(spark, **edges_by_layer)).collect(), expected
    )


def make_sources_df(spark, **sources_by_search):
    rows = [
        (search, node) for search, nodes in sources_by_search.items() for node in nodes
    ]
    return create_small_dataframe(spark, rows, "search STRING, node STRING")


def test_routes_cross_tiles_and_break_ties_by_source(spark, any_tiles, edges):
    sources_by_search = {
        "end": NODES[:1],
        "ties": NODES[::4],
        "alone": NODES[-1:],
        "none": [],
    }
    for graph_edges in (edges, []):
        actual_df = find_nearest_sources(
            make_sources_df(spark, **sources_by_search),
            make_edges_df(spark, all=graph_edges).drop("layer"),
        )
        expected = [
            (search, node, *route)
            for search, nodes in sources_by_search.items()
            for node, route in brute_force.find_shortest_routes(
                nodes, graph_edges
            ).items()
        ]
        assert_same_rows(actual_df.collect(), expected)


def test_route_search_visits_only_frontier_tiles(spark, edges, monkeypatch):
    visited_tiles = []
    original_visit = PartitionedTiles.visit

    def spy(self, messages_df, *args):
        visited_tiles.append({row.tile for row in messages_df.collect()})
        return original_visit(self, messages_df, *args)

    monkeypatch.setattr(PartitionedTiles, "visit", spy)
    with setting(spark, ROWS_PER_TASK, 8):
        routes_df = find_nearest_sources(
            make_sources_df(spark, end=NODES[:1]), make_edges_df(spark, all=edges[:99])
        )
    assert visited_tiles == [{0}, {1}, {2}, {0, 1, 2}] and routes_df.count() == 100


def test_searches_on_same_tile_run_in_separate_partitions(
    spark, any_tiles, edges, monkeypatch
):
    search_partitions = set()
    original_visit = PartitionedTiles.visit

    def spy(self, *args):
        result_df = original_visit(self, *args)
        search_partitions.update(
            result_df.where("tile = 0")
            .select("search", F.spark_partition_id())
            .collect()
        )
        return result_df

    monkeypatch.setattr(PartitionedTiles, "visit", spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    sources_df = make_sources_df(
        spark, first=NODES[:1], second=NODES[1:2], third=NODES[2:3]
    )
    assert (
        find_nearest_sources(sources_df, make_edges_df(spark, all=edges[:60])).count()
        == 3 * 61
    )
    assert (
        len(search_partitions)
        == len({partition_id for _, partition_id in search_partitions})
        == 3
    )


def test_visit_shuffles_messages_but_not_edges(spark, edges, plans):
    schema = "layer STRING, tile INT, search STRING, node STRING, distance BIGINT, source STRING"
    messages_df = create_small_dataframe(
        spark, [("only", 0, "", NODES[0], 0, NODES[0])], schema
    )
    with setting(spark, ROWS_PER_TASK, 8):
        tiles = Tiles.of(make_edges_df(spark, only=edges))
    with tiles.held(tiles.shared_members) as cached_tiles:
        result_df = cached_tiles.visit(
            messages_df, tile_routes, schema.split("INT, ", 1)[1]
        )
        assert result_df.collect()
        plan = plans(result_df)[-1]
    plan_above_cache, _ = plan.split("InMemoryTableScan", 1)
    assert "ShuffledHashJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_smoothing_fills_long_gaps_and_leaves_all_null_components_null(
    spark, any_tiles, edges
):
    rng = Random(6)
    values = {node: float(rng.randint(0, 60)) for node in NODES}
    values |= dict.fromkeys([*NODES[5:58], NODES[110], *NODES[120:129]])
    edges_by_layer = {"linked": edges, "bare": []}
    rows = [(layer, *item) for layer in edges_by_layer for item in values.items()]
    nodes_df = create_small_dataframe(
        spark, rows, "layer STRING, node STRING, value DOUBLE"
    )
    actual_df = smooth_over_graph(
        nodes_df, make_edges_df(spark, **edges_by_layer)
    ).drop("value")
    expected = [
        (layer, *item)
        for layer, layer_edges in edges_by_layer.items()
        for item in brute_force.solve_smoothing(values, layer_edges).items()
    ]
    assert_same_rows(actual_df.collect(), expected, tolerance=1e-7)


@pytest.mark.parametrize(("shortlist", "max_overlaps"), [(256, 2**16), (6, 4)])
def test_greedy_cover_is_independent_of_shortlist_size(
    spark, monkeypatch, shortlist, max_overlaps
):
    monkeypatch.setattr(coverage, "MAX_OVERLAPS", max_overlaps)
    rng = Random(7)
    weights = {node: float(rng.choice([1, 1, 2, 9])) for node in NODES[:30]}
    targets_by_site = {site: rng.sample(list(weights), 4) for site in NODES[:25]}
    rows = [
        (site, target, weights[target])
        for site in targets_by_site
        for target in targets_by_site[site]
    ]
    df = create_small_dataframe(
        spark, rows, "site STRING, target STRING, weight DOUBLE"
    )
    assert coverage.greedy_cover(df, 7, shortlist) == brute_force.greedy_cover(
        targets_by_site, weights, 7
    )
