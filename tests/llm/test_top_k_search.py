"""The Voronoi join matches brute-force search exactly and limits replication where possible."""

from __future__ import annotations

import math

import numpy as np
import pytest

from careatlas.llm import queries
from careatlas.llm.top_k_search import quantize, route_candidates, top_inner_products
from careatlas.operators.frames import create_small_dataframe
from careatlas.session import ROWS_PER_TASK, setting
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import with_clashing_columns


def vectors(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id LONG, vector ARRAY<LONG>, group INT, cell INT"
    )


def brute_force(query_rows, rows, k):
    neighbors = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(neighbors)


def run_search(spark, query_rows, rows, k, **options):
    neighbors_df = top_inner_products(
        vectors(spark, query_rows), vectors(spark, rows), k, **options
    )
    return sorted(map(tuple, neighbors_df.collect()))


def test_search_is_exact_with_low_replication_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 16))
    points = centers[rng.integers(12, size=3000)] + rng.normal(
        scale=0.03, size=(3000, 16)
    )
    points *= 1000 / np.linalg.norm(points, axis=1, keepdims=True)
    rows = list(enumerate(points.astype(int).tolist()))
    query_rows = rows[::20]
    assert run_search(spark, query_rows, rows, 10, queries_per_group=15) == brute_force(
        query_rows, rows, 10
    )

    routes = route_candidates(vectors(spark, query_rows), vectors(spark, rows), 10, 15)
    num_groups = routes.queries.select("group").distinct().count()
    assert num_groups >= 10 and routes.candidates.count() < num_groups * len(rows) / 3


def test_handles_ties_skew_and_unequal_lengths_in_small_blocks(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(-3, 4, size=(200, 3)) * rng.integers(1, 50, size=(200, 1))
    ).tolist()
    rows = list(
        enumerate([*points, *[[5, 5, 5]] * 100, [0, 0, 0], [], [7], [2**30, 1, 1]])
    )
    query_rows = [*rows[:-4:3], *rows[-4:], (-1, [2**30 + 1, 0, 1])]
    with setting(spark, ROWS_PER_TASK, 20):
        actual = run_search(spark, query_rows, rows, 5, queries_per_group=10)
    assert actual == brute_force(query_rows, rows, 5)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [2]),
        (1, [2]),
        (1, [9]),
        (2, [-3]),
        (3, None),
        (4, [None]),
        (None, [5]),
    ]
    assert run_search(spark, rows, rows, 10) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert run_search(spark, rows[:1], rows[:1], 10) == []
    assert run_search(spark, [], rows, 10) == run_search(spark, rows, [], 10) == []


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(OverflowError):
        run_search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    rows = enumerate([[0.5, -0.0001, 1.0], *invalid_vectors])
    embeddings_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    )
    assert quantize(embeddings_df).collect() == [(0, [512, -1, 1024])]


def test_job_matches_reference_sql(spark, sample_dir):
    actual = queries.nearest_embeddings(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_dir))
