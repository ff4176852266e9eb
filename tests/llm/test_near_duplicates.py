"""Near-duplicate groups match a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from careatlas.llm import queries
from careatlas.llm.components import contract_to_stars
from careatlas.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows, percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in shingles
    )


def mutate_text(text, num_changes, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_rows():
    base_text = generate_text(200, "base")
    shared_prefix = generate_text(100, "passage")
    long_text = generate_text(30_000, "long")
    chain_words = generate_text(700, "road").split()
    texts = [
        *EDGE_CASE_TEXTS,
        *["Same TEXT\ttwice ", "É a", "é a", "a\x1cb", "a b", "a\xa0b", None, ""],
        *[base_text] * 40,
        *[mutate_text(base_text, seed % 6, seed) for seed in range(90)],
        *[mutate_text(generate_text(200, "absent"), 2, seed) for seed in range(25)],
        *[
            f"{shared_prefix} {generate_text(4 + seed % 30, seed)}"
            for seed in range(90)
        ],
        *[" ".join(chain_words[start : start + 200]) for start in range(0, 500, 14)],
        *[" ".join(chain_words[:end]) for end in (24, 21, 104, 84)],
        *[
            long_text,
            mutate_text(long_text, 400, 1),
            f"{generate_text(3000, 'long')} {generate_text(27_000, 'other')}",
        ],
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_brute_force_on_duplicates_chains_and_shared_passages(
    spark, hard_rows, percent
):
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, hard_rows)), SimilarityConfig(percent)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force(hard_rows, percent)


def test_keeps_one_row_per_group_with_small_blocks_and_no_broadcasts(
    spark, hard_rows, tiny_tasks, plans, monkeypatch
):
    monkeypatch.setattr("careatlas.llm.near_duplicates.BLOCK_SHINGLES", 1000)
    docs_df = with_clashing_columns(documents(spark, hard_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = {row[0] for row in brute_force(hard_rows, 80) if row[3]}
    assert sorted(deduplicated_df.collect()) == [
        row for row in docs_df.collect() if row.doc_id in expected_ids
    ]
    assert not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in plans(deduplicated_df)
    )


def test_handles_null_and_duplicate_ids(spark):
    a = generate_text(50, "a")
    b = generate_text(50, "b")
    docs_df = documents(
        spark, [(1, a), (1, a), (2, a), (2, b), (3, b), (None, a), (4, None), (4, "")]
    )
    groups_df = (
        find_near_duplicate_groups(docs_df)
        .select("doc_id", "component_id", "kept")
        .orderBy("doc_id")
    )
    assert [tuple(row) for row in groups_df.collect()] == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        *[(4, 4, True)] * 2,
    ]
    deduplicated_rows = (
        drop_near_duplicates(with_clashing_columns(docs_df)).orderBy("doc_id").collect()
    )
    assert [row[:2] for row in deduplicated_rows] == [(None, a), (1, a), (4, "")]


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_tensoring_reuses_hashes_across_lsh_tables():
    config = SimilarityConfig(percent=85)
    assert 2 * (1 - 0.85**3) ** config.halves <= config.miss
    assert (config.halves**2, 2 * config.halves * config.hashes_per_half) == (256, 96)


def test_contracts_long_chains_to_stars(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        sorted(pair) for chain in (nodes[:150], nodes[150:]) for pair in pairwise(chain)
    ]
    star_edges = contract_to_stars(
        create_small_dataframe(spark, edges, "low LONG, high LONG")
    ).collect()
    components = (nodes[:150], nodes[150:])
    assert sorted(star_edges) == sorted(
        (min(c), n) for c in components for n in c if n != min(c)
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    actual = queries.near_duplicate_report(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows, 85)
