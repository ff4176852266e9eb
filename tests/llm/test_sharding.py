"""Shards are balanced, row positions are contiguous, and rebalancing moves little data."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from careatlas.llm import queries, sharding
from careatlas.llm.sharding import SlotLoads, SlotMapStore, write_shards
from careatlas.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_rebalance_updates_slot_map_incrementally_and_retains_versions(spark, tmp_path):
    sizes = (
        np.random.default_rng(0).lognormal(10, 0.5, sharding.NUM_SLOTS).astype(np.int64)
    )
    loads = SlotLoads(np.ones_like(sizes), sizes)
    store = SlotMapStore(spark, str(tmp_path))

    def get_moved_fraction(old_map, new_map):
        return sizes[new_map.moved_since(old_map)].sum() / sizes.sum()

    initial, unchanged, scaled_up, scaled_down = (
        store.rebalance(loads, num_shards) for num_shards in (16, 16, 17, 15)
    )
    assert unchanged == initial and store.versions() == [1, 2, 3]
    assert [store.read(version) for version in store.versions()] == [
        initial,
        scaled_up,
        scaled_down,
    ]
    assert (
        get_moved_fraction(initial, scaled_up) < 1.2 / 17
        and get_moved_fraction(scaled_up, scaled_down) < 2.2 / 17
    )
    for slot_map in (initial, scaled_up, scaled_down):
        shard_sizes = np.bincount(slot_map.shard_of, sizes)
        assert (
            len(shard_sizes) == slot_map.shards
            and np.ptp(shard_sizes) <= 0.001 * shard_sizes.mean()
        )
    with pytest.raises(ValueError, match="slots"):
        store.rebalance(SlotLoads(sizes[:5], sizes[:5]), 16)


def test_writes_each_edge_case_row_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_BYTES", 2000)
    duplicates = [(n, generate_text(20, "copy")) for n in range(200)]
    edge_cases = [
        *[(None, text) for text in EDGE_CASE_TEXTS],
        *[(1, "again")] * 2,
        (-1, "long " * 50_000),
    ]
    docs_df = with_clashing_columns(documents(spark, duplicates + edge_cases))
    loads = SlotLoads.of(docs_df)
    slot_map = SlotMapStore(spark, str(tmp_path / "maps")).rebalance(loads, 4)
    rows = write_shards(docs_df, str(tmp_path / "shards"), slot_map, loads).collect()
    assert Counter(row[:-3] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert all(row.shard == slot_map.shard_of[row.virtual_slot] for row in rows)
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert len({row.shard for row in rows if row.text == duplicates[0][1]}) >= 3


def test_empty_table_produces_empty_shards_and_balanced_slot_map(spark, tmp_path):
    docs_df = documents(spark, [])
    loads = SlotLoads.of(docs_df)
    slot_map = SlotMapStore(spark, str(tmp_path / "maps")).rebalance(loads, 16)
    assert set(Counter(slot_map.shard_of).values()) == {sharding.NUM_SLOTS // 16}
    assert (
        write_shards(docs_df, str(tmp_path / "shards"), slot_map, loads).collect() == []
    )


def test_job_balances_shard_sizes_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    rows = queries.stored_shards(spark, sample_dir).collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 1, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 16 and np.ptp(shard_sizes) <= 0.001 * shard_sizes.mean()
