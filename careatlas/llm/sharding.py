"""Hash-based sharding with a fixed number of virtual slots.

A record's slot is derived from its id and never changes. Adding or removing shards, or correcting
data skew, only updates the small slot-to-shard map, and each update is saved as a new version.
Rebalancing therefore moves a small number of whole slots.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careatlas.llm.frames import get_unused_column_name
from careatlas.operators.frames import create_small_dataframe
from careatlas.sources.files import (
    create_text_file,
    join_path,
    literal_path,
    glob_paths,
    read_text,
)

NUM_SLOTS = 8192
TOLERANCE = 0.001
FILE_BYTES = 64 * 1024**2


@dataclass(frozen=True)
class SlotLoads:
    """Row count and byte size of each slot."""

    rows: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, num_slots: int = NUM_SLOTS) -> SlotLoads:
        """Compute loads over all documents. Allow a few hundred slots per shard at peak scale."""
        totals = docs.groupBy(virtual_slot(num_slots)).agg(
            F.count("*"), F.sum(record_size())
        )
        stats = np.zeros((2, num_slots), np.int64)
        for slot, *slot_stats in totals.collect():
            stats[:, slot] = slot_stats
        return cls(*stats)


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from each slot to a shard id from 0 to ``shards`` - 1."""

    version: int
    shards: int
    shard_of: list[int]

    def moved_since(self, earlier: SlotMap) -> list[int]:
        """Return the slots whose shard assignment differs from the ``earlier`` version."""
        return np.flatnonzero(np.not_equal(self.shard_of, earlier.shard_of)).tolist()


@dataclass(frozen=True)
class SlotMapStore:
    """Version history of a slot map, stored as JSON files in a directory."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """List the stored versions in ascending order, starting at 1."""
        filenames = glob_paths(self.spark, self.folder, "[0-9]*.json")
        return sorted(int(name.removesuffix(".json")) for name in filenames)

    def read(self, version: int) -> SlotMap:
        """Read the given version of the slot map."""
        return SlotMap(**json.loads(read_text(self.spark, self._path(version))))

    def rebalance(
        self, loads: SlotLoads, num_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Rebalance the latest map for ``loads``, or create one, and save it as the next version.

        Slots move until the largest and smallest shards differ by at most ``tolerance`` times the
        mean byte size, or are as close as whole slots allow. An unchanged map keeps its version.
        """
        if num_shards < 1:
            raise ValueError("there must be at least one shard")
        versions = self.versions()
        latest = (
            self.read(versions[-1])
            if versions
            else SlotMap(0, 0, [num_shards] * len(loads.sizes))
        )
        if len(latest.shard_of) != len(loads.sizes):
            raise ValueError(
                f"the map has {len(latest.shard_of)} slots, which cannot change"
            )
        slot_to_shard = np.array(latest.shard_of)
        _place_unassigned_slots(slot_to_shard, loads.sizes, num_shards)
        _rebalance_shards(slot_to_shard, loads.sizes, num_shards, tolerance)
        if (num_shards, slot_to_shard.tolist()) == (latest.shards, latest.shard_of):
            return latest
        updated = SlotMap(latest.version + 1, num_shards, slot_to_shard.tolist())
        create_text_file(
            self.spark, self._path(updated.version), json.dumps(asdict(updated))
        )
        return updated

    def _path(self, version: int) -> str:
        return join_path(self.folder, f"{version:06d}.json")


def virtual_slot(num_slots: int = NUM_SLOTS) -> Column:
    """Compute a document's slot by hashing its id, or its text if the id is null."""
    id_hash = F.when(
        F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"))
    )
    return F.pmod(id_hash.otherwise(F.xxhash64("text")), F.lit(num_slots)).cast("int")


def record_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one for the record terminator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def assign_shards(docs: DataFrame, slot_map: SlotMap, loads: SlotLoads) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within the shard.

    ``loads`` must be computed from ``docs``. Each shard is ordered by slot, id and text hash. Tasks
    process runs of slots, so a shard need not go through a single task. Rows with the same id share
    a slot but get distinct positions. Shards may be empty.
    """
    slot_col = get_unused_column_name(docs, "_slot")
    plan_col = get_unused_column_name(docs, "_plan")
    run_col = get_unused_column_name(docs, "_run")
    slot_runs = list(_iter_slot_runs(slot_map, loads))
    schema = (
        f"{slot_col} INT, {run_col} INT, {plan_col} STRUCT<shard: INT, first: BIGINT>"
    )
    window = Window.partitionBy(run_col).orderBy(slot_col, "doc_id", F.xxhash64("text"))
    return (
        docs.withColumn(slot_col, virtual_slot(len(slot_map.shard_of)))
        .join(
            F.broadcast(create_small_dataframe(docs.sparkSession, slot_runs, schema)),
            slot_col,
        )
        .repartitionById(slot_runs[-1][1] + 1, run_col)
        .withColumns(
            {
                "virtual_slot": F.col(slot_col),
                "shard": F.col(plan_col).shard,
                "position": F.col(plan_col)["first"] + F.row_number().over(window) - 1,
            }
        )
        .drop(slot_col, run_col, plan_col)
    )


def write_shards(
    docs: DataFrame, folder: str, slot_map: SlotMap, loads: SlotLoads
) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, and read it back."""
    sharded = assign_shards(docs, slot_map, loads)
    sharded.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(sharded.schema).parquet(literal_path(folder))


def _place_unassigned_slots(
    slot_to_shard: np.ndarray, sizes: np.ndarray, num_shards: int
) -> None:
    """Place unassigned slots, largest first, on the least-loaded shard; empty slots by modulo."""
    unassigned = np.flatnonzero(slot_to_shard >= num_shards)
    load_heap = sorted(
        zip(np.bincount(slot_to_shard, sizes, num_shards).tolist(), range(num_shards))
    )
    for slot in unassigned[np.argsort(-sizes[unassigned], kind="stable")].tolist():
        load, shard = load_heap[0]
        slot_to_shard[slot] = shard if sizes[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + int(sizes[slot]), shard))


def _rebalance_shards(
    slot_to_shard: np.ndarray, sizes: np.ndarray, num_shards: int, tolerance: float
) -> None:
    """Move a slot from the largest shard to the smallest, or else swap two, while skew decreases."""
    while True:
        shard_loads = np.bincount(slot_to_shard, sizes, num_shards)
        source, target = shard_loads.argmax(), shard_loads.argmin()
        gap = shard_loads[source] - shard_loads[target]
        if gap <= tolerance * shard_loads.mean():
            return
        source_slots, target_slots = (
            np.flatnonzero((slot_to_shard == s) & (sizes > 0)) for s in (source, target)
        )
        new_gaps = np.abs(gap - 2 * sizes[source_slots])
        if new_gaps.min() < gap:
            slot_to_shard[source_slots[new_gaps.argmin()]] = target
            continue
        if not len(target_slots):
            return
        target_slots = target_slots[np.argsort(sizes[target_slots], kind="stable")]
        swap_slots = target_slots.take(
            np.searchsorted(sizes[target_slots], sizes[source_slots] - gap / 2),
            mode="clip",
        )
        new_gaps = np.abs(gap - 2 * (sizes[source_slots] - sizes[swap_slots]))
        if new_gaps.min() >= gap:
            return
        slot_to_shard[
            [source_slots[new_gaps.argmin()], swap_slots[new_gaps.argmin()]]
        ] = (target, source)


def _iter_slot_runs(
    slot_map: SlotMap, loads: SlotLoads
) -> Iterator[tuple[int, int, dict]]:
    """Yield each slot with its run's id, shard and start position. Runs are about ``FILE_BYTES``."""
    run_id = -1
    shard = None
    position = 0
    run_start = 0
    run_bytes = 0
    for slot in np.argsort(slot_map.shard_of, kind="stable").tolist():
        if slot_map.shard_of[slot] != shard:
            shard = slot_map.shard_of[slot]
            position = 0
            run_bytes = FILE_BYTES
        if run_bytes >= FILE_BYTES:
            run_id = run_id + 1
            run_start = position
            run_bytes = 0
        yield slot, run_id, {"shard": shard, "first": run_start}
        position += int(loads.rows[slot])
        run_bytes += int(loads.sizes[slot])
