"""NumPy and Arrow kernels that run inside Spark tasks, each on a chunk of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCAL_TOLERANCE = 1e-13
CURVE_BITS = 62
MAX_MATRIX_ELEMENTS = 2**22

# Maps a tile's edges, members and messages to dicts of result columns.
TileKernel = Callable[[pa.Table, pa.Table, pa.Table], Iterable[dict]]


def visit_tiles(
    kernel: TileKernel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply a kernel to each row's edges, members and messages, adding the tile keys to its output."""
    for batch in batches:
        for row in range(batch.num_rows):
            list_arrays = (
                batch[name][row : row + 1] for name in ("edges", "members", "messages")
            )
            inputs = (
                pa.RecordBatch.from_struct_array(array.flatten())
                for array in list_arrays
            )
            for result in kernel(*map(pa.table, inputs)):
                num_rows = len(result["node"])
                tile_keys = {
                    name: pa.repeat(batch[name][row], num_rows)
                    for name in ("layer", "tile")
                }
                yield pa.record_batch(tile_keys | result)


def tile_components(edges: pa.Table) -> pa.Table:
    """Find the connected components within a tile, labeling each by its smallest node."""
    nodes, src, dst = _build_directed_edges(edges)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    layer = pa.repeat(edges["layer"][0], len(nodes))
    return pa.table({"layer": layer, "node": nodes, "component": nodes.take(roots)})


def tile_routes(edges: pa.Table, shared: pa.Table, routes: pa.Table) -> Iterator[dict]:
    """Compute a tile's shortest paths per search, relaxing edges from ``routes`` to convergence."""
    nodes, src, dst = _build_directed_edges(edges, routes["node"])
    lengths = np.tile(edges["length"].to_numpy().astype(np.int64), 2)
    infinity = np.iinfo(np.int64).max
    for search in pc.unique(routes["search"]):
        seeds = routes.filter(pc.equal(routes["search"], search))
        sources = pc.unique(seeds["source"]).sort()
        distance = np.full(len(nodes), infinity)
        source = np.full(len(nodes), infinity)

        targets = _lookup_indices(seeds["node"], nodes)
        candidate_sources = _lookup_indices(seeds["source"], sources)
        candidate_distances = seeds["distance"].to_numpy()
        while len(targets):
            prev_distance = distance.copy()
            prev_source = source.copy()
            np.minimum.at(distance, targets, candidate_distances)
            source[distance < prev_distance] = infinity
            is_shortest = candidate_distances == distance[targets]
            np.minimum.at(source, targets[is_shortest], candidate_sources[is_shortest])
            active_edges = ((distance < prev_distance) | (source < prev_source))[src]
            targets = dst[active_edges]
            candidate_sources = source[src[active_edges]]
            candidate_distances = distance[src[active_edges]] + lengths[active_edges]
        reached = np.flatnonzero(distance < infinity)
        yield {
            "search": pa.repeat(search, len(reached)),
            "node": nodes.take(reached),
            "distance": distance[reached],
            "source": sources.take(source[reached]),
        }


def shared_routes(
    edges: pa.Table, shared: pa.Table, routes: pa.Table
) -> Iterator[dict]:
    """Yield the ``tile_routes`` results, filtered to paths that end at shared nodes."""
    for result in tile_routes(edges, shared, routes):
        is_shared = pc.is_in(result["node"], shared["node"])
        yield {name: pc.filter(column, is_shared) for name, column in result.items()}


def tile_balance(edges: pa.Table, members: pa.Table, given: pa.Table) -> Iterator[dict]:
    """Solve for a tile's node values, with the shared nodes fixed at the ``given`` values."""
    nodes, values, _ = _solve_tile_system(edges, members, given, loaded=True)
    yield {"node": nodes, "value": values}


def shared_pulls(
    loaded: bool, edges: pa.Table, members: pa.Table, given: pa.Table
) -> Iterator[dict]:
    """Solve a tile and yield the sum of each shared node's neighbor values as ``pull``.

    ``loaded`` controls whether the load vector (the right-hand side) is included.
    """
    nodes, _, neighbor_sums = _solve_tile_system(edges, members, given, loaded)
    shared_indices = _lookup_indices(given["node"], nodes)
    yield {"node": nodes.take(shared_indices), "pull": neighbor_sums[shared_indices]}


def count_agreements(
    candidates: Mapping[int, np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a task's ``compared`` and ``agreeing`` cells per file pair and candidate slot pair.

    A comparison is skipped if either cell is missing (empty or a period) or both are zero.
    """
    totals = {
        pair: np.zeros(slots.shape, np.int64) for pair, slots in candidates.items()
    }
    for batch in batches:
        for pair, slots in candidates.items():
            rows = batch.filter(pc.equal(batch["pair"], pair))
            if not rows.num_rows:
                continue
            sides = [
                rows[name].flatten().fill_null("")
                for name in ("old_texts", "new_texts")
            ]
            strings = pa.concat_arrays(
                [pa.array(["", ".", "0"], sides[0].type), *sides]
            )
            codes = np.split(
                strings.dictionary_encode().indices.to_numpy()[3:] - 2, [len(sides[0])]
            )
            columns = [side.reshape(rows.num_rows, -1).T.copy() for side in codes]
            chunk_size = max(1, MAX_MATRIX_ELEMENTS // rows.num_rows)
            for start in range(0, slots.shape[1], chunk_size):
                chunk = slice(start, start + chunk_size)
                old, new = (
                    side[indices] for side, indices in zip(columns, slots[:, chunk])
                )
                # Codes are negative for missing cells and 0 for zeros.
                compared = old | new > 0
                totals[pair][:, chunk] += compared.sum(axis=1), (
                    compared & (old == new)
                ).sum(axis=1)
    for pair, slots in candidates.items():
        result = np.vstack([np.full(slots.shape[1], pair), slots, totals[pair]])
        names = ["pair", "old_slot", "new_slot", "compared", "agreeing"]
        yield pa.record_batch(list(result.compress(totals[pair][0] > 0, axis=1)), names)


def parse_numeric_cells(
    lines: pa.Array, whitespace: str, number_pattern: str
) -> pa.Array:
    """Parse each comma-separated line into doubles, with null for non-numeric or non-finite cells.

    Each distinct cell value in the batch is unquoted, trimmed and parsed only once.
    """
    cells = pc.split_pattern(lines.fill_null(""), ",")
    encoded = cells.values.dictionary_encode()
    unquoted = pc.utf8_slice_codeunits(encoded.dictionary, 1, -1)
    strings = pc.if_else(
        pc.starts_with(encoded.dictionary, '"'), unquoted, encoded.dictionary
    )
    strings = pc.utf8_trim(strings, whitespace)
    values = pc.if_else(
        pc.match_substring_regex(strings, number_pattern), strings, "nan"
    )
    values = pc.utf8_ltrim(values, "+").cast(pa.float64())
    finite_values = pc.if_else(pc.is_finite(values), values, None)
    return pa.ListArray.from_arrays(cells.offsets, finite_values.take(encoded.indices))


def compute_z_order_positions(points: pa.Array, rotations: np.ndarray) -> pa.Array:
    """Compute the Z-order index (Morton code) of each standardized point under each rotation."""
    num_curves, dimensions, _ = rotations.shape
    bits_per_axis = CURVE_BITS // dimensions
    rotated = np.einsum("nd,cde->nce", _to_matrix(points, dimensions), rotations)
    quantized = ((np.tanh(rotated / 2) + 1) / 2 * (2**bits_per_axis - 1)).astype(
        np.int64
    )
    positions = np.zeros((len(points), num_curves), np.int64)
    for bit in reversed(range(bits_per_axis)):
        for axis in range(dimensions):
            positions = positions << 1 | quantized[:, :, axis] >> bit & 1
    return pa.ListArray.from_arrays(
        np.arange(len(points) + 1) * num_curves, positions.ravel()
    )


def find_block_neighbors(block: pa.Table, k: int) -> pa.Table:
    """Find up to ``k`` nearest neighbors of each point within a block, excluding the point itself."""
    block = block.sort_by("node").combine_chunks()
    points = _to_matrix(block["point"].chunk(0), len(block["point"][0]))
    k = min(k, len(points) - 1)
    centered = points - points.mean(axis=0)
    # Squared distances minus a per-row constant, which does not affect the ranking within a row.
    distance_scores = -2 * centered @ centered.T
    distance_scores += (centered**2).sum(axis=1)
    rows = np.arange(len(points))
    distance_scores[rows, rows] = np.inf
    nearest = np.empty((len(points), k), np.int64)
    for rank in range(k):
        nearest[:, rank] = distance_scores.argmin(axis=1)
        distance_scores[rows, nearest[:, rank]] = np.inf
    distances = np.linalg.norm(points[:, None] - points[nearest], axis=2)
    neighbors = pa.StructArray.from_arrays(
        [distances.ravel(), block["node"].chunk(0).take(nearest.ravel())],
        ["distance", "neighbor"],
    )
    neighbor_lists = pa.ListArray.from_arrays(np.arange(len(points) + 1) * k, neighbors)
    return pa.table(
        {"space": block["space"], "node": block["node"], "found": neighbor_lists}
    )


def _solve_tile_system(
    edges: pa.Table, members: pa.Table, given: pa.Table, loaded: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Solve ``weight * value - sum of neighbors' values = load`` for a tile's interior nodes.

    Return all nodes in the tile, their values and the sum of each node's neighbor values.
    """
    nodes, src, dst = _build_directed_edges(edges)
    node_attrs = members.take(_lookup_indices(nodes, members["node"].combine_chunks()))
    anchor = node_attrs["anchor"].to_numpy()
    is_interior = node_attrs["tile_count"].to_numpy() == 1
    solution = np.zeros(len(nodes))
    degree = np.bincount(src)
    solution[_lookup_indices(given["node"], nodes)] = given["value"].to_numpy()
    weight = degree * np.where(np.isnan(anchor), 1, 2)

    def sum_neighbors(values: np.ndarray) -> np.ndarray:
        return np.bincount(src, values[dst]).astype(float)

    # Conjugate gradient with a Jacobi preconditioner; z is the preconditioned residual.
    residual = is_interior * (
        loaded * degree * np.nan_to_num(anchor) + sum_neighbors(solution)
    )
    z = residual / weight
    direction, r_dot_z = z, (residual * z).sum()
    min_scale = min(1.0, np.abs(z).max(initial=0))
    while (
        np.abs(z) > LOCAL_TOLERANCE * np.maximum(np.abs(solution), min_scale)
    ).any() and r_dot_z > 0:
        matvec = is_interior * (weight * direction - sum_neighbors(direction))
        alpha = r_dot_z / (direction * matvec).sum()
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        z = residual / weight
        prev_r_dot_z = r_dot_z
        r_dot_z = (residual * z).sum()
        direction = z + r_dot_z / prev_r_dot_z * direction
    return nodes, solution, sum_neighbors(solution)


def _build_directed_edges(
    edges: pa.Table, *extra_nodes: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted nodes and the source and destination indices of edges in both directions."""
    chunks = [
        c
        for node_ids in (edges["low"], edges["high"], *extra_nodes)
        for c in node_ids.chunks
    ]
    nodes = pc.unique(pa.chunked_array(chunks, edges["low"].type)).sort()
    low = _lookup_indices(edges["low"], nodes)
    high = _lookup_indices(edges["high"], nodes)
    return nodes, np.concatenate([low, high]), np.concatenate([high, low])


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy().astype(np.int64)


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, dimensions)
